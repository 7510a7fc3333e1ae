"""Ad hoc queries against the snapshot store, for use in a notebook or shell."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans.lookups.aliquots import (
    count_aliquots,
    list_aliquots,
    filter_by_patients,
)
from cryoledger.plans.lookups.resolve import ID_KINDS, resolve_requested_patients
from cryoledger.plans.schedules.prep import (
    NAME_COLUMNS,
    build_patient_summaries,
    prepare_schedules,
    explode_schedule_lines,
)
from cryoledger.sources.snapshots import SnapshotStore
from cryoledger.sources.tables import SCHEMAS
from cryoledger.workspace import materialize

_MAX_IN_LIST_PIDS = 500


class LookupService:
    """Interactive lookups for manually entered IDs. Results are sorted for display.

    ``id_kind`` is ``PID`` or ``MRN`` for a list of IDs, or ``Names`` for text with one
    ``First Last`` per line. Unless ``paired`` is set, a patient's first and last name may match
    on different lines.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark = spark
        self._store = SnapshotStore(spark, store_dir)

    def patient_ids(
        self, ids: Iterable | str, id_kind: str, paired: bool = False
    ) -> DataFrame:
        """Resolve the given IDs to distinct PIDs."""
        request = self._request(ids, id_kind)
        id_key = self._store.read("id_key")
        return (
            resolve_requested_patients(request, id_key, paired)
            .select("pid")
            .orderBy("pid")
        )

    def aliquots(
        self, ids: Iterable | str, id_kind: str, paired: bool = False
    ) -> DataFrame:
        """Return all aliquots for the given patients, sorted by patient and collection date."""
        details = list_aliquots(*self._patients_and_aliquots(ids, id_kind, paired))
        return details.orderBy("sort_rank").drop("request_id", "sort_rank")

    def aliquot_counts(
        self, ids: Iterable | str, id_kind: str, paired: bool = False
    ) -> DataFrame:
        """Count total and available aliquots per specimen for the given patients."""
        counts = count_aliquots(*self._patients_and_aliquots(ids, id_kind, paired))
        return counts.drop("request_id").orderBy(
            "pid", "collection_date", "specimen_id"
        )

    def schedule(self, names: str, today: date | None = None) -> DataFrame:
        """Enrich a pasted clinic list with consents and blood drawn to date, in input order."""
        raw_schedule = (
            self._spark.range(1)
            .toDF("schedule_id")
            .withColumn("names_raw", F.lit(names))
        )
        # Aggregate draws only for the few patients on the schedule.
        tracking, draws = self._store.read_together("tracking", "draws")
        tracking = materialize(
            tracking.join(
                explode_schedule_lines(raw_schedule), NAME_COLUMNS, "left_semi"
            )
        )
        draws = self._rows_of(draws, tracking)
        prepared = prepare_schedules(
            raw_schedule,
            build_patient_summaries(tracking, draws, today or date.today()),
        )
        return prepared.orderBy("line_no").drop("schedule_id", "line_no")

    @staticmethod
    def _rows_of(snapshot: DataFrame, patients: DataFrame) -> DataFrame:
        """Filter a snapshot to the given patients, pushing short PID lists down to the scan."""
        pids = [
            row.pid
            for row in patients.select("pid").distinct().take(_MAX_IN_LIST_PIDS + 1)
        ]
        if len(pids) > _MAX_IN_LIST_PIDS:
            return filter_by_patients(snapshot, patients)
        return snapshot.filter(F.col("pid").isin(pids))

    def _patients_and_aliquots(
        self, ids: Iterable | str, id_kind: str, paired: bool
    ) -> tuple[DataFrame, DataFrame]:
        request = self._request(ids, id_kind)
        id_key, aliquots = self._store.read_together("id_key", "aliquots")
        patients = resolve_requested_patients(request, id_key, paired)
        return patients, self._rows_of(aliquots, patients)

    def _request(self, ids: Iterable | str, id_kind: str) -> DataFrame:
        if id_kind not in ID_KINDS:
            raise ValueError(f"id_kind must be one of {ID_KINDS}, not {id_kind!r}.")
        rows = [
            (
                (1, id_kind, int(value), None)
                if id_kind == "PID"
                else (1, id_kind, None, str(value))
            )
            for value in ([ids] if isinstance(ids, str) else ids)
        ]
        # Materialize the request so that Spark knows its size and can broadcast it.
        return materialize(
            self._spark.createDataFrame(rows, SCHEMAS["lookup_requests"])
        )
