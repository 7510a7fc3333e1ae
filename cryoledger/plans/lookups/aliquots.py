"""Aliquot lookups and tube allocation for the patients in each request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.specimens import is_available
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.numbering import with_group_row_number, pair_by_rank
from cryoledger.operators.prefilter import prefilter_by_keys
from cryoledger.plans.bank import Biobank
from cryoledger.plans.lookups.resolve import (
    resolve_requested_patients,
    count_unknown_id_kinds,
)
from cryoledger.workspace import materialize, run_concurrently

_SPECIMEN_COLUMNS = [
    "pid",
    "mrn",
    "first_name",
    "last_name",
    "specimen_id",
    "collection_date",
    "processing_type",
]


def _prefilter_by_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    return prefilter_by_keys(df, patients.select("pid"))


def filter_by_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the rows whose pid occurs in ``patients``."""
    prefiltered = _prefilter_by_patients(df, patients)
    pids = patients.select("pid").distinct()
    return balanced_join(
        prefiltered, pids, ["pid"], few_on_right=True, left_like=prefiltered
    )


def list_aliquots(patients: DataFrame, aliquots: DataFrame) -> DataFrame:
    """List all aliquots for each request's patients, with a ``sort_rank`` by patient and date.

    Other patients' rows are filtered out during the scan. Only distinct visits are ranked, and the
    ranks are then joined back to the wide rows.
    """
    # Wrap the date in a struct to make the join key null-safe, so undated rows still get a rank.
    keyed_aliquots = _prefilter_by_patients(aliquots, patients).withColumn(
        "visit", F.struct("collection_date")
    )
    visits = keyed_aliquots.select("pid", "visit").distinct()
    ranked_visits = with_group_row_number(
        balanced_join(visits, patients, ["pid"], left_like=keyed_aliquots),
        group=["request_id"],
        order=["pid", F.asc_nulls_last("visit.collection_date")],
        name="sort_rank",
    )
    ranked_aliquots = balanced_join(
        keyed_aliquots,
        materialize(ranked_visits),
        ["pid", "visit"],
        left_like=keyed_aliquots,
    )
    return ranked_aliquots.select("request_id", "sort_rank", *aliquots.columns)


def count_aliquots(patients: DataFrame, aliquots: DataFrame) -> DataFrame:
    """Count total and available aliquots per request and specimen.

    Counts are aggregated once per specimen, before the join to requests. Specimens with a null in
    any identifying column are excluded.
    """
    specimens = (
        _prefilter_by_patients(aliquots, patients)
        .select(*_SPECIMEN_COLUMNS, is_available().alias("available"))
        .dropna()
        .groupBy(_SPECIMEN_COLUMNS)
        .agg(
            F.count("*").alias("aliquot_count"),
            F.count_if("available").alias("available_count"),
        )
    )
    return balanced_join(specimens, patients, ["pid"]).select(
        "request_id", *specimens.columns
    )


def allocate_tubes(
    patients: DataFrame, available_aliquots: DataFrame, processing_type: str
) -> DataFrame:
    """Allocate each patient's k-th oldest tube to their k-th request, or nulls if none is left."""
    eligible_aliquots = available_aliquots.filter(
        F.col("processing_type") == processing_type
    ).filter("box_position IS NOT NULL")
    tubes = (
        _prefilter_by_patients(eligible_aliquots, patients)
        .groupBy("pid", "box", "box_position")
        .agg(F.min("collection_date").alias("collection_date"))
    )
    oldest_first = [F.asc_nulls_last("collection_date"), "box", "box_position"]
    allocations = pair_by_rank(patients, tubes, ["pid"], ["request_id"], oldest_first)
    return allocations.select("request_id", *tubes.columns)


def _load_request_inputs(bank: Biobank, paired: bool) -> tuple[DataFrame, DataFrame]:
    """Return the requested patients and the aliquot snapshot, and report unknown id kinds."""
    requests = bank.table("lookup_requests")
    id_key = bank.snapshot("id_key")
    patients, aliquots, _ = run_concurrently(
        bank.spark,
        lambda: resolve_requested_patients(requests, id_key, paired),
        lambda: bank.snapshot("aliquots"),
        lambda: bank.store.report("unknown_id_kinds", count_unknown_id_kinds(requests)),
    )
    return patients, aliquots


def aliquot_detail(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    paired: bool = False
) -> DataFrame:
    """List all aliquots for the patients that each request identifies by id, MRN or name.

    Unless ``paired`` is set, first and last names can match from different lines of a request.
    Requests with any other id kind are reported in ``unknown_id_kinds``.
    """
    return list_aliquots(
        *_load_request_inputs(Biobank(spark, data_dir, store_dir), paired)
    )


def aliquot_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    paired: bool = False
) -> DataFrame:
    """Count aliquots per specimen for the patients in each request.

    Requests with an unknown id kind are reported in ``unknown_id_kinds``.
    """
    return count_aliquots(
        *_load_request_inputs(Biobank(spark, data_dir, store_dir), paired)
    )


def request_pick_list(
    spark: SparkSession,
    data_dir: str,
    *,
    processing_type: str = "Plasma",
    paired: bool = False
) -> DataFrame:
    """Allocate available tubes to requests, oldest first, using each tube at most once."""
    bank = Biobank(spark, data_dir)
    patients = resolve_requested_patients(
        bank.table("lookup_requests"), bank.id_key(), paired
    )
    return allocate_tubes(patients, bank.available_aliquots(), processing_type)
