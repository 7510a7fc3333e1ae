"""Full refresh: rebuild all eight snapshots from site files and publish them as one release."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.projection import union_by_name
from cryoledger.operators.validation import ValidationResult
from cryoledger.plans.bank import Biobank
from cryoledger.plans.curation import rules
from cryoledger.plans.deliveries import checklist, loading
from cryoledger.plans.deliveries.layouts import CSV_FILES, EXPORTS
from cryoledger.plans.exports.conversion import write_typed_exports
from cryoledger.protocol import SiteProtocol
from cryoledger.sources.snapshots import Release, SnapshotStore
from cryoledger.sources.workbooks import get_file_statuses
from cryoledger.workspace import materialize, new_folder, run_concurrently

# Maps each snapshot written by a refresh to its patient id column.
SNAPSHOTS = {
    **dict.fromkeys(("id_key", "tracking", "aliquots", "draws"), "pid"),
    **{f"export_{name}": "PID" for name in EXPORTS},
}


def write_snapshots(
    release: Release,
    csv_files: DataFrame,
    workbook_files: DataFrame,
    data_dictionary: DataFrame,
    protocol: SiteProtocol,
) -> None:
    """Write the eight snapshots and their auxiliary tables, parsing each file only once."""
    spark = csv_files.sparkSession
    pieces, consent_books, freezer_books = run_concurrently(
        spark,
        lambda: materialize(loading.parse_files(csv_files, CSV_FILES), "file_name"),
        lambda: materialize(
            loading.decode_consent_books(workbook_files, protocol.clinic_sheets)
        ),
        lambda: materialize(loading.decode_freezer_books(workbook_files)),
    )

    def write_id_key_and_dependents() -> None:
        id_key = _write_id_key(release, pieces)
        run_concurrently(
            spark,
            partial(_write_tracking, release, consent_books, id_key, protocol),
            partial(_write_aliquots, release, freezer_books, id_key),
        )

    def write_delivery_problems() -> None:
        headers = pieces.filter("records_before = 0")
        workbook_statuses = get_file_statuses(
            union_by_name([consent_books, freezer_books])
        )
        statuses = checklist.delivery_statuses(
            csv_files, workbook_files, headers, workbook_statuses
        )
        release.quarantine("delivery_problems", statuses.filter("status <> 'ok'"))

    run_concurrently(
        spark,
        write_id_key_and_dependents,
        partial(_write_draws, release, pieces),
        partial(write_typed_exports, release, pieces, data_dictionary),
        lambda: release.write(
            "id_key_extras", loading.extract_extra_identity_fields(pieces)
        ),
        write_delivery_problems,
    )


def _write_id_key(release: Release, pieces: DataFrame) -> DataFrame:
    patients, rejected = loading.registry_patients(pieces)
    return release.write_checked(
        "id_key", ValidationResult(rules.build_identity_key(patients), rejected)
    )


def _write_draws(release: Release, pieces: DataFrame) -> None:
    raw_draws, parse_rejects = loading.blood_draws(pieces)
    draws, date_rejects = rules.clean_draws(raw_draws)
    rejected = union_by_name([parse_rejects, date_rejects])
    release.write_checked(
        "draws", ValidationResult(draws.select(*rules.DRAW_COLUMNS), rejected)
    )


def _write_tracking(
    release: Release,
    consent_books: DataFrame,
    id_key: DataFrame,
    protocol: SiteProtocol,
) -> None:
    raw_entries, parse_rejects = loading.consent_log(consent_books)
    entries, code_rejects = rules.clean_consent_log(raw_entries, protocol)
    rejected = union_by_name([parse_rejects, code_rejects])
    release.write_checked(
        "tracking",
        ValidationResult(rules.build_tracking_table(entries, id_key), rejected),
    )


def _write_aliquots(
    release: Release, freezer_books: DataFrame, id_key: DataFrame
) -> None:
    slots, rejected = loading.box_slots(freezer_books)
    release.write_checked(
        "aliquots", ValidationResult(rules.aliquot_table(slots, id_key), rejected)
    )


def count_snapshot_rows(store: SnapshotStore) -> DataFrame:
    """Count the rows and distinct patients in each published snapshot."""
    # Add a null-weight placeholder row per name so that empty snapshots appear in the result.
    dfs = [
        store.spark.range(1).select(
            F.explode(F.lit(list(SNAPSHOTS))).alias("snapshot_name")
        )
    ]
    for (name, pid_column), snapshot in zip(
        SNAPSHOTS.items(), store.read_together(*SNAPSHOTS)
    ):
        patient_sql = f"string({pid_column if pid_column in snapshot.columns else 'NULL'}) AS patient"
        dfs.append(
            snapshot.selectExpr(
                f"'{name}' AS snapshot_name", patient_sql, "1 AS weight"
            )
        )
    row_count = F.count("weight").alias("row_count")
    patient_count = F.count_distinct("patient").alias("patient_count")
    return union_by_name(dfs).groupBy("snapshot_name").agg(row_count, patient_count)


def refresh_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
    protocol: SiteProtocol | None = None,
) -> DataFrame:
    """Rebuild all eight snapshots from the delivered files and return row and patient counts.

    The snapshots are published atomically, so an interrupted run is safe to retry. Missing,
    unreadable and incomplete files are listed in ``delivery_problems`` and invalid rows in
    ``<snapshot>_rejects``. With ``strict``, any of these fails the run and leaves the previous
    snapshots in place. Extra columns in the identity files are written to ``id_key_extras``.
    """
    bank = Biobank(spark, data_dir, protocol=protocol)
    store = SnapshotStore(spark, store_dir or new_folder(spark, "refresh"))
    with store.release(strict) as release:
        tables = ("csv_files", "workbook_files", "export_dictionary")
        write_snapshots(release, *map(bank.table, tables), bank.protocol)
    return count_snapshot_rows(store)
