"""Jobs that each ingest one type of delivered file from all sites into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cryoledger.plans.bank import Biobank
from cryoledger.plans.deliveries import layouts, loading
from cryoledger.protocol import SiteProtocol
from cryoledger.sources.records import Field


def _field_names(layout: Sequence[Field]) -> list[str]:
    return [field.name for field in layout]


def ingest_id_key_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the sites' identity files into ``site_patients``, matching columns by header.

    Records with a non-integer PID are quarantined in ``site_patients_rejects``.
    """
    patients = Biobank(spark, data_dir, store_dir).ingest("registry_patients", strict)
    return patients.select("site_id", "registry", *_field_names(layouts.ID_KEY_LAYOUT))


def identity_extra_columns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the raw identity file fields other than IDs and names, one row per cell.

    Writes to ``id_key_extras``, which a full refresh also overwrites.
    """
    bank = Biobank(spark, data_dir, store_dir)
    chunks = loading.parse_files(bank.table("csv_files"), layouts.ID_KEY_FILES)
    return bank.store.publish(
        "id_key_extras", loading.extract_extra_identity_fields(chunks)
    )


def ingest_draw_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the sites' blood draw files into ``site_draws``, matching columns by header.

    Records with a non-integer PID are quarantined in ``site_draws_rejects``.
    """
    draws = Biobank(spark, data_dir, store_dir).ingest("blood_draws", strict)
    return draws.select("site_id", "registry", *_field_names(layouts.DRAW_LAYOUT))


def ingest_tracking_workbooks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
    protocol: SiteProtocol | None = None,
) -> DataFrame:
    """Load the clinic sheets of the sites' consent workbooks into ``site_consents``.

    Workbooks that are unreadable or missing a clinic sheet are quarantined in
    ``site_consents_rejected_files``, and rows with an unparseable PID or visit date in
    ``site_consents_rejects``.
    """
    consents = Biobank(spark, data_dir, store_dir, protocol).ingest(
        "consent_log", strict
    )
    return consents.select(
        "site_id", "sheet", "row_no", *_field_names(layouts.CONSENT_LAYOUT)
    )


def ingest_aliquot_workbooks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load every box sheet of the sites' freezer workbooks into ``site_slots``.

    Unreadable workbooks are quarantined in ``site_slots_rejected_files``, and rows with an
    unparseable PID, date or volume in ``site_slots_rejects``.
    """
    slots = Biobank(spark, data_dir, store_dir).ingest("box_slots", strict)
    columns = _field_names(layouts.FREEZER_LAYOUT)
    return slots.select("site_id", "box", "row_no", *columns, "availability_note")
