"""Reports for auditing the physical freezer contents against inventory records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.numbering import number_all
from cryoledger.operators.sampling import stratified_sample
from cryoledger.plans.bank import Biobank
from cryoledger.plans.curation.rules import aliquot_table

_LEDGER_COLUMNS = (
    "pid",
    "collection_date",
    "mrn",
    "specimen_id",
    "processing_type",
    "box",
    "box_position",
    "availability_note",
)


def build_ledger(aliquots: DataFrame) -> DataFrame:
    """Sort all aliquots by patient and date (null dates last) and number them from 1."""
    sort_cols = ["pid", F.asc_nulls_last("collection_date"), "box", "box_position"]
    return number_all(aliquots.select(*_LEDGER_COLUMNS), sort_cols, "ledger_no")


def sample_for_audit(
    available_aliquots: DataFrame, seed: int, one_in: int = 50
) -> DataFrame:
    """Sample ``1 / one_in`` of the fully labelled tubes per processing type, at least one each."""
    tubes = available_aliquots.select(
        "processing_type", "box", "box_position", "pid", "specimen_id"
    )
    return stratified_sample(tubes.dropna(), "processing_type", one_in, seed)


def aliquot_ledger_sorted(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the full inventory as a numbered ledger, sorted by patient and date.

    Reading the ``aliquot_ledger`` files in filename order yields the rows in ledger order.
    """
    bank = Biobank(spark, data_dir, store_dir)
    aliquots = aliquot_table(bank.table("box_slots"), bank.id_key())
    return bank.store.publish("aliquot_ledger", build_ledger(aliquots))


def freezer_audit_sample(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 2% sample of tubes, stratified by type, for a physical audit."""
    return sample_for_audit(Biobank(spark, data_dir).available_aliquots(), seed)
