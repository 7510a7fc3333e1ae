"""Jobs that rebuild a single snapshot from the source tables and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from cryoledger.plans.bank import Biobank
from cryoledger.protocol import SiteProtocol


def _rebuild_snapshot(bank: Biobank, name: str, strict: bool = False) -> DataFrame:
    bank.rebuild(name, strict=strict)
    return bank.store.read(name)


def build_id_key(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Consolidate the four disease registries into the identity snapshot.

    Medical record numbers (MRNs) are kept as strings to preserve leading zeros.
    """
    return _rebuild_snapshot(Biobank(spark, data_dir, store_dir), "id_key")


def build_tracking(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
    protocol: SiteProtocol | None = None,
) -> DataFrame:
    """Consolidate the clinics' consent sheets into the decoded tracking snapshot.

    Entries with an unparseable code go to ``tracking_rejects``, or fail the job if ``strict``.
    """
    return _rebuild_snapshot(
        Biobank(spark, data_dir, store_dir, protocol), "tracking", strict
    )


def build_aliquots(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Consolidate the freezer sheets into the aliquot snapshot, with patient MRNs and names."""
    return _rebuild_snapshot(Biobank(spark, data_dir, store_dir), "aliquots")


def build_draws(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Consolidate the draw exports into the draws snapshot, with dates, types and volumes.

    Rows with an unparseable date go to ``draws_rejects``, or fail the job if ``strict``.
    """
    return _rebuild_snapshot(Biobank(spark, data_dir, store_dir), "draws", strict)
