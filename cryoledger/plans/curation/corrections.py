"""Deduplication and change detection for draw records re-entered under the same specimen id."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans.bank import Biobank

RECORD_COLUMNS = (
    "pid",
    "registry",
    "vid",
    "collection_date",
    "proc_type",
    "entered_at",
)
_CHANGE_TRACKING_COLUMNS = ("pid", "collection_date", "proc_type")


def precedence_key() -> Column:
    """Return the record as a sortable struct, where the greatest value takes precedence.

    Records are ordered by ``entered_at``. The other columns are tie-breakers that make the result
    deterministic regardless of arrival order.
    """
    return F.struct(
        "entered_at", "collection_date", "proc_type", "pid", "vid", "registry"
    )


def get_latest_records(blood_draws: DataFrame) -> DataFrame:
    """Return the latest record for each specimen, with its values unchanged."""
    return (
        blood_draws.filter("sp_id IS NOT NULL")
        .groupBy("sp_id")
        .agg(F.max(precedence_key()).alias("winner"))
        .select("sp_id", *(f"winner.{column}" for column in RECORD_COLUMNS))
    )


def get_changes_since(blood_draws: DataFrame, since: date) -> DataFrame:
    """Return specimens added, or whose patient, date or type changed, on or after ``since``.

    The old and new states are computed in one aggregation. Records with a null ``entered_at`` are
    treated as old.
    """
    is_before_cutoff = F.isnull("entered_at") | (F.to_date("entered_at") < since)
    # The last two tie-breakers can be dropped: records that tie without them give the same output.
    record = precedence_key().dropFields("vid", "registry")
    states = (
        blood_draws.filter("sp_id IS NOT NULL")
        .groupBy("sp_id")
        .agg(
            F.max(F.when(is_before_cutoff, record)).alias("old"),
            F.max(record).alias("new"),
        )
    )
    unchanged_sql = " AND ".join(
        f"old.{column} <=> new.{column}" for column in _CHANGE_TRACKING_COLUMNS
    )
    return states.filter(f"old IS NULL OR NOT ({unchanged_sql})").selectExpr(
        "sp_id",
        "IF(old IS NULL, 'added', 'changed') AS change_kind",
        *(
            f"{state}.{name} AS {state}_{name}"
            for name in _CHANGE_TRACKING_COLUMNS
            for state in ("old", "new")
        ),
    )


def draws_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    today: date | None = None,
) -> DataFrame:
    """Return draws added or corrected on or after ``since`` (default: the start of the year)."""
    today = today or date.today()
    blood_draws = Biobank(spark, data_dir).table("blood_draws")
    return get_changes_since(blood_draws, since or date(today.year, 1, 1))
