"""Per-patient sample time series for longitudinal studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans.bank import Biobank
from cryoledger.protocol import DONATION_WINDOW_DAYS


def _collect_draw_days(draws: DataFrame, *group_keys: str) -> DataFrame:
    """Collect each group's distinct draw dates into a sorted ``days`` array.

    Partial aggregation deduplicates the dates before the shuffle. The set has at most one entry per
    calendar day, so it stays small regardless of the number of draws in a group.
    """
    days = F.sort_array(F.collect_set(F.to_date("collection_date")))
    return draws.dropna(subset=group_keys).groupBy(*group_keys).agg(days.alias("days"))


def describe_intervals(draws: DataFrame) -> DataFrame:
    """Summarize the count, range and gaps of draw dates per patient and processing type."""
    return (
        _collect_draw_days(draws, "pid", "proc_type")
        .selectExpr(
            "*",
            """sort_array(
                transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i]))
            ) AS gaps""",
        )
        .selectExpr(
            "pid",
            "proc_type",
            "bigint(size(days)) AS time_points",
            "days[0] AS first_day",
            "element_at(days, -1) AS last_day",
            """(get(gaps, int((size(gaps) - 1) / 2)) + get(gaps, int(size(gaps) / 2))) / 2
                AS median_gap""",
            "array_max(gaps) AS longest_gap",
        )
    )


def choose_spaced_days(
    draws: DataFrame, min_gap_days: int = DONATION_WINDOW_DAYS
) -> DataFrame:
    """Greedily select each patient's draw dates at least ``min_gap_days`` apart, earliest first."""
    selected_days_sql = f"""aggregate(days, slice(days, 1, 1), (chosen, day) ->
        IF(datediff(day, element_at(chosen, -1)) >= {max(min_gap_days, 1):d},
           array_append(chosen, day), chosen))"""
    return (
        _collect_draw_days(draws, "pid")
        .selectExpr("pid", f"{selected_days_sql} AS chosen")
        .selectExpr("*", "posexplode_outer(chosen) AS (position, collection_day)")
        .selectExpr(
            "pid",
            "position + 1 AS point_no",
            "collection_day",
            "datediff(collection_day, get(chosen, position - 1)) AS days_since_previous",
        )
    )


def draw_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report draw interval statistics for each patient and processing type."""
    return describe_intervals(Biobank(spark, data_dir).draws())


def spaced_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select draw dates at least eight weeks apart for each patient."""
    return choose_spaced_days(Biobank(spark, data_dir).draws())
