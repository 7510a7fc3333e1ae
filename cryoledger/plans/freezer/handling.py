"""Draw-to-freeze delay, an indicator of specimen quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.functions.parsing import seconds_of_day
from cryoledger.operators.projection import with_column_evaluated_once
from cryoledger.plans.bank import Biobank

PERCENTILES = (5, 25, 50, 75, 95, 99)
_SECONDS_PER_DAY = 86_400


def get_processing_events(box_slots: DataFrame) -> DataFrame:
    """Deduplicate tubes to one row per specimen processing event, with ``delay`` in seconds.

    A freeze time earlier than the draw time is treated as falling on the next day.
    """
    columns = (
        "pid",
        "specimen_id",
        "processing_type",
        "processor",
        "draw_time",
        "freeze_time",
    )
    delay = F.pmod(
        seconds_of_day("freeze_time") - seconds_of_day("draw_time"), _SECONDS_PER_DAY
    )
    events = box_slots.select(*columns).dropna().distinct()
    return with_column_evaluated_once(events, "delay", delay).filter(
        "delay IS NOT NULL"
    )


def delays_by_technician(events: DataFrame) -> DataFrame:
    """Compute exact delay statistics per technician and processing type.

    Percentiles are computed from a per-group histogram with at most one row per second of a day.
    """
    group_cols = ["processor", "processing_type"]
    group_window = Window.partitionBy(group_cols)
    return (
        events.groupBy(*group_cols, "delay")
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(group_window.orderBy("delay")),
                "total": F.sum("count").over(group_window),
            }
        )
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("handlings"),
            F.expr("sum(delay * count) / sum(count) / 60 AS mean_minutes"),
            F.expr(
                "min(delay) FILTER (WHERE so_far * 100 >= total * 50) / 60 AS p50_minutes"
            ),
            F.expr(
                "min(delay) FILTER (WHERE so_far * 100 >= total * 95) / 60 AS p95_minutes"
            ),
            F.expr("max(delay) / 60 AS max_minutes"),
        )
    )


def delay_percentiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate delay percentiles with one sketch per processing type, within 0.01% rank error."""
    delays = F.percentile_approx("delay", [pct / 100 for pct in percentiles], 10_000)
    return (
        events.groupBy("processing_type")
        .agg(F.count("*").alias("handlings"), delays.alias("delay"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("processing_type", "handlings", "inline(arrays_zip(pct, delay))")
        .selectExpr(
            "processing_type", "pct", "handlings", "delay / 60 AS delay_minutes"
        )
    )


def time_to_freeze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the draw-to-freeze delay by technician and processing type."""
    return delays_by_technician(
        get_processing_events(Biobank(spark, data_dir).table("box_slots"))
    )


def approx_freeze_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate biobank-wide percentiles of the draw-to-freeze delay for each processing type."""
    return delay_percentiles(
        get_processing_events(Biobank(spark, data_dir).table("box_slots"))
    )
