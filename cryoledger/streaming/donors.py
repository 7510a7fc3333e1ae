"""Streaming aggregations of blood draws per patient."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.operators.periods import merge_spans
from cryoledger.plans.curation.rules import clean_draws
from cryoledger.protocol import DONATION_WINDOW_DAYS
from cryoledger.sources.tables import stream_table
from cryoledger.streaming.folding import start_incremental_aggregation
from cryoledger.streaming.runner import (
    RunningStream,
    resolve_output_folder,
    start_aggregation,
)
from cryoledger.streaming.tables import KeyedTable


def _select_patient_draws(blood_draws: DataFrame) -> DataFrame:
    draws = clean_draws(blood_draws).accepted.filter("pid IS NOT NULL")
    return draws.select("pid", "collection_date", "volume_drawn")


def _combine_statuses(statuses: DataFrame) -> DataFrame:
    """Aggregate to one status per patient, summing ``last_volume`` across tied timestamps."""
    agg_exprs = [
        F.expr("sum(draws) AS draws"),
        F.expr("sum(total_volume) AS total_volume"),
        F.expr("min(first_collection_date) AS first_collection_date"),
    ]
    return (
        statuses.groupBy("pid", "last_collection_date")
        .agg(*agg_exprs, F.sum("last_volume").alias("last_volume"))
        .groupBy("pid")
        .agg(
            *agg_exprs,
            F.max("last_collection_date").alias("last_collection_date"),
            F.max_by("last_volume", "last_collection_date").alias("last_volume"),
        )
    )


def start_draw_status(
    blood_draws: DataFrame, output_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain one status row per patient, upserting only the patients in each batch."""
    draw_statuses = _select_patient_draws(blood_draws).selectExpr(
        "pid",
        "1L AS draws",
        "volume_drawn AS total_volume",
        "collection_date AS first_collection_date",
        "collection_date AS last_collection_date",
        "volume_drawn AS last_volume",
    )

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _combine_statuses(existing_df.unionByName(updates_df))

    return start_incremental_aggregation(
        draw_statuses, output_dir, ["pid"], _combine_statuses, merge, every
    )


def _sum_eight_week_windows(weekly_df: DataFrame) -> DataFrame:
    """Roll up weekly totals into sliding eight-week windows.

    Each window is computed at its first week with a draw, so only the weekly rows are shuffled.
    The number of rows per patient is bounded by the number of calendar weeks.
    """
    by_date = Window.partitionBy("pid").orderBy("day")

    def sum_window(days_back: int) -> Column:
        window_frame = by_date.rangeBetween(0, DONATION_WINDOW_DAYS - 1 - days_back)
        return F.struct(
            F.date_sub("monday", days_back).alias("window_start"),
            F.sum("draws").over(window_frame).alias("draws"),
            F.sum("volume_drawn").over(window_frame).alias("volume_drawn"),
        )

    windows = F.array(*map(sum_window, range(0, DONATION_WINDOW_DAYS, 7)))
    return (
        weekly_df.withColumn("day", F.unix_date("monday"))
        .select(
            "pid",
            F.lag("monday").over(by_date).alias("previous"),
            windows.alias("windows"),
        )
        .select("pid", "previous", F.inline("windows"))
        .filter("previous IS NULL OR previous < window_start")
        .drop("previous")
    )


def start_eight_week_volume(
    blood_draws: DataFrame, output_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain draw count and volume per patient in 56-day sliding windows starting each Monday.

    The stream stores weekly totals, which are rolled up on read. Storing overlapping windows would
    need eight times the state and eight updates for every draw.
    """
    weekly_df = (
        _select_patient_draws(blood_draws)
        .groupBy("pid", F.trunc("collection_date", "week").alias("monday"))
        .agg(F.count("*").alias("draws"), F.sum("volume_drawn").alias("volume_drawn"))
    )
    table = KeyedTable(
        weekly_df.sparkSession,
        f"{output_dir}/table",
        weekly_df.schema,
        ["pid", "monday"],
    )
    query = start_aggregation(weekly_df, table.upsert, output_dir, every)
    return RunningStream([query], lambda: _sum_eight_week_windows(table.read()))


def _collect_episodes(spans: DataFrame) -> DataFrame:
    """Merge spans into one array of episodes per patient.

    Episodes are more than eight weeks apart, so the array holds at most seven per year.
    """
    agg_exprs = [
        F.expr("sum(draws) AS draws"),
        F.expr("sum(volume_drawn) AS volume_drawn"),
    ]
    distinct_spans = spans.groupBy("pid", "first_day", "last_day").agg(*agg_exprs)
    episodes = merge_spans(distinct_spans, "pid", DONATION_WINDOW_DAYS, *agg_exprs)
    episode = F.struct("first_day", "last_day", "draws", "volume_drawn")
    return episodes.groupBy("pid").agg(F.collect_list(episode).alias("episodes"))


def _explode_episodes(patients: DataFrame) -> DataFrame:
    return patients.selectExpr("pid", "inline(episodes)")


def start_collection_episodes(
    blood_draws: DataFrame, output_dir: str, every: str | None = None
) -> RunningStream:
    """Sessionize each patient's draws into episodes. A late draw in a gap can merge two episodes.

    Without a watermark, Spark's session windows would re-emit every patient in every batch.
    """
    draw_spans = _select_patient_draws(blood_draws).selectExpr(
        "pid",
        "date(collection_date) AS first_day",
        "date(collection_date) AS last_day",
        "1L AS draws",
        "volume_drawn",
    )

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _collect_episodes(_explode_episodes(existing_df.unionByName(updates_df)))

    stream = start_incremental_aggregation(
        draw_spans, output_dir, ["pid"], _collect_episodes, merge, every
    )
    return replace(stream, read=lambda: _explode_episodes(stream.read()))


def stream_patient_draw_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each patient's latest draw and lifetime totals from the draw stream."""
    stream_df = stream_table(spark, data_dir, "blood_draws")
    return start_draw_status(
        stream_df, resolve_output_folder(spark, store_dir, "draw_status")
    ).drain()


def stream_eight_week_volume(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track the blood volume drawn per patient in eight-week windows that slide weekly."""
    stream_df = stream_table(spark, data_dir, "blood_draws")
    output_dir = resolve_output_folder(spark, store_dir, "weekly_volume")
    return start_eight_week_volume(stream_df, output_dir).drain()


def stream_collection_episodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group each patient's incoming draws into episodes separated by gaps of over eight weeks."""
    stream_df = stream_table(spark, data_dir, "blood_draws")
    return start_collection_episodes(
        stream_df, resolve_output_folder(spark, store_dir, "episodes")
    ).drain()
