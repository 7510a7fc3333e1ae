"""Reconcile blood draws with freezer storage records."""

from pyspark.sql import DataFrame, SparkSession

from cryoledger.operators.joins import balanced_join
from cryoledger.operators.prefilter import prefilter_by_keys
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.skipping import prune_pages
from cryoledger.plans.curation.rules import clean_draws
from cryoledger.sources.tables import stream_table
from cryoledger.streaming.runner import RunningStream, resolve_output_folder, start
from cryoledger.streaming.tables import AppendTable
from cryoledger.workspace import materialize

# Maximum difference between the collection times in the freezer sheet and the draw record.
TOLERANCE_DAYS = 2

_PAIR_SCHEMA = (
    "pid bigint, sp_id string, drawn_at timestamp_ntz, box string, box_position string"
)


def _union_match_events(blood_draws: DataFrame, box_slots: DataFrame) -> DataFrame:
    """Union both streams, keeping only the required columns and rows with non-null join keys."""
    draws = clean_draws(blood_draws).accepted.selectExpr(
        "true AS is_draw", "pid", "sp_id", "collection_date"
    )
    tubes = box_slots.selectExpr(
        "false AS is_draw",
        "pid",
        "specimen_id AS sp_id",
        "collection_date",
        "box",
        "box_position",
    )
    events = union_by_name([draws, tubes]).dropna(
        subset=["pid", "sp_id", "collection_date"]
    )
    return events.selectExpr("*", "unix_date(date(collection_date)) AS day")


def _join_draws_to_tubes(draw_events: DataFrame, tube_events: DataFrame) -> DataFrame:
    draws = draw_events.filter("is_draw").selectExpr(
        "pid", "sp_id", "collection_date AS drawn_at"
    )
    return (
        balanced_join(tube_events.filter("NOT is_draw"), draws, ["pid", "sp_id"])
        .filter(
            f"abs(drawn_at - collection_date) <= INTERVAL {24 * TOLERANCE_DAYS} HOURS"
        )
        .select("pid", "sp_id", "drawn_at", "box", "box_position")
    )


def prune_history(history: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter the history to the batch's join candidates, reading only pages near its dates."""
    nearby_days = (
        f"explode(sequence(day - {TOLERANCE_DAYS}, day + {TOLERANCE_DAYS})) AS day"
    )
    pruned_df = prune_pages(
        history, "day", batch_df.select("day").distinct().selectExpr(nearby_days)
    )
    return prefilter_by_keys(pruned_df, batch_df.select("pid", "sp_id"))


def start_storage_match(
    blood_draws: DataFrame,
    box_slots: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> RunningStream:
    """Append every draw and boxed tube pair that matches on patient, specimen and time range.

    Either side may arrive first and the other arbitrarily late, so both are retained indefinitely.
    Spark's stream-stream join would keep that state on the executors and send all duplicates of a
    specimen to one task. Instead, events are stored in the Parquet table ``seen``, and each match
    is emitted in the batch in which its second row arrives.
    """
    events = _union_match_events(blood_draws, box_slots)
    history_table = AppendTable(
        events.sparkSession, f"{output_dir}/seen", events.schema, "day"
    )
    output_table = AppendTable(events.sparkSession, f"{output_dir}/table", _PAIR_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = history_table.append(batch_df, batch_id)
        matches = [_join_draws_to_tubes(new_events, new_events)]
        if batch_id > 0:
            history = materialize(
                prune_history(history_table.read(batch_id), new_events)
            )
            matches += [
                _join_draws_to_tubes(new_events, history),
                _join_draws_to_tubes(history, new_events),
            ]
        output_table.append(union_by_name(matches), batch_id)

    query = start(events.writeStream.foreachBatch(process_batch), output_dir, every)
    return RunningStream([query], output_table.read)


def stream_draw_storage_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join the stream of draws to the stream of boxed tubes."""
    draws, slots = (
        stream_table(spark, data_dir, name) for name in ("blood_draws", "box_slots")
    )
    return start_storage_match(
        draws, slots, resolve_output_folder(spark, store_dir, "storage")
    ).drain()
