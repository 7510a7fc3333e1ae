"""Incremental aggregations that use their output table as state."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cryoledger.streaming.runner import RunningStream, start
from cryoledger.streaming.tables import KeyedTable
from cryoledger.workspace import materialize


def start_incremental_aggregation(
    stream_df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    every: str | None = None,
    schema: str | None = None,
) -> RunningStream:
    """Maintain a keyed table equal to ``aggregate`` applied to all input received so far.

    ``aggregate`` reduces its input to one row per key. ``merge`` takes the existing aggregates for
    a batch's keys and the batch's own aggregates, and returns the rows to upsert. No state is held
    in executor memory between batches, and each batch is aggregated before the merge. Pass the
    output ``schema`` if ``aggregate`` runs actions and so cannot be applied to the stream.
    """
    spark = stream_df.sparkSession
    table = KeyedTable(
        spark, f"{output_dir}/table", schema or aggregate(stream_df).schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = aggregate(batch_df)
        if batch_id > 0:
            updates_df = materialize(updates_df)
            updates_df = merge(table.stored_rows(updates_df, batch_id), updates_df)
        table.upsert(updates_df, batch_id)

    query = start(stream_df.writeStream.foreachBatch(upsert_batch), output_dir, every)
    return RunningStream([query], table.read)
