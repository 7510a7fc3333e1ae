"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cryoledger.workspace import new_folder

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningStream:
    """A streaming job's queries and a callable that reads their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Process all available input, stop the queries and return the output."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if it is not set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    )


def start_aggregation(
    agg_df: DataFrame,
    sink: Callable[[DataFrame, int], object],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming aggregation that writes each batch's updated rows to ``sink``.

    Without a watermark the state is unbounded, so it is stored in RocksDB rather than on the
    executor heap, unless the session is explicitly configured otherwise.
    """
    conf = agg_df.sparkSession.conf
    sc = agg_df.sparkSession.sparkContext
    defaults = dict(_STATE_SETTINGS)
    if sc.master.startswith("local"):
        # State partitions are never coalesced, and 200 state stores is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    missing_conf = {
        key: value for key, value in defaults.items() if conf.get(key, None) is None
    }
    writer = agg_df.writeStream.outputMode("update").foreachBatch(sink)
    # A query copies the session config when it starts, so these can be unset afterwards.
    for key, value in missing_conf.items():
        conf.set(key, value)
    try:
        return start(writer, output_dir, every)
    finally:
        for key in missing_conf:
            conf.unset(key)


def start_appending(df: DataFrame, output_dir: str, every: str | None) -> RunningStream:
    """Append a stream to ``<output_dir>/table`` through Spark's exactly-once file sink."""
    path = f"{output_dir}/table"
    writer = df.writeStream.format("parquet").option("path", path)
    query = start(writer, output_dir, every)
    return RunningStream(
        [query], lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def resolve_output_folder(spark: SparkSession, store_dir: str | None, name: str) -> str:
    """Return a stream's resumable output path in ``store_dir``, or a new path if it is not set."""
    return f"{store_dir}/streams/{name}" if store_dir else new_folder(spark, name)
