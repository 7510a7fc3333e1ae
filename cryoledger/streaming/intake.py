"""Streaming ingestion of blood draw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans.curation.corrections import get_latest_records
from cryoledger.plans.curation.rules import DRAW_COLUMNS, clean_draws
from cryoledger.sources.tables import stream_table
from cryoledger.streaming.runner import (
    RunningStream,
    resolve_output_folder,
    start_aggregation,
    start_appending,
)
from cryoledger.streaming.tables import AppendTable, KeyedTable

_SAMPLE_KEYS = ["pid", "collection_date", "proc_type"]


def start_ingest(
    blood_draws: DataFrame, output_dir: str, every: str | None = None
) -> RunningStream:
    """Append cleaned draws to ``clean/table`` and rows with invalid dates to ``rejects/table``."""
    accepted_df, rejected_df = clean_draws(blood_draws)
    draws = accepted_df.select(*DRAW_COLUMNS, "entered_at")
    clean_stream = start_appending(draws, f"{output_dir}/clean", every)
    rejects_stream = start_appending(rejected_df, f"{output_dir}/rejects", every)
    return RunningStream(
        [*clean_stream.queries, *rejects_stream.queries], clean_stream.read
    )


def start_upsert(
    blood_draws: DataFrame, output_dir: str, every: str | None = None
) -> RunningStream:
    """Upsert the latest record for each specimen. Stale and duplicate records have no effect.

    The state store holds the latest records, so a batch never looks them up in the table.
    """
    latest_df = get_latest_records(blood_draws)
    table = KeyedTable(
        latest_df.sparkSession, f"{output_dir}/table", latest_df.schema, ["sp_id"]
    )
    return RunningStream(
        [start_aggregation(latest_df, table.upsert, output_dir, every)], table.read
    )


def start_sample_deduplication(
    blood_draws: DataFrame, output_dir: str, every: str | None = None
) -> RunningStream:
    """Deduplicate by patient, collection time and type, appending each sample when first seen.

    ``dropDuplicates`` would shuffle every duplicate of a sample to one task, whereas an aggregation
    combines them map-side. It tracks the first and latest batch timestamps of each sample, and the
    sample is new when they are equal.
    """
    samples = (
        clean_draws(blood_draws)
        .accepted.dropna(subset=_SAMPLE_KEYS)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_SAMPLE_KEYS, "volume_drawn")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    new_samples = samples.filter("is_new").drop("is_new")
    table = AppendTable(
        blood_draws.sparkSession, f"{output_dir}/table", new_samples.schema
    )
    query = start_aggregation(new_samples, table.append, output_dir, every)
    return RunningStream([query], table.read)


def stream_draws_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Clean incoming draw records and append them to a table exactly once."""
    stream_df = stream_table(spark, data_dir, "blood_draws")
    return start_ingest(
        stream_df, resolve_output_folder(spark, store_dir, "draws")
    ).drain()


def upsert_draws(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert new entries and corrections to maintain one current draw record per specimen."""
    stream_df = stream_table(spark, data_dir, "blood_draws")
    return start_upsert(
        stream_df, resolve_output_folder(spark, store_dir, "current_draws")
    ).drain()


def stream_unique_samples(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit each collected sample once, dropping duplicates no matter how late they arrive."""
    stream_df = stream_table(spark, data_dir, "blood_draws")
    return start_sample_deduplication(
        stream_df, resolve_output_folder(spark, store_dir, "unique_samples")
    ).drain()
