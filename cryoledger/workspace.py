"""Store intermediate results on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.projection import union_by_name

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cryoledger-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this Spark application's path under the shared directory."""
    return f"{get_shared_folder(spark)}/cryoledger-{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's directory."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a Parquet table and read it back.

    This truncates the lineage, and downstream joins are planned from the table's actual size rather
    than an estimate. Filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = df.sparkSession
    path = new_folder(spark, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in one job so that they share scans and shuffles."""
    tagged_dfs = [df.withColumn("_table", F.lit(i)) for i, df in enumerate(dfs)]
    combined_df = materialize(union_by_name(tagged_dfs), partition_by="_table")
    return [
        combined_df.filter(f"_table = {i}").select(df.columns)
        for i, df in enumerate(dfs)
    ]


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the named aggregates ``metrics`` in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics)), observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably. Unlike `materialize`, this preserves partition and row order."""
    spark = df.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
