"""Size estimation and size-based partitioning helpers."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTES_PER_TASK = 64 * 2**20
_SHUFFLE_OPERATOR_PATTERN = re.compile(r"\b(Aggregate|Join|Window)\b")


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the tables ``df`` reads. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to decide whether to broadcast ``df``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the optimized plan of ``df`` contains an aggregation, join or window."""
    return bool(
        _SHUFFLE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().optimizedPlan().toString()
        )
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def can_broadcast(*dfs: DataFrame) -> bool:
    """Return whether the combined source size of ``dfs`` is within the broadcast threshold."""
    return sum(map(source_bytes, dfs)) <= broadcast_threshold(dfs[0].sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, fanout: int) -> DataFrame:
    """Repartition ahead of a fan-out, since Spark would size tasks by the input alone."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_partitions = max(source_bytes(df) * fanout // _BYTES_PER_TASK, cores)
    return df.repartition(min(num_partitions, shuffle_partitions(spark)))


def repartition_if_small(df: DataFrame, bytes_per_task: int = 2**19) -> DataFrame:
    """Repartition ``df`` to increase parallelism if its scan has too few tasks for its size.

    Intended for rows that are expensive to process, such as whole files. Large tables are returned
    unchanged: their scan already uses every core, and repartitioning would shuffle all the data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, source_bytes(df) // bytes_per_task)
    if num_partitions < 2 or num_partitions < 2 * df.rdd.getNumPartitions():
        return df
    return df.repartition(num_partitions)


def split_files_by_size(
    files: DataFrame, content_column: str, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``files`` into those of at most ``max_bytes`` and the rest (None if there are none).

    The check requires a scan, which is skipped if the table is too small to hold a larger file.
    """
    is_large = F.octet_length(content_column) > max_bytes
    if source_bytes(files) <= max_bytes or files.filter(is_large).count() == 0:
        return files, None
    return files.filter(~is_large), files.filter(is_large)
