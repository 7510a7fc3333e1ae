"""Distributed row numbering for groups of any size.

``row_number`` over a window sends a whole group to one task. These operators range-partition and
sort the rows so that a large group spans many partitions. Each partition numbers its own rows, and
only the per-partition row counts are combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cryoledger.functions import ColumnOrName
from cryoledger.functions.codes import collection_literal
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.workspace import checkpoint, materialize


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows, adding the partition ID ``_range`` and a consecutive ``_position`` within it."""
    # Use the input partition ID as the last sort key so that ties can span several partitions.
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )


def _summarize_ranges(sorted_df: DataFrame, group: Sequence[str]) -> DataFrame:
    return sorted_df.groupBy(*group, "_range").agg(
        F.min("_position").alias("first_position"), F.count("*").alias("run_rows")
    )


def with_group_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add ``name``, a 1-based row number per group by ``order``. Group keys must not be null."""
    sorted_df = materialize(_range_partition_and_sort(df, [*group, *order]))
    cumulative_rows = F.sum("run_rows").over(
        Window.partitionBy(*group).orderBy("_range")
    )
    offsets = _summarize_ranges(sorted_df, group).select(
        *group,
        "_range",
        (cumulative_rows - F.expr("run_rows + first_position - 1")).alias("_shift"),
    )
    joined = balanced_join(sorted_df, offsets, [*group, "_range"], few_on_right=True)
    return joined.select(*df.columns, F.expr("_position + _shift").alias(name))


def number_all(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Prepend the column ``name``, a global 1-based row number by ``order``.

    The result stays sorted across partitions, so writing it produces files that are globally
    sorted when read in filename order.
    """
    sorted_df = checkpoint(_range_partition_and_sort(df, order))
    partition_stats = {
        stats["_range"]: stats for stats in _summarize_ranges(sorted_df, []).collect()
    }
    offsets = [0] * (max(partition_stats, default=0) + 1)
    next_row_number = 1
    for partition_id, stats in sorted(partition_stats.items()):
        offsets[partition_id] = next_row_number - stats.first_position
        next_row_number += stats.run_rows
    offset = F.get(collection_literal(offsets, "array<bigint>"), "_range")
    return sorted_df.select((F.col("_position") + offset).alias(name), *df.columns)


def pair_by_rank(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    left_order: Sequence[ColumnOrName],
    right_order: Sequence[ColumnOrName],
) -> DataFrame:
    """Join each group's k-th left row to its k-th right row, or to nulls if there is none.

    The inputs must share only the ``group`` columns. Each right row is matched at most once.
    """
    combined = union_by_name(
        [
            left.withColumn("_takes", F.lit(True)),
            right.withColumn("_takes", F.lit(False)),
        ]
    )
    ranked = with_group_row_number(
        combined, [*group, "_takes"], [*left_order, *right_order], "_turn"
    )
    ranked_left = ranked.filter("_takes").select(*left.columns, "_turn")
    ranked_right = ranked.filter("NOT _takes").select(*right.columns, "_turn")
    return ranked_left.join(ranked_right, [*group, "_turn"], "left").drop("_turn")
