"""Equi-joins that use salting to spread hot keys across tasks.

Spark's adaptive skew handling does not apply to a join whose other side is an aggregate, nor to
the right side of a left join. Both are common here, with a pooled donor or a placeholder name as
the hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cryoledger.functions.codes import collection_literal
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.sizing import (
    broadcast_threshold,
    estimated_bytes,
    can_broadcast,
    needs_shuffle,
    shuffle_partitions,
)
from cryoledger.workspace import materialize

# Minimum target size of a salt bucket. Otherwise buckets match the average shuffle partition size.
LEAST_ROWS_PER_PIECE = 5_000

# Keys are counted on a sample in which a minimum-size salt bucket has about this many rows.
_SAMPLED_ROWS_PER_SALT_BUCKET = 50

_WIDE_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_SALT_GRIDS_SCHEMA = (
    "array<struct<_key: bigint, _left_pieces: bigint, _right_pieces: bigint>>"
)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    few_on_right: bool = False,
    left_like: DataFrame | None = None,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``left.join(right, keys, how)``, spreading hot keys across tasks.

    ``how`` is ``inner`` or ``left``. If a side can be broadcast within Spark's threshold, no
    shuffle is needed and a plain join is used; otherwise the join is salted.
    Set ``few_on_right`` if ``right`` has only a few rows per key, which saves a scan.

    A side that requires a shuffle is materialized before it is sampled for hot keys. To avoid
    that, pass a cheap-to-scan DataFrame with the same hot keys as ``left_like`` or ``right_like``.
    """
    threshold = broadcast_threshold(left.sparkSession)
    if can_broadcast(left, right):
        return left.join(right, list(keys), how)
    right = _materialize_if_derived(right) if right_like is None else right
    if estimated_bytes(right) <= threshold:
        return left.join(right, list(keys), how)
    left = _materialize_if_derived(left) if left_like is None else left
    if how == "inner" and estimated_bytes(left) <= threshold:
        return left.join(right, list(keys), how)
    hints = {
        "few_on_right": few_on_right,
        "left_like": left_like,
        "right_like": right_like,
    }
    return salted_join(left, right, keys, how, **hints)


def _materialize_if_derived(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it needs a shuffle, to get its size and avoid recomputing it to sample."""
    return materialize(df) if needs_shuffle(df) else df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    few_on_right: bool = False,
    left_like: DataFrame | None = None,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, splitting each hot key into a grid of left by right salt buckets.

    Each row is assigned to one bucket on its own side and replicated to every bucket on the other
    side, so each pair of rows matches in exactly one cell. Only rows with hot keys are replicated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    if how == "left" and right_like is not None:
        raise ValueError("A left join must count the keys of its right side itself.")
    keys = list(keys)
    right = right.dropna(subset=keys)
    sides_to_sample = {"left": left if left_like is None else left_like}
    if not few_on_right:
        sides_to_sample["right"] = (
            right if right_like is None else right_like.dropna(subset=keys)
        )
    hot_keys = _hot_key_grids(
        sides_to_sample, keys, shuffle_partitions(left.sparkSession)
    )
    if not hot_keys:
        return left.join(right, keys, how)

    grids = left.sparkSession.range(0, 1, 1, 1).select(
        F.inline(collection_literal(hot_keys, _SALT_GRIDS_SCHEMA))
    )
    salted_left = _assign_salt_buckets(left, grids, keys, own="left", other="right")
    salted_right = _assign_salt_buckets(right, grids, keys, own="right", other="left")
    salted_right = salted_right.drop("_copied").withColumn("_matched", F.lit(True))
    joined = salted_left.join(salted_right, [*keys, "_left_piece", "_right_piece"], how)
    # A left row is only replicated if its key has many matches, so an unmatched replica just
    # landed in an empty salt bucket and can be dropped.
    return joined.filter("_matched OR NOT _copied").drop(
        "_left_piece", "_right_piece", "_copied", "_matched"
    )


def _hot_key_grids(
    sides: dict[str, DataFrame], keys: list[str], partitions: int
) -> list[dict]:
    """Return the hash and per-side salt bucket counts of each key too large for one partition.

    There cannot be more hot keys than partitions, so the result is safe to collect without a limit.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / LEAST_ROWS_PER_PIECE)
    sampled = union_by_name(
        df.select(F.xxhash64(*keys).alias("_key"), F.lit(side).alias("side")).sample(
            fraction, 0
        )
        for side, df in sides.items()
    )
    counts = sampled.groupBy("_key").agg(
        F.expr("count_if(side = 'left') AS left_rows"),
        F.expr("count_if(side = 'right') AS right_rows"),
    )
    total_rows = counts.agg(F.expr("sum(left_rows + right_rows)")).scalar()
    bucket_size = F.greatest(
        total_rows / partitions, F.lit(fraction * LEAST_ROWS_PER_PIECE)
    )

    def count_buckets(side: str) -> Column:
        return F.greatest(F.ceil(F.col(f"{side}_rows") / bucket_size), F.lit(1)).alias(
            f"_{side}_pieces"
        )

    grids = counts.select("_key", count_buckets("left"), count_buckets("right"))
    return [
        grid.asDict()
        for grid in grids.filter("_left_pieces * _right_pieces > 1").collect()
    ]


def _assign_salt_buckets(
    df: DataFrame, grids: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    own_bucket_count = F.coalesce(f"_{own}_pieces", F.lit(1))
    other_bucket_count = F.coalesce(f"_{other}_pieces", F.lit(1))
    salt = _salt(df, keys)
    return df.join(
        F.broadcast(grids), F.xxhash64(*keys) == F.col("_key"), "left"
    ).select(
        *df.columns,
        F.when(own_bucket_count > 1, F.pmod(salt, own_bucket_count))
        .otherwise(0)
        .alias(f"_{own}_piece"),
        F.explode(F.sequence(F.lit(0), other_bucket_count - 1)).alias(
            f"_{other}_piece"
        ),
        (other_bucket_count > 1).alias("_copied"),
    )


def _salt(df: DataFrame, keys: list[str]) -> Column:
    """Hash the non-key columns into a salt, avoiding reading wide columns where possible.

    The partition ID separates identical rows. Unlike a random salt, it is deterministic across
    task retries, so no row is duplicated or lost.
    """
    non_key_fields = [field for field in df.schema if field.name not in keys]
    narrow_fields = [
        field for field in non_key_fields if not isinstance(field.dataType, _WIDE_TYPES)
    ]
    return F.xxhash64(
        *(field.name for field in narrow_fields or non_key_fields),
        F.spark_partition_id(),
    )
