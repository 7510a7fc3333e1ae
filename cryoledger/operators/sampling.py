"""Exact-size stratified sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cryoledger.operators.joins import balanced_join
from cryoledger.workspace import materialize

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in_n: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(size / one_in_n)`` distinct rows per stratum, adding ``stratum_size``.

    Rows are hashed with the seed and the lowest hashes are selected, so the result is independent
    of row order, duplicates and partitioning. A 4,096-bucket histogram of the hashes identifies the
    buckets to sample from. Only those are sorted, each separately, so no task sees a whole stratum.
    """
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), *df.columns)
    bucket = F.shiftright(row_hash, 64 - _BUCKET_BITS).alias("_bucket")
    stratum_window = Window.partitionBy(stratum_col)
    selected_buckets = materialize(
        df.distinct()
        .groupBy(stratum_col, bucket)
        .agg(F.count("*").alias("members"))
        .withColumns(
            {
                "stratum_size": F.sum("members").over(stratum_window),
                "so_far": F.sum("members").over(stratum_window.orderBy("_bucket")),
            }
        )
        .selectExpr(
            stratum_col,
            "_bucket",
            "stratum_size",
            f"(stratum_size + {one_in_n - 1}) DIV {one_in_n} - (so_far - members) AS _places_left",
        )
        .filter("_places_left > 0")
    )
    keys = [stratum_col, "_bucket"]
    bucket_window = Window.partitionBy(keys).orderBy(row_hash, *df.columns)
    return (
        balanced_join(df.select("*", bucket), selected_buckets, keys, few_on_right=True)
        .distinct()
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter("_place <= _places_left")
        .select(*df.columns, "stratum_size")
    )
