"""Page-level data skipping for Parquet tables sorted by an integer column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_PAGE = 2_000
_MAX_RANGES = 64


def key_bucket(*keys: str) -> Column:
    """Hash ``keys`` into 65,536 buckets, for use as a sort key if they are not small integers."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 48).cast("int")


def write_sorted(df: DataFrame, column: str, path: str) -> None:
    """Write Parquet files sorted by ``column``, so that each page has a narrow min/max range."""
    writer = df.sortWithinPartitions(column).write
    writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(path)


def prune_pages(df: DataFrame, column: str, lookup_keys: DataFrame) -> DataFrame:
    """Return a superset of the rows of ``df`` whose ``column`` is null or in ``lookup_keys``.

    The column must have low cardinality, like buckets or calendar days. Its values are collected
    into range predicates that can be pushed down to Parquet's page index. If they are too spread
    out to leave gaps worth skipping, a single range is used.
    """
    values = sorted(lookup_keys.agg(F.collect_set(column)).first()[0])
    if not values:
        return df.filter(F.isnull(column))
    gaps = sorted((high - low - 1, low, high) for low, high in zip(values, values[1:]))
    widest_gaps = [gap for gap in gaps[1 - _MAX_RANGES :] if gap[0]]
    if 3 * sum(width for width, _, _ in widest_gaps) < values[-1] - values[0]:
        widest_gaps = []
    bounds = sorted(
        [
            values[0],
            values[-1],
            *(bound for _, *gap_bounds in widest_gaps for bound in gap_bounds),
        ]
    )
    predicates = (
        f"{column} BETWEEN {low} AND {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return df.filter(" OR ".join([f"{column} IS NULL", *predicates]))
