"""Mergeable sketches for approximate distinct counts.

A theta sketch retains the smallest hashes of its values. Unlike HyperLogLog's running estimate, it
depends only on the set of values, not on ordering, duplicates or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cryoledger.functions import ColumnOrName

# 16,384 hashes: at most 128 KiB, exact below that count and with a 0.8% standard error above it.
_LOG_HASHES = 14


def sketch_agg(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.theta_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _LOG_HASHES
    )


def sketch_union_agg(sketch: ColumnOrName) -> Column:
    """Aggregate sketches into their union."""
    return F.theta_union_agg(sketch, _LOG_HASHES)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Return the estimated number of distinct values in a sketch."""
    return F.theta_sketch_estimate(sketch)
