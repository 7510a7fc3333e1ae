"""Approximate distinct donor counts, using sketches that can be updated incrementally."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.functions.sketches import (
    estimate_distinct_count,
    sketch_union_agg,
    sketch_agg,
)
from cryoledger.plans.bank import Biobank


def build_monthly_sketches(draws: DataFrame) -> DataFrame:
    """Build a ``donors`` cardinality sketch for each processing type and month."""
    return (
        draws.dropna(subset=["pid", "proc_type"])
        .groupBy("proc_type", F.last_day("collection_date").alias("month_end"))
        .agg(sketch_agg("pid").alias("donors"))
    )


def update_sketches(sketches: DataFrame, new_draws: DataFrame) -> DataFrame:
    """Merge draws from any month into the existing sketches. The merge is idempotent."""
    all_sketches = sketches.unionByName(build_monthly_sketches(new_draws))
    return all_sketches.groupBy("proc_type", "month_end").agg(
        sketch_union_agg("donors").alias("donors")
    )


def estimate_donors_over_time(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct donor counts for each processing type."""
    cumulative_sketch = sketch_union_agg("donors").over(
        Window.partitionBy("proc_type").orderBy("month_end")
    )
    return sketches.select(
        "proc_type",
        "month_end",
        estimate_distinct_count("donors").alias("month_donors"),
        estimate_distinct_count(cumulative_sketch).alias("cumulative_donors"),
    )


def approx_cumulative_donors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Estimate cumulative distinct donors by processing type and month.

    The monthly sketches are published as ``donor_sketches``. If ``since`` is set, they are updated
    incrementally with draws entered on or after that date, or with a null ``entered_at``. Older
    draws are filtered out during the scan, so they are neither parsed nor aggregated.
    """
    bank = Biobank(spark, data_dir, store_dir)
    if since is None:
        sketches = build_monthly_sketches(bank.draws())
    else:
        is_new = (
            f"entered_at IS NULL OR entered_at >= TIMESTAMP_NTZ '{since.isoformat()}'"
        )
        sketches = update_sketches(
            bank.store.read("donor_sketches"), bank.draws().filter(is_new)
        )
    return estimate_donors_over_time(bank.store.publish("donor_sketches", sketches))
