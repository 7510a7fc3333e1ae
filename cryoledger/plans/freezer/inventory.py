"""Freezer inventory aggregations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.sketches import (
    estimate_distinct_count,
    sketch_union_agg,
    sketch_agg,
)
from cryoledger.functions.specimens import is_available, valid_volume_or_null
from cryoledger.plans.bank import Biobank

_DIMENSIONS = ("disease_db", "processing_type", "collection_year")


def summarize_inventory_by_patient(available_aliquots: DataFrame) -> DataFrame:
    """Aggregate tubes, specimens, boxes and volume by patient and unnormalized processing type."""
    return (
        available_aliquots.filter("processing_type IS NOT NULL")
        .groupBy("pid", "processing_type")
        .agg(
            F.count("*").alias("available_count"),
            F.count_distinct("specimen_id").alias("specimens"),
            F.count_distinct("box").alias("boxes"),
            F.sum(valid_volume_or_null()).alias("volume_ml"),
        )
    )


def build_inventory_cube(filled_slots: DataFrame) -> DataFrame:
    """Build a cube over registry, processing type and year; ``totalled`` is the grouping bitmask.

    Before the grouping sets expand the rows eightfold, tubes are pre-aggregated per block of 64
    consecutive pids, with one bit per patient. Merging these bitmaps gives exact distinct patient
    counts.
    """
    grouping_sets = [
        subset for size in range(4) for subset in combinations(_DIMENSIONS, size)
    ]
    sums = [
        F.sum(name).alias(name)
        for name in ("aliquots", "available_count", "available_ml")
    ]
    return (
        filled_slots.withColumn("collection_year", F.year("collection_date"))
        .groupBy(*_DIMENSIONS, F.shiftright("pid", 6).alias("block"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(pid & 63))) AS pid_bits"),
            F.count("*").alias("aliquots"),
            F.count_if(is_available()).alias("available_count"),
            F.sum(F.when(is_available(), valid_volume_or_null())).alias("available_ml"),
        )
        .groupingSets(
            [["block", *subset] for subset in grouping_sets], "block", *_DIMENSIONS
        )
        .agg(
            F.expr("int(grouping_id()) AS totalled"),
            F.bit_or("pid_bits").alias("pids"),
            *sums,
        )
        .groupBy("totalled", *_DIMENSIONS)
        .agg(F.sum(F.bit_count("pids")).alias("patients"), *sums)
        .select(
            "totalled",
            *_DIMENSIONS,
            "aliquots",
            "patients",
            "available_count",
            "available_ml",
        )
    )


def estimate_donors(filled_slots: DataFrame) -> DataFrame:
    """Estimate distinct donors and specimens by registry and year; merge sketches for subtotals."""
    return (
        filled_slots.dropna(subset=["disease_db", "collection_date"])
        .groupBy("disease_db", F.year("collection_date").alias("collection_year"))
        .agg(
            F.count("*").alias("tubes"),
            sketch_agg("pid").alias("pids"),
            sketch_agg("specimen_id").alias("specimen_ids"),
        )
        .rollup("disease_db", "collection_year")
        .agg(
            F.sum("tubes").alias("aliquots"),
            estimate_distinct_count(sketch_union_agg("pids")).alias("donors"),
            estimate_distinct_count(sketch_union_agg("specimen_ids")).alias(
                "specimens"
            ),
        )
    )


def find_heavy_hitter_donors(
    available_aliquots: DataFrame, one_in: int = 1000
) -> DataFrame:
    """Find patients who account for more than ``1 / one_in`` of the available tubes.

    Counts are exact: partial aggregation reduces the data so much before the shuffle that a
    sketch would save little.
    """
    donor_counts = available_aliquots.groupBy("pid").agg(
        F.count("*").alias("available_count")
    )
    bank_total = donor_counts.agg(F.sum("available_count")).scalar()
    with_total = donor_counts.withColumn("bank_total", bank_total)
    return with_total.filter(f"available_count * {one_in:d} > bank_total")


def available_aliquot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available aliquots for each patient and processing type."""
    return summarize_inventory_by_patient(Biobank(spark, data_dir).available_aliquots())


def inventory_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inventory by registry, processing type and collection year, with all subtotals."""
    return build_inventory_cube(Biobank(spark, data_dir).filled_slots())


def approx_donor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct donors and specimens by registry and year, with subtotals."""
    return estimate_donors(Biobank(spark, data_dir).filled_slots())


def approx_heavy_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find donors who account for more than 0.1% of the available tubes."""
    return find_heavy_hitter_donors(Biobank(spark, data_dir).available_aliquots())
