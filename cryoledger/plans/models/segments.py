"""Donor segmentation by number and type of draws."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.codes import collection_literal
from cryoledger.operators.clustering import k_means
from cryoledger.plans.bank import Biobank
from cryoledger.protocol import PROCESSING_TYPES
from cryoledger.workspace import materialize


def segment_donors(draws: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster donors with k-means on log-transformed draw counts per standard processing type.

    Segments are numbered by descending size, and ``distance`` is measured from the centroid.
    Clustering runs on the distinct feature vectors, of which there are far fewer than donors.
    """
    features = list(PROCESSING_TYPES)
    feature_exprs = [
        f"ln(1 + count_if(proc_type = '{t}')) AS {c}"
        for c, t in PROCESSING_TYPES.items()
    ]
    donors = materialize(
        draws.filter("pid IS NOT NULL").groupBy("pid").agg(*map(F.expr, feature_exprs))
    )
    profiles = materialize(
        donors.groupBy(features).agg(
            F.count("*").alias("weight"), F.min("pid").alias("least_pid")
        )
    )
    model = k_means(profiles, features, num_segments)

    ranked = (
        profiles.groupBy(model.cluster().alias("cluster"))
        .agg(F.sum("weight").alias("donors"), F.min("least_pid").alias("least_pid"))
        .orderBy(F.desc("donors"), "least_pid")
        .take(num_segments)
    )
    cluster_ids = collection_literal(
        [segment.cluster for segment in ranked], "array<int>"
    )
    donor_counts = collection_literal(
        [segment.donors for segment in ranked], "array<bigint>"
    )
    return (
        donors.withColumn("cluster", model.cluster())
        .withColumn(
            "segment_no", F.array_position(cluster_ids, F.col("cluster")).cast("int")
        )
        .select(
            "pid",
            "segment_no",
            F.try_element_at(donor_counts, "segment_no").alias("segment_size"),
            model.distance("cluster").alias("distance"),
        )
    )


def donor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster donors into four segments by the type and number of samples donated."""
    return segment_donors(Biobank(spark, data_dir).draws())
