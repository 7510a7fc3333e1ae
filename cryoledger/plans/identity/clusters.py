"""Clustering of patient ids by shared medical record numbers (MRNs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.parsing import whole_number
from cryoledger.operators.graph import connected_components
from cryoledger.operators.joins import balanced_join
from cryoledger.plans.bank import Biobank


def find_pid_aliases(id_key: DataFrame) -> DataFrame:
    """Return ``(pid, person_id)`` for pids transitively linked to a lower pid by shared MRNs.

    Each pid gets an edge only to the minimum pid with the same MRN, which yields the same
    connected components as linking every pair.
    """
    mrns = (
        id_key.select("pid", whole_number("mrn").alias("number"))
        .dropna()
        .filter("number > 0")
    )
    shared_mrns = (
        mrns.groupBy("number")
        .agg(F.min("pid").alias("least_pid"), F.max("pid").alias("greatest_pid"))
        .filter("least_pid < greatest_pid")
    )
    edges = balanced_join(mrns, shared_mrns, ["number"], few_on_right=True)
    components = connected_components(edges.selectExpr("pid AS a", "least_pid AS b"))
    return components.toDF("pid", "person_id")


def assign_person_ids(id_key: DataFrame) -> DataFrame:
    """Return every pid with its cluster's minimum pid as ``person_id``, and the cluster size."""
    aliases = find_pid_aliases(id_key)
    cluster_sizes = aliases.groupBy("person_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    pid_to_person = (
        id_key.select("pid")
        .dropna()
        .distinct()
        .join(aliases, "pid", "left")
        .selectExpr("pid", "coalesce(person_id, pid) AS person_id")
    )
    return balanced_join(
        pid_to_person, cluster_sizes, ["person_id"], "left", few_on_right=True
    ).selectExpr("pid", "person_id", "coalesce(cluster_size, 1) AS cluster_size")


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient ids that belong to the same person, based on shared MRNs."""
    return assign_person_ids(Biobank(spark, data_dir).id_key())
