"""Lineage of split specimens, parsed from the freezer sheet comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.graph import trace_to_roots
from cryoledger.plans.bank import Biobank

SPLIT_NOTE_PREFIX = "Split from "


def trace_split_lineage(box_slots: DataFrame) -> DataFrame:
    """Return each split specimen's parent, root and generation; set ``in_loop`` if it has no root.

    If a specimen's tubes reference several sources, the minimum source id is used as its parent.
    """
    source_id = F.substr("comment_text", F.lit(len(SPLIT_NOTE_PREFIX) + 1))
    parents = (
        box_slots.filter(F.startswith("comment_text", F.lit(SPLIT_NOTE_PREFIX)))
        .select(F.col("specimen_id").alias("node"), source_id.alias("source"))
        .filter("node IS NOT NULL AND source <> ''")
        .groupBy("node")
        .agg(F.min("source").alias("parent"))
    )
    return trace_to_roots(parents).selectExpr(
        "node AS specimen_id",
        "parent AS parent_id",
        "root AS root_id",
        "int(steps) AS generations",
        "root IS NULL AS in_loop",
    )


def specimen_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every split specimen back to its root specimen."""
    return trace_split_lineage(Biobank(spark, data_dir).table("box_slots"))
