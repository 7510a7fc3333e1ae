"""Pipeline that turns raw documents into a sharded training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory.
Each stage's output is materialized, so losing an executor never recomputes a whole stage.
All stages preserve their input columns and accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.llm.decontamination import flag_contaminated
from cryoledger.llm.jaccard import drop_near_duplicates
from cryoledger.llm.mixing import mix_sources, explode_copies
from cryoledger.llm.quality import apply_host_rules, with_quality_metrics
from cryoledger.llm.sharding import assign_shards
from cryoledger.llm.tables import read_corpus_table
from cryoledger.workspace import materialize


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the row in ``original`` so it cannot be overwritten."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("original"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, null and repetitive texts, and entire sources that mostly fail these rules."""
    return (
        apply_host_rules(with_quality_metrics(_wrap_original_row(docs)))
        .filter("kept")
        .select("original.*")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest ID and all texts with no words."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged = flag_contaminated(
        _wrap_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("original.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to meet its target."""
    return explode_copies(mix_sources(_wrap_original_row(docs))).select("original.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``slot`` and ``shard``. Rows with the same ID, even null, share a shard."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the mix with shard assignments."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
