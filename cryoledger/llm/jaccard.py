"""Find near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

The result is the connected components of the similarity graph. Almost all pairs in a duplicate
group match, so they are never enumerated: a pair is compared only if it is not yet connected.

1. Collapse identical texts into one node, and index the segments of each node.
2. Prune nodes with enough unique segments to rule out any match, which is most of them. Compare
   each remaining node with its most likely match, which connects most groups.
3. Reindex nodes that still share most of their tokens with other components, using one-deletion
   neighbourhoods. Each node probes its cheapest posting lists that include other components,
   reading a few members of each list at first and all of them in the final pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from cryoledger.llm import pigeonhole
from cryoledger.llm.batches import iter_batch_slices
from cryoledger.llm.components import merge_components, with_component_columns
from cryoledger.llm.segments import BAND_TYPE, NEIGHBOURHOOD_TYPE, SimilarityConfig
from cryoledger.llm.tables import pack_row, read_corpus_table, unpack_row
from cryoledger.operators.prefilter import KeyBloomFilter
from cryoledger.workspace import materialize, materialize_with_metrics, session_settings

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig(shingle_words=5, percent=80)

# Long posting lists are scanned to FIRST_DEPTH, then DEPTH_GROWTH times deeper on each pass, and
# finally in full. Before the final pass, a node verifies at most EARLY_TRIES candidates per pass.
FIRST_DEPTH, DEPTH_GROWTH, EARLY_TRIES = 8, 512, 4

_BYTES_PER_SLICE = 2**18

_SPARK_CONF = {
    # Common passages and large duplicate groups create hot keys, so skewed partitions must be split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Every step is materialized, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class _DuplicateGroups:
    rows: DataFrame  # doc_id and digest of every input row
    repeated: DataFrame  # Digests that occur in more than one row
    texts: DataFrame  # Per digest: n_shingles, component_id, and whether it is the representative


def find_near_duplicate_components(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) per row.

    Full texts are compared, and the similarity threshold is inclusive. A text that is null or has
    no words has no shingles and matches nothing, not even identical texts. Ids are only labels:
    duplicate rows are preserved, rows that share an id are evaluated independently, and null ids
    are ignored when taking the minimum. Other columns are ignored. Empty input gives empty output.
    """
    groups = _group_duplicates(docs, likeness)
    return groups.rows.join(groups.texts, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(n_shingles, 0) AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` per component of ``find_near_duplicate_components``.

    Ties are broken arbitrarily. All columns, and all rows without words, are preserved.
    Rows that a ``KeyBloomFilter`` rules out as duplicates are not shuffled.
    """
    groups = _group_duplicates(docs, likeness)
    digests_to_drop = groups.texts.where("NOT leads").select("digest")
    deduplicated, passthrough = _deduplicate_by_digest(
        docs, groups.repeated.union(digests_to_drop)
    )
    return unpack_row(
        passthrough.unionByName(
            deduplicated.join(digests_to_drop, "digest", "left_anti")
        )
    )


def _has_words() -> Column:
    return F.col("text").rlike(r"[^\x20\x09-\x0D]")


def _text_digest() -> Column:
    return F.when(_has_words(), F.unhex(F.sha2("text", 256)))


def _deduplicate_by_digest(
    docs: DataFrame, digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return packed rows: the first for each digest that may be in ``digests``, and unmatched rows.

    Duplicates are combined map-side before the shuffle, so a very frequent text does not cause skew.
    """
    rows = pack_row(docs, digest=_text_digest())
    candidates, passthrough = KeyBloomFilter(digests).split(
        rows, among="digest IS NOT NULL"
    )
    first_row = F.expr("min_by(row, (row.doc_id IS NULL, row.doc_id)) AS row")
    return candidates.groupBy("digest").agg(first_row), passthrough


def _group_duplicates(docs: DataFrame, likeness: SimilarityConfig) -> _DuplicateGroups:
    docs = docs.select("doc_id", "text")

    def compute_segment_features(tokens: np.ndarray) -> tuple[int, list[dict], bool]:
        bands = list(likeness.whole_segments(tokens))
        return len(tokens), bands, any(band["spare"] < 0 for band in bands)

    with session_settings(docs.sparkSession, _SPARK_CONF):
        rows = materialize(docs.select("doc_id", _text_digest().alias("digest")))
        digest_counts = rows.where("digest IS NOT NULL").groupBy("digest").count()
        duplicate_digests = digest_counts.where("count > 1").select("digest")
        deduplicated, passthrough = _deduplicate_by_digest(docs, duplicate_digests)
        distinct_docs = (
            passthrough.unionByName(deduplicated)
            .select("row.*", "digest")
            .where(_has_words())
        )
        feature_types = {
            "n_shingles": pa.int64(),
            "bands": pa.list_(BAND_TYPE),
            "too_sparse": pa.bool_(),
        }
        nodes = _with_token_features(
            distinct_docs, likeness, compute_segment_features, **feature_types
        )
        nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

        texts = _find_candidate_nodes(docs, nodes)
        connected_nodes = _build_components(texts, likeness).join(
            texts.drop("text"), "node"
        )
        deduplicated = connected_nodes.groupBy("component").agg(
            F.expr("min(doc_id) AS least_id"),
            F.expr("min_by(node, (doc_id IS NULL, doc_id, digest)) AS first"),
        )
        labelled = materialize(
            connected_nodes.join(materialize(deduplicated), "component")
        )
        text_components = nodes.join(
            labelled.select("node", "least_id", "first"), "node", "left"
        ).selectExpr(
            "digest",
            "n_shingles",
            "coalesce(least_id, doc_id) AS component_id",
            "coalesce(node = first, true) AS leads",
        )
        return _DuplicateGroups(rows, duplicate_digests, text_components)


def _find_candidate_nodes(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes the whole-segment filter cannot prune, with their ``leader`` and ``text``."""
    candidate_nodes = materialize(
        nodes.join(pigeonhole.screen_candidate_nodes(nodes), "node", "left")
        .where("leader IS NOT NULL OR too_sparse")
        .select("node", "doc_id", "digest", "leader")
    )
    prefiltered_docs = KeyBloomFilter(candidate_nodes.select("doc_id")).narrow(docs)
    texts = prefiltered_docs.select(
        _text_digest().alias("digest"), "text"
    ).dropDuplicates(["digest"])
    return materialize(texts.join(candidate_nodes, "digest"))


def _build_components(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the connected components of the candidate nodes, in ``merge_components`` format."""

    def to_signed_tokens(tokens: np.ndarray) -> tuple[np.ndarray]:
        return (tokens.view(np.int64),)

    leader_pairs = texts.where("leader <> node").selectExpr("node AS a", "leader AS b")
    components = merge_components(_verified(leader_pairs, texts, likeness))
    labelled = with_component_columns(texts, components).select(
        "node", "component", "text"
    )
    tokenised = _with_token_features(
        labelled, likeness, to_signed_tokens, tokens=pa.list_(pa.int64())
    )
    unresolved_nodes, metrics = materialize_with_metrics(
        pigeonhole.compute_filter_features(tokenised, likeness.percent).join(
            labelled, "node"
        ),
        F.count("*").alias("nodes"),
    )
    return (
        _link_components(unresolved_nodes, components, likeness)
        if metrics["nodes"]
        else components
    )


def _link_components(
    unresolved_nodes: DataFrame, components: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Merge components along all remaining edges, found via the nodes' one-deletion neighbourhoods."""

    def compute_neighbourhoods(tokens: np.ndarray) -> tuple[list[dict]]:
        return (list(likeness.neighbourhoods(tokens)),)

    def get_candidate_pairs(members: DataFrame) -> DataFrame:
        features = with_component_columns(
            unresolved_nodes.drop("text", "component"), components
        )
        return pigeonhole.generate_candidate_pairs(
            probes, members, materialize(features), likeness.percent
        )

    may_be_smaller = F.expr("largest_partner >= size AS may_be_smaller")
    texts = unresolved_nodes.select("node", "component", may_be_smaller, "text")
    indexed = _with_token_features(
        texts, likeness, compute_neighbourhoods, bands=pa.list_(NEIGHBOURHOOD_TYPE)
    )
    postings = materialize(pigeonhole.build_shared_postings(indexed))
    probes, metrics = materialize_with_metrics(
        pigeonhole.choose_probes(postings), F.expr("coalesce(avg(length), 0) AS length")
    )
    members = pigeonhole.get_posting_list_members(postings, probes)
    depth = FIRST_DEPTH
    while EARLY_TRIES * depth < metrics["length"]:
        pairs = get_candidate_pairs(members.where(F.col("position") < depth))
        buckets = pairs.groupBy("a", F.pmod(F.xxhash64("b"), F.lit(EARLY_TRIES)))
        closest_pairs = buckets.agg(F.min_by("b", "distance").alias("b")).select(
            "a", "b"
        )
        components = merge_components(
            _verified(closest_pairs, texts, likeness), components
        )
        depth *= DEPTH_GROWTH
    remaining_pairs = get_candidate_pairs(members).select("a", "b").distinct()
    return merge_components(_verified(remaining_pairs, texts, likeness), components)


def _with_token_features(
    texts: DataFrame,
    likeness: SimilarityConfig,
    compute_features: Callable[[np.ndarray], tuple],
    **feature_types: pa.DataType,
) -> DataFrame:
    """Replace ``text`` with the columns that ``compute_features`` derives from its tokens."""
    passthrough_schema = texts.drop("text").schema
    feature_struct = pa.struct(feature_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _BYTES_PER_SLICE):
                token_sets = likeness.tokens(batch["text"][row_slice].to_pylist())
                features = pa.array(
                    list(map(compute_features, token_sets)), feature_struct
                )
                columns = [
                    *(batch[name][row_slice] for name in passthrough_schema.names),
                    *features.flatten(),
                ]
                yield pa.record_batch(
                    columns, [*passthrough_schema.names, *feature_types]
                )

    return texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        process_partition,
        StructType([*passthrough_schema, *from_arrow_type(feature_struct)]),
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose texts meet the similarity threshold.

    ``b`` can be a heavily skewed join key. It is joined last, when each pair already includes a
    text, so that Spark detects the oversized partition and splits it.
    """

    @F.arrow_udf("boolean")
    def is_similar(a_texts: pa.Array, b_texts: pa.Array) -> pa.Array:
        return pa.array(
            [likeness.links(a.as_py(), b.as_py()) for a, b in zip(a_texts, b_texts)]
        )

    return (
        pairs.join(texts.selectExpr("node AS a", "binary(text) AS a_text"), "a")
        .join(texts.selectExpr("node AS b", "binary(text) AS b_text"), "b")
        .where(is_similar("a_text", "b_text"))
        .select("a", "b")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the minimum id in its near-duplicate group."""
    return find_near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
