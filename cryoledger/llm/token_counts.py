"""Corpus token counts for any context limit, computed from an exact document length histogram.

A corpus of ``t`` tokens has at most ``sqrt(2 * t) + 1`` distinct lengths, so the histogram is
small. It can be stored and queried repeatedly without tokenizing the corpus again.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.llm.encoding import distribute_encoder
from cryoledger.llm.tables import read_corpus_table, sanitize_text
from cryoledger.operators.sizing import repartition_if_small
from cryoledger.workspace import materialize_with_metrics


def length_histogram(
    docs: DataFrame, vocabulary_path: str | None = None, special_as_text: bool = False
) -> DataFrame:
    """Return one row per encoded length ``n_tokens``, with ``n_documents`` and suffix sums.

    ``documents_at_least`` and ``tokens_at_least`` cover documents of at least this length.
    ``truncated_tokens`` is the corpus token count after truncating all documents to this length.
    ``total_documents`` and ``total_tokens`` are the same in every row.

    Texts are encoded in full, without adding special tokens. Null or empty text has length 0, and
    duplicate rows are counted each time. Only ``text`` is read. Empty input gives no rows.
    """
    get_encoder = distribute_encoder(
        docs.sparkSession, vocabulary_path, special_as_text
    )

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, lengths in get_encoder().encode(batch["text"]):
                length_counts = np.unique(lengths, return_counts=True)
                yield pa.record_batch(list(length_counts), ["n_tokens", "n_documents"])

    histogram, totals = materialize_with_metrics(
        repartition_if_small(docs.select(sanitize_text().alias("text")))
        .mapInArrow(count_lengths, "n_tokens bigint, n_documents bigint")
        .groupBy("n_tokens")
        .agg(F.sum("n_documents").alias("n_documents")),
        F.expr("coalesce(sum(n_documents), 0) AS documents"),
        F.expr("coalesce(sum(n_documents * n_tokens), 0) AS tokens"),
    )
    return _with_suffix_sums(histogram).selectExpr(
        "*",
        f"{totals['tokens']} - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
        f"{totals['documents']}L AS total_documents",
        f"{totals['tokens']}L AS total_tokens",
    )


def _with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Compute suffix sums within blocks of lengths, then add the totals of all later blocks.

    Block boundaries are perfect squares, so no window partition has more than about
    ``2 * sqrt(max(n_tokens))`` rows.
    """
    histogram_with_blocks = histogram.selectExpr(
        "*", "n_documents * n_tokens AS tokens", "int(sqrt(n_tokens)) AS block"
    )
    later_blocks_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = histogram_with_blocks.groupBy("block").agg(
        F.zeroifnull(F.sum(F.sum("n_documents")).over(later_blocks_window)).alias(
            "later_documents"
        ),
        F.zeroifnull(F.sum(F.sum("tokens")).over(later_blocks_window)).alias(
            "later_tokens"
        ),
    )
    block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    documents_at_least = F.sum("n_documents").over(block_window) + F.col(
        "later_documents"
    )
    tokens_at_least = F.sum("tokens").over(block_window) + F.col("later_tokens")
    return histogram_with_blocks.join(block_offsets, "block").select(
        "n_tokens",
        "n_documents",
        documents_at_least.alias("documents_at_least"),
        tokens_at_least.alias("tokens_at_least"),
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_lost`` and ``tokens_kept`` for each ``context_limit``.

    A document exactly at the limit is not truncated. An empty histogram gives no rows.
    """

    def total_above_limit(suffix_sum_col: str) -> Column:
        exceeds_limit = F.col("n_tokens") > F.col("context_limit")
        return F.zeroifnull(F.max(F.when(exceeds_limit, F.col(suffix_sum_col))))

    num_truncated = total_above_limit("documents_at_least")
    tokens_lost = total_above_limit("tokens_at_least") - num_truncated * F.col(
        "context_limit"
    )
    context_limit = F.explode(F.lit(list(context_limits)).cast("array<bigint>"))
    return (
        histogram.withColumn("context_limit", context_limit)
        .groupBy("context_limit")
        .agg(
            num_truncated.alias("documents_cut"),
            tokens_lost.alias("tokens_lost"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact document length quantile for each probability, given in ``share``.

    This is the smallest ``n_tokens`` whose cumulative fraction of documents is at least ``share``.
    An empty histogram gives no rows.
    """
    decimal_probabilities = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    return (
        histogram.withColumn("share", F.explode(decimal_probabilities))
        .filter(
            "total_documents - documents_at_least + n_documents >= share * total_documents"
        )
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def token_lengths(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return the token length histogram of all documents, with cumulative totals at each length."""
    return length_histogram(
        read_corpus_table(spark, data_dir, "documents"), vocabulary_path
    )
