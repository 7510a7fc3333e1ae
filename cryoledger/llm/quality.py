"""Document-level quality rules and host-level quality filtering.

If most of a host's documents violate the rules, all of its documents are rejected. Each host's
failure rate is first shrunk towards the mean across hosts, so that a small site is not rejected
because of two bad pages.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cryoledger.functions import ColumnOrName
from cryoledger.llm.tables import pack_row, read_corpus_table, unpack_row, sanitize_text
from cryoledger.operators.joins import balanced_join
from cryoledger.workspace import materialize, materialize_with_metrics

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Violating a base rule rejects the document. The other rules only affect its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = {
    **BASE_RULES,
    "symbol_heavy": "100 * n_symbols > 10 * word_chars",
    "repeats_lines": "100 * n_dup_lines > 5 * n_words",
}

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_METRICS_TYPE = pa.struct(dict.fromkeys(QUALITY_METRICS, pa.int64()))

# Bounds on the prior strength, in pseudo-documents. The maximum applies if hosts do not differ.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


def _compute_text_metrics(text: str) -> tuple[int, ...]:
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    num_spaces = len(text_bytes) - len(text_bytes.translate(None, _WHITE_SPACE))
    num_symbols = len(text_bytes) - len(text_bytes.translate(None, _SYMBOLS))
    return (
        len(words),
        len(text) - num_spaces,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(zip(*(words[shift:] for shift in range(_REPEAT_WINDOW))))
    counts = Counter(ngrams)
    num_covered = covered_until = 0
    if len(counts) < len(ngrams):
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                num_covered += start + _REPEAT_WINDOW - max(start, covered_until)
                covered_until = start + _REPEAT_WINDOW
    return num_covered


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add ``QUALITY_METRICS`` computed over the full ``text``, replacing columns of the same name.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a repeated 5-gram. All metrics are 0 for null or empty text.
    """

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_metrics(text.as_py()) for text in texts], _METRICS_TYPE
        )

    doc_metrics = pack_row(docs, measures=compute_metrics(sanitize_text())).select(
        "row", "measures.*"
    )
    return unpack_row(doc_metrics, *QUALITY_METRICS)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with a weight of ``strength`` pseudo-documents."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, inverse_size: float
    ) -> "BetaPrior":
        """Fit the prior to the moments of the host failure rates, excluding sampling variance."""
        bernoulli_variance = mean * (1 - mean)
        between_host_variance = variance - bernoulli_variance * inverse_size
        if between_host_variance <= 0 or inverse_size >= 1:
            return cls(mean, _STRONGEST_PRIOR)
        strength = bernoulli_variance * (1 - inverse_size) / between_host_variance - 1
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrink(self, num_failures: Column, num_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return self.mean + (num_failures - self.mean * num_documents) / (
            num_documents + self.strength
        )


def _violates_any_rule(rules: dict[str, str]) -> Column:
    return F.expr(" OR ".join(rules.values()))


def evaluate_host_quality(
    doc_metrics: DataFrame, host: ColumnOrName = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return failure counts by rule, ``host_failure_rate`` and ``host_rejected`` per ``host``.

    A host is rejected if its smoothed failure rate is strictly greater than both
    ``max_failure_rate`` and the mean across hosts. Hosts are weighted equally in the prior,
    regardless of size. Duplicate rows are counted each time, and rows with a null host are ignored.
    """
    raw_rate = F.col("failures") / F.col("documents")
    host_stats, moments = materialize_with_metrics(
        doc_metrics.groupBy(_as_column(host).alias("host"))
        .agg(
            F.count("*").alias("documents"),
            F.count_if(_violates_any_rule(HOST_RULES)).alias("failures"),
            *(
                F.count_if(F.expr(rule)).alias(name)
                for name, rule in HOST_RULES.items()
            ),
        )
        .where("host IS NOT NULL"),
        F.zeroifnull(F.avg(raw_rate)).alias("mean"),
        F.zeroifnull(F.var_pop(raw_rate)).alias("variance"),
        F.zeroifnull(F.avg(1 / F.col("documents"))).alias("inverse_size"),
    )
    prior = BetaPrior.from_moments(**moments)
    smoothed_rate = F.round(prior.shrink(F.col("failures"), F.col("documents")), 9)
    threshold = max(max_failure_rate, round(prior.mean, 9))
    return host_stats.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": smoothed_rate > threshold}
    )


def apply_host_rules(
    doc_metrics: DataFrame, host: ColumnOrName = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``host_failure_rate`` and ``host_rejected`` to every row.

    ``doc_metrics`` is the output of ``with_quality_metrics`` and is evaluated twice. For web pages,
    pass ``try_parse_url(url, 'HOST')`` as ``host``. A document is kept if it passes the base rules
    and its host is not rejected; if the host is null, only the base rules apply. Empty input gives
    empty output, and the new columns replace existing columns of the same name.
    """
    host_quality = evaluate_host_quality(doc_metrics, host, max_failure_rate)
    flagged_docs = balanced_join(
        pack_row(
            doc_metrics,
            host=_as_column(host),
            base_failed=_violates_any_rule(BASE_RULES),
        ),
        host_quality.select("host", "host_failure_rate", "host_rejected"),
        ["host"],
        "left",
        few_on_right=True,
    ).fillna({"host_rejected": False})
    flagged_docs = flagged_docs.withColumn(
        "kept", F.expr("NOT base_failed AND NOT host_rejected")
    )
    return unpack_row(
        flagged_docs, "base_failed", "kept", "host_failure_rate", "host_rejected"
    )


def _as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter flags for every document, using ``source`` as the host."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return apply_host_rules(materialize(with_quality_metrics(docs).drop("text"))).drop(
        "source"
    )
