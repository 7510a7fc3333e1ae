"""Mix sources to target weights using Pareto order sampling.

If a source's target is 1.3 times its word count, every document is included once. The remaining 0.3
is sampled without replacement, following Rosén, "On sampling with probability proportional to size"
(1997): documents are ranked by random odds divided by inclusion odds, and the lowest are selected.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.functions.codes import collection_literal
from cryoledger.llm.tables import pack_row, read_corpus_table, unpack_row, sanitize_text
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.numbering import number_all, with_group_row_number
from cryoledger.operators.projection import union_by_name
from cryoledger.workspace import materialize, materialize_with_metrics

# Takes one row per ``source``, with its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANK_BITS, _DIGIT_BITS = 50, 10


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.try_element_at(
            collection_literal(dict(weights), "map<string, double>"), "source"
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(default)))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_all(sources, [F.asc_nulls_last("source")], "turn")
        weight = collection_literal(list(weights), "array<double>")[
            (F.col("turn") - 1) % len(weights)
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


DEFAULT_WEIGHTS = round_robin_weights([3, 1, 2])


def mix_sources(
    docs: DataFrame,
    assign_weights: Weighting = DEFAULT_WEIGHTS,
    share: float = 1.5,
    max_epochs: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` to every document.

    Sizes are word counts. A budget of ``share`` times the total word count is allocated to sources
    by weight. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed. A document is included ``copies`` times, contributing ``taken`` words.

    Each source's sample size is fixed in words: sampling stops as close as possible to its
    ``target``, so the error is at most half a document. Inclusion probability is proportional to
    ``preference``, such as a quality score. It defaults to the logarithm of the size, which
    downweights short fragments.

    Ranks depend only on ``doc_id``, ``text`` and ``seed``, so results are reproducible. Duplicate
    rows tie; if the cutoff falls among them, only as many as needed are selected. Null is treated
    as a separate source. A null or empty text has size 0 and gets only the guaranteed copies. A
    null preference ranks last. Empty input gives empty output. Existing columns with the same
    names are overwritten.
    """
    word_count = F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN)).cast("bigint")
    sampling_weight = (
        F.log1p(word_count) if preference is None else preference.cast("double")
    )
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    packed_docs = pack_row(
        docs,
        stratum=F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        source=F.col("source"),
        size=word_count,
        preference=F.greatest(F.nanvl(sampling_weight, F.lit(0.0)), F.lit(1e-9)),
        lot=(random_bits + 0.5) / 2**52,
    )
    sampling_units = materialize(packed_docs.drop("row"))
    sources = sampling_units.groupBy("stratum", "source").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimals so that the result does not depend on row order.
        F.expr(
            "double(sum(CAST(size * preference AS decimal(28, 9)))) AS preferred_size"
        ),
    )
    plan = _with_targets(
        assign_weights(materialize(sources)), share, max_epochs
    ).selectExpr(
        "stratum",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS certain",
        "target - certain * source_size AS wanted",
        "coalesce(try_divide(wanted, preferred_size), 0) AS chance_per_preference",
    )
    mixed = _flag_sampled_rows(packed_docs, _with_cutoffs(plan, sampling_units))
    mixed = mixed.withColumn("copies", F.col("certain") + F.col("drawn").cast("int"))
    mixed = mixed.withColumn("taken", F.col("copies") * F.col("size"))
    return unpack_row(mixed, "size", "source_size", "target", "taken", "copies")


def _with_targets(
    weighted_sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by raising the words per unit weight until uncapped sources fill the budget."""
    sources, totals = materialize_with_metrics(
        weighted_sources, F.zeroifnull(F.sum("source_size")).alias("words")
    )
    word_cap = F.col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = word_cap <= F.col("weight") * words_per_weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, word_cap))),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 12)"))).cast(
                "double"
            ),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(word_cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (share * totals["words"] - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _pareto_rank() -> Column:
    """Return ``q / (1 + q)`` scaled to an integer, where ``q`` is random odds over inclusion odds."""
    inclusion_prob = F.least(
        F.col("preference") * F.col("chance_per_preference"), F.lit(1.0)
    )
    q_numerator = F.col("lot") * (1 - inclusion_prob)
    q_denominator = (1 - F.col("lot")) * inclusion_prob
    return F.floor(q_numerator / (q_numerator + q_denominator) * (2**_RANK_BITS - 1))


def _with_cutoffs(plan: DataFrame, sampling_units: DataFrame) -> DataFrame:
    """Add ``cutoff`` (the last fully sampled rank) and ``rows_of_next`` (rows to take from the next).

    Uses radix selection to avoid sorting each source. Each pass sums word counts by the next digit
    of the rank and narrows to the bucket where the remaining word budget runs out, so a window
    partition holds at most one row per digit.
    """
    sampling_rates = plan.select("stratum", "chance_per_preference")
    ranked = balanced_join(
        sampling_units.filter("size > 0"),
        sampling_rates,
        ["stratum"],
        few_on_right=True,
    )
    ranked = materialize(ranked.select("stratum", "size", _pareto_rank().alias("rank")))
    rank_bounds = plan.selectExpr(
        "stratum", "wanted", "0L AS low", f"{2**_RANK_BITS} AS high"
    )
    rank_window = Window.partitionBy("stratum").orderBy("low")
    preceding_words = F.sum("words").over(rank_window) - F.col("words")
    remaining_words = F.greatest("wanted", F.lit(0.0)) - preceding_words
    is_last = F.lead("low").over(rank_window).isNull()
    for shift in range(_RANK_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        buckets = (
            balanced_join(ranked, rank_bounds, ["stratum"], few_on_right=True)
            .filter("rank BETWEEN low AND high")
            .groupBy("stratum", "wanted", F.shiftright("rank", shift).alias("digit"))
            .agg(
                F.sum("size").alias("words"),
                F.count("*").alias("units"),
                F.min("rank").alias("low"),
                F.max("rank").alias("high"),
            )
        )
        rank_bounds, metrics = materialize_with_metrics(
            buckets.withColumns({"wanted": remaining_words, "is_last": is_last})
            .filter("wanted >= 0 AND (wanted < words OR is_last)")
            .select("stratum", "wanted", "words", "units", "low", "high"),
            F.expr("count_if(low < high) AS undecided"),
        )
        if not metrics["undecided"]:
            break
    cutoffs = rank_bounds.withColumn(
        "needed", F.expr("floor(wanted / words * units + 0.5)")
    ).selectExpr(
        "stratum",
        "IF(needed < units, low - 1, high) AS cutoff",
        "IF(needed < units, needed, 0) AS rows_of_next",
    )
    return plan.join(cutoffs, "stratum", "left")


def _flag_sampled_rows(packed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's sampling plan and add a ``drawn`` flag for sampled rows.

    Ties at the cutoff are broken by row number, computed across multiple tasks for large groups.
    Tied rows are ordered by a content hash, so only identical rows can swap positions between runs.
    """
    plan, metrics = materialize_with_metrics(
        plan, F.expr("count_if(rows_of_next > 0) AS ties")
    )
    flagged = (
        balanced_join(packed_docs, plan, ["stratum"], few_on_right=True)
        .withColumn("rank", F.when(F.col("size") > 0, _pareto_rank()))
        .withColumn("drawn", F.expr("(rank <= cutoff) IS TRUE"))
    )
    if not metrics["ties"]:
        return flagged
    is_tied = F.expr("(rows_of_next > 0 AND rank = cutoff + 1) IS TRUE")
    tiebreakers = {
        "content": F.expr("xxhash64(string(row))"),
        "serial": F.monotonically_increasing_id(),
    }
    tied_rows = materialize(flagged.filter(is_tied).withColumns(tiebreakers))
    numbered_ties = with_group_row_number(
        tied_rows, group=["stratum"], order=list(tiebreakers), name="place"
    )
    resolved_ties = numbered_ties.withColumn("drawn", F.expr("place <= rows_of_next"))
    return union_by_name(
        [flagged.filter(~is_tied), resolved_ties.select(flagged.columns)]
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each ``mix_sources`` output row ``copies`` times."""
    return unpack_row(
        pack_row(mixed, copy=F.expr("explode(array_repeat(0, int(copies)))"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target under the default mix."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )
