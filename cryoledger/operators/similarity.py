"""Exact edit-distance join that avoids an all-pairs comparison."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger.functions.codes import collection_literal
from cryoledger.functions.edits import (
    LONG_TEXT_THRESHOLD,
    MAX_EDITS,
    common_prefix_length_sql,
    bounded_edit_distance,
)
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name, with_column_evaluated_once
from cryoledger.operators.sizing import shuffle_partitions, repartition_for_fanout
from cryoledger.workspace import materialize, materialize_with_metrics

CROWDED_GROUP = 200

# For groups of up to this many short strings, pairwise bitmask checks beat a signature join.
GATHERED_GROUP = 20_000

# Longer strings set more mask bits and are slower to compare, so they get a higher weight.
_SHORT_TEXT_THRESHOLD = 16


def fuzzy_join(
    probes: DataFrame, targets: DataFrame, same: Sequence[str] = (), segments: int = 8
) -> DataFrame:
    """Return ``(*same, probe, target, edits)`` for all pairs within an edit distance of two.

    ``probes`` needs the string column ``probe`` and ``targets`` needs ``target``. Both must be
    deduplicated and contain the non-null blocking keys ``same``, which must match exactly.

    Each target is split into ``segments`` segments. Two edits affect at most two of them, so the
    remaining segments appear unchanged in the probe, shifted by at most two positions. Both sides
    hash the potentially unedited segments and are joined on that signature. Strings become
    candidates only if they share most of their characters, and the number of signatures per
    string does not depend on its length.

    Many strings can share a signature, e.g. numbered placeholder names. Instead of joining such a
    hot bucket directly, the search is repeated on only the substrings in which its members differ.
    """
    return _join_on_signatures(probes, targets, same, segments, one_way=False)


def fuzzy_self_join(df: DataFrame, column: str, same: Sequence[str]) -> DataFrame:
    """Self-join variant of `fuzzy_join` that returns each pair of distinct strings once.

    The input may contain duplicates. Strings are grouped by ``same`` and compared within each
    group, so each is shuffled once rather than once per signature. Only oversized groups, such as
    all patients with a placeholder birth date, fall back to the signature join.
    """
    df = df.select(*same, F.col(column).alias("text")).dropna()
    weighted_size = F.expr(
        f"sum(pow(greatest(length(text) / {_SHORT_TEXT_THRESHOLD}, 1), 2)) AS load"
    )
    large_groups, metrics = materialize_with_metrics(
        df.groupBy(*same).agg(weighted_size).filter(f"load > {GATHERED_GROUP}"),
        F.count("*").alias("groups"),
    )
    if not metrics["groups"]:
        return _compare_within_groups(df, same)
    with_group_size = balanced_join(df, large_groups, same, "left", few_on_right=True)
    large_group_rows = materialize(
        with_group_size.filter("load IS NOT NULL").drop("load").distinct()
    )
    probes, targets = (
        large_group_rows.withColumnRenamed("text", side) for side in ("probe", "target")
    )
    large_group_matches = _join_on_signatures(
        probes, targets, same, segments=8, one_way=True
    )
    return _compare_within_groups(with_group_size.filter("load IS NULL"), same).union(
        large_group_matches
    )


def _compare_within_groups(df: DataFrame, same: Sequence[str]) -> DataFrame:
    """Find fuzzy matches within groups of bounded size.

    The probe is the longer string of a pair, or the lexicographically greater one on a tie.
    Each string gets a bitmask of its hashed bigrams. An edit removes at most two bigrams, so
    counting the bits set in only one of two masks filters out most non-matching pairs.
    """
    bigram_mask_sql = """aggregate(
        zip_with(
            split(text, ''), split(substr(text, 2), ''),
            (one, next) -> shiftleft(1L, pmod(hash(one, next), 64))
        ),
        0L, (mask, bit) -> mask | bit
    )"""
    mask_distance_sql = (
        "greatest(bit_count(mask & ~other_mask), bit_count(other_mask & ~mask))"
    )
    return _filter_by_edit_distance(
        df.repartition(shuffle_partitions(df.sparkSession), *same)
        .groupBy(*same)
        .agg(
            F.expr("sort_array(collect_set(struct(length(text), text))).text AS texts")
        )
        .selectExpr("*", f"transform(texts, text -> {bigram_mask_sql}) AS masks")
        .selectExpr("*", "posexplode(masks) AS (one, mask)")
        .selectExpr("*", "posexplode(slice(masks, 1, one)) AS (other, other_mask)")
        .filter(f"{mask_distance_sql} <= {2 * MAX_EDITS}")
        .selectExpr(*same, "texts[one] AS probe", "texts[other] AS target")
    )


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        pairs, "edits", bounded_edit_distance("probe", "target")
    ).filter("edits >= 0")


def _join_on_signatures(
    probes: DataFrame,
    targets: DataFrame,
    same: Sequence[str],
    segments: int,
    one_way: bool,
) -> DataFrame:
    """Match strings on signatures. With ``one_way``, the longer or else greater is the probe."""
    direction_filter = F.expr(
        "probe > target OR length(probe) > length(target)" if one_way else "true"
    )
    target_patterns = [
        (first, second, 0, 0) for first, second in combinations(range(segments), 2)
    ]
    probe_patterns = [
        (first, second, shift, length_delta)
        for first, second, _, _ in target_patterns
        for shift, length_delta in _length_changes(adjacent=second == first + 1)
        if length_delta >= 0 or not one_way
    ]
    probes = probes.selectExpr(*same, "probe AS text", "0L AS scope", "probe AS rest")
    targets = targets.selectExpr(
        *same, "target AS text", "0L AS scope", "target AS rest"
    )
    candidate_dfs = []
    while True:
        probe_hashes = _hash_unedited_segments(probes, same, segments, probe_patterns)
        target_hashes = _hash_unedited_segments(
            targets, same, segments, target_patterns
        )
        bucket_sizes = (
            target_hashes.filter(f"size > {MAX_EDITS}").groupBy("survivor").count()
        )
        hot_buckets, metrics = materialize_with_metrics(
            bucket_sizes.filter(f"count > {CROWDED_GROUP}").drop("count"),
            F.count("*").alias("hashes"),
        )
        if not metrics["hashes"]:
            candidate_dfs.append(_meet(probe_hashes, target_hashes, same))
            break
        sides = (probe_hashes, target_hashes)
        candidate_dfs.append(
            _meet(
                *(df.join(hot_buckets, "survivor", "left_anti") for df in sides), same
            )
        )
        probes, targets = _trim_hot_bucket_texts(
            *(df.join(hot_buckets, "survivor") for df in sides), same
        )

    # A pair can match on many signatures. Compare short strings up front to keep false positives
    # out of the shuffle; compare long strings only after deduplication.
    prefilter = F.expr(
        f"length(probe) > {LONG_TEXT_THRESHOLD} OR levenshtein(probe, target, {MAX_EDITS}) >= 0"
    )
    return _filter_by_edit_distance(
        union_by_name(candidate_dfs).filter(direction_filter & prefilter).distinct()
    )


def _meet(
    probe_hashes: DataFrame, target_hashes: DataFrame, same: Sequence[str]
) -> DataFrame:
    probes = probe_hashes.selectExpr("survivor", *same, "text AS probe")
    targets = target_hashes.selectExpr("survivor", *same, "text AS target")
    # Prevent a broadcast: Spark's size estimate ignores the fan-out from strings to signatures.
    return probes.join(targets.hint("merge"), ["survivor", *same]).drop("survivor")


def _trim_hot_bucket_texts(
    probe_hashes: DataFrame, target_hashes: DataFrame, same: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return hot-bucket probes and targets, with ``rest`` trimmed to the part that differs.

    Strings that differ in a single segment land in several hot buckets. Those buckets share one
    ``scope``, derived from their members, so the same strings are searched only once.
    """
    members = materialize(
        union_by_name(
            [probe_hashes.withColumn("is_probe", F.lit(True)), target_hashes]
        ).drop("size")
    )
    suffix_length_sql = common_prefix_length_sql(
        "min(reverse(pieces))", "max(reverse(pieces))"
    )
    bucket_stats = members.groupBy("survivor").agg(
        F.expr("xxhash64(min(text), max(text)) AS scope"),
        F.expr(
            f"{common_prefix_length_sql('min(pieces)', 'max(pieces)')} AS shared_start"
        ),
        F.expr(f"{suffix_length_sql} AS shared_end"),
        F.expr("min(length(pieces)) AS shortest"),
    )
    trimmed_length_sql = "length(pieces) - least(shared_start + shared_end, shortest)"
    trimmed_text_sql = f"substr(pieces, shared_start + 1, {trimmed_length_sql}) AS rest"
    trimmed = materialize(
        balanced_join(members, bucket_stats, ["survivor"], few_on_right=True)
        .selectExpr(*same, "text", "is_probe", "scope", trimmed_text_sql)
        .distinct()
    )
    return trimmed.filter("is_probe"), trimmed.filter("is_probe IS NULL")


def _length_changes(adjacent: bool) -> list[tuple[int, int]]:
    """Return the possible ``(shift, length_delta)`` pairs for edits in two segments.

    ``shift`` offsets the text between the segments; ``length_delta`` is the total length change.
    """
    if adjacent:
        return [(0, length_delta) for length_delta in range(-MAX_EDITS, MAX_EDITS + 1)]
    return [(first, first + second) for first, second in product((-1, 0, 1), repeat=2)]


def _hash_unedited_segments(
    df: DataFrame,
    same: Sequence[str],
    segments: int,
    edit_patterns: list[tuple[int, ...]],
) -> DataFrame:
    """Return one row per string and edit pattern, hashing ``rest`` without the edited segments."""
    patterns_literal = collection_literal(edit_patterns, "array<array<int>>")
    return (
        repartition_for_fanout(df, len(edit_patterns))
        .select(*same, "text", "scope", "rest", F.length("rest").alias("text_length"))
        .select("*", F.explode(patterns_literal).alias("cut"))
        .selectExpr(
            "*", "cut[2] AS shift", "cut[3] AS growth", "text_length - cut[3] AS size"
        )
        .selectExpr(
            "*",
            f"int(size * cut[0] DIV {segments}) AS first_start",
            f"int(size * (cut[0] + 1) DIV {segments}) AS first_end",
            f"int(size * cut[1] DIV {segments}) AS second_start",
            f"int(size * (cut[1] + 1) DIV {segments}) AS second_end",
        )
        .selectExpr(
            *same,
            "text",
            "size",
            f"""xxhash64(
                {", ".join([*same, "scope", "size"])}, cut[0], cut[1],
                substr(rest, 1, first_start),
                substr(rest, first_end + shift + 1, second_start - first_end),
                substr(rest, second_end + growth + 1)
            ) AS survivor""",
            """substr(rest, first_start + 1, first_end + shift - first_start)
            || substr(rest, second_start + shift + 1, second_end + growth - second_start - shift)
            AS pieces""",
        )
    )
