"""Test the distributed operators against plain Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby
from math import ceil, sqrt
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from cryoledger.functions.edits import bounded_edit_distance
from cryoledger.operators import joins, similarity
from cryoledger.operators.clustering import k_means
from cryoledger.operators.graph import connected_components, trace_to_roots
from cryoledger.operators.joins import salted_join
from cryoledger.operators.numbering import number_all, with_group_row_number
from cryoledger.operators.periods import build_validity_periods
from cryoledger.operators.prefilter import KeyBloomFilter, sparse_left_join
from cryoledger.operators.sampling import stratified_sample
from cryoledger.operators.similarity import CROWDED_GROUP, fuzzy_join, fuzzy_self_join
from cryoledger.workspace import materialize
from tests.support.brute_force import edit_distance
from tests.support.plans import count_operator_rows
from tests.support.tables import to_multiset, make_dataframe


def largest_partition_fraction(df) -> float:
    sizes = Counter(
        partition for partition, *_ in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    # Cover hot keys on the left, right and both sides, plus unmatched and null keys.
    left_keys = (
        [1] * 200 + [2] * 3 + [3] * 60 + [4] * 50 + [None] * 50 + list(range(10, 40))
    )
    right_keys = [1] * 2 + [2] * 200 + [3] * 45 + [None] * 50 + list(range(25, 60))
    left_df = make_dataframe(
        spark, "key int, a int", [(key, n % 7) for n, key in enumerate(left_keys)]
    )
    right_df = make_dataframe(
        spark, "key int, b int", [(key, n % 2) for n, key in enumerate(right_keys)]
    )
    salted_df = salted_join(left_df, right_df, ["key"], how)
    assert salted_df.columns == ["key", "a", "b"]
    assert to_multiset(salted_df) == to_multiset(left_df.join(right_df, "key", how))


def test_salted_join_reduces_partition_skew(spark, as_if_large):
    facts_df = spark.range(3000).selectExpr("IF(id < 2000, 0, id) AS key", "id")
    labels_df = spark.range(3000).selectExpr("id AS key", "-id AS label")
    assert largest_partition_fraction(facts_df.join(labels_df, "key")) > 0.66
    salted_df = salted_join(facts_df, labels_df, ["key"], few_on_right=True)
    assert largest_partition_fraction(salted_df) < 0.4


def test_salting_does_not_limit_number_of_hot_keys(spark, as_if_large):
    facts_df = spark.range(150_000).selectExpr("id % 1500 AS key")
    assert joins._hot_key_grids({"left": facts_df}, ["key"], partitions=1000) == []
    grids = joins._hot_key_grids({"left": facts_df}, ["key"], partitions=6000)
    assert Counter(grid["_left_pieces"] for grid in grids) == {4: 1500}


@pytest.mark.parametrize("words, most_passing", [(1, 20_000), (2**19, 1_010)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passing
):
    df = spark.range(20_000).selectExpr("nullif(id, 20) AS key", "id")
    candidates_df, unmatched_df = KeyBloomFilter(
        df.filter("id % 20 = 0").select("key"), words
    ).split(df)
    assert (
        1000
        == candidates_df.filter("id % 20 = 0").count()
        <= candidates_df.count()
        <= most_passing
    )
    assert to_multiset(candidates_df.union(unmatched_df)) == to_multiset(df)


def test_sparse_left_join_shuffles_only_candidate_rows(spark, as_if_large):
    left_df = spark.range(50_000).selectExpr("nullif(id, 7) AS key", "id")
    right_df = materialize(left_df.filter("id < 50").selectExpr("key", "-id AS label"))
    joined_df = sparse_left_join(left_df, right_df, ["key"])
    assert 0 < count_operator_rows(joined_df, "Exchange", "shuffleRecordsWritten") < 500
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))


def test_group_row_number_splits_large_group_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaabcd"), value) for value in rng.sample(range(10_000), 2000)
    ]
    df = make_dataframe(spark, "name string, value int", rows)
    numbered_df = with_group_row_number(df, ["name"], [F.desc("value")], "n")
    groups = groupby(sorted(rows, reverse=True), lambda row: row[0])
    assert to_multiset(numbered_df) == to_multiset(
        (*row, n) for _, group in groups for n, row in enumerate(group, start=1)
    )
    assert largest_partition_fraction(numbered_df) < 0.5


def test_global_row_number_sorts_rows_and_splits_ties_across_partitions(
    spark, as_if_large
):
    df = spark.range(0, 4000, 1, 16).selectExpr("IF(id % 4 = 0, id, 7) AS value")
    numbered_df = number_all(df, ["value"], "n")
    rows = numbered_df.collect()
    assert [row.n for row in rows] == list(range(1, 4001))
    assert [row.value for row in rows] == sorted(row.value for row in df.collect())
    assert largest_partition_fraction(numbered_df) < 0.3


def test_validity_periods_with_multiple_readings_per_day(spark, as_if_large):
    rng = random.Random(2)
    readings = [
        (
            key,
            datetime(2024, 1, 1) + timedelta(hours=hour),
            rng.choice(["abc", "aaab"][key % 2]),
        )
        for key in range(30)
        for hour in sorted(rng.sample(range(120), 1 + 2 * key))
    ]
    expected = []
    for key, key_readings in groupby(readings, lambda reading: reading[0]):
        starts = [
            next(run) for _, run in groupby(key_readings, lambda reading: reading[2])
        ]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, time, end, value) for (_, time, value), end in zip(starts, ends)
        ]
    df = make_dataframe(spark, "key int, time timestamp_ntz, value string", readings)
    assert to_multiset(
        build_validity_periods(df, "key", "time", "value")
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(-100, 200), 300)
    ascending = list(range(1000, 1200))
    star = list(range(2000, 2100))
    cycle = [3002, 3000, 3003, 3001]
    edges = [
        pair
        for path in (shuffled, ascending, cycle * 2)
        for pair in zip(path, path[1:])
    ]
    edges += [(star[-1], leaf) for leaf in star] + [(9, 9)]
    expected = {
        node: min(component)
        for component in (shuffled, ascending, star, cycle)
        for node in component
        if node != min(component)
    }
    result_df = connected_components(make_dataframe(spark, "a bigint, b bigint", edges))
    assert to_multiset(result_df) == to_multiset(expected.items())


def test_trace_to_roots_handles_deep_chains_and_cycles(spark):
    rng = random.Random(4)
    parents = {node: node - 1 for node in range(1, 130)}
    parents |= {node: rng.randrange(200, 330) for node in range(200, 320)}
    parents |= {500: 500, 501: 500, 600: 601, 601: 600}

    def find_root_and_depth(node):
        path = [node]
        while path[-1] in parents:
            if parents[path[-1]] in path:
                return None, None
            path.append(parents[path[-1]])
        return path[-1], len(path) - 1

    result_df = trace_to_roots(
        make_dataframe(spark, "node int, parent int", parents.items())
    )
    assert to_multiset(result_df) == to_multiset(
        (node, parent, *find_root_and_depth(node)) for node, parent in parents.items()
    )


@pytest.mark.parametrize(
    "segments, prefix", [(3, ""), (6, ""), (8, ""), (8, "no name yet " * 4)]
)
def test_fuzzy_join_matches_brute_force(spark, monkeypatch, segments, prefix):
    monkeypatch.setattr("cryoledger.operators.similarity.CROWDED_GROUP", 3)
    rng = random.Random(segments)
    alphabet = "abé \U0001f9ea"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    targets = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 22))) for _ in range(120)}
    )
    probes = {apply_random_edits(target) for target in targets * 4}
    matches_df = fuzzy_join(
        make_dataframe(spark, "probe string", zip(prefix + probe for probe in probes)),
        make_dataframe(
            spark, "target string", zip(prefix + target for target in targets)
        ),
        segments=segments,
    )
    distances = (
        (prefix + p, prefix + t, edit_distance(p, t)) for p in probes for t in targets
    )
    assert to_multiset(matches_df) == to_multiset(
        pair for pair in distances if pair[2] <= 2
    )


def test_fuzzy_self_join_handles_small_and_large_groups(spark):
    rng = random.Random(9)
    pool = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(2000)}
    )
    groups = {size: rng.sample(pool, size) for size in (1, 60, CROWDED_GROUP + 1)}
    texts_df = make_dataframe(
        spark, "block int, text string", ((g, t) for g in groups for t in groups[g])
    )
    matches = fuzzy_self_join(texts_df, "text", same=["block"]).collect()
    pairs = ((g, *sorted(pair)) for g in groups for pair in combinations(groups[g], 2))
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair[1:])) <= 2
    ]
    assert to_multiset(
        (row[0], *sorted(row[1:3]), row.edits) for row in matches
    ) == to_multiset(expected)


@pytest.mark.parametrize("gathered", [0, 100, 20_000])
def test_fuzzy_self_join_is_consistent_across_collect_and_join_strategies(
    spark, as_if_large, monkeypatch, gathered
):
    monkeypatch.setattr(similarity, "GATHERED_GROUP", gathered)
    rng = random.Random(4)
    alphabet = ascii_lowercase + "é \U0001f9ea"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            char = rng.choice(alphabet)
            text = text[:pos] + rng.choice(["", char]) + text[pos + rng.randint(0, 1) :]
        return text

    def generate_variants(*lengths: int) -> list[str]:
        return [
            apply_random_edits(text)
            for text in ["".join(rng.choices(alphabet, k=n)) for n in lengths] * 6
        ]

    groups = [
        generate_variants(0, 1, 2, 9, 16),
        generate_variants(*range(24)),
        generate_variants(205)[:3],
    ]
    rows = [
        (block, text) for block, texts in enumerate(groups) for text in [*texts, None]
    ]
    matches_df = fuzzy_self_join(
        make_dataframe(spark, "block int, text string", rows), "text", same=["block"]
    )
    assert to_multiset(matches_df) == to_multiset(
        (block, probe, target, distance)
        for block, texts in enumerate(groups)
        for target, probe in combinations(
            sorted(set(texts), key=lambda t: (len(t), t)), 2
        )
        if (distance := edit_distance(probe, target)) <= 2
    )


@pytest.mark.parametrize("size", [50, 2000])
def test_fuzzy_self_join_shuffles_each_row_once_as_group_size_grows(spark, size):
    rng = random.Random(size)
    rows = [
        (n % 2, "".join(rng.choices(ascii_lowercase, k=15))) for n in range(2 * size)
    ]
    texts_df = materialize(make_dataframe(spark, "block int, text string", rows))
    matches_df = fuzzy_self_join(texts_df, "text", same=["block"])
    assert count_operator_rows(matches_df, "Exchange", "shuffleRecordsWritten") == len(
        rows
    )


def test_fuzzy_join_compares_long_strings_without_truncation(spark):
    text = "".join(random.Random(0).choices("abcdef", k=340_000))
    probes = [
        text + "x",
        "x" + text[:-1],
        text + "xyz",
        f"x{text[:9000]}y{text[9000:]}z",
    ]
    matches_df = fuzzy_join(
        make_dataframe(spark, "probe string", zip(probes)),
        make_dataframe(spark, "target string", [(text,)]),
    )
    assert to_multiset(matches_df) == to_multiset(
        [(probes[0], text, 1), (probes[1], text, 2)]
    )


def test_bounded_edit_distance_is_exact_for_long_strings(spark):
    rng = random.Random(3)
    filler = "é".join(map(str, range(80)))

    def make_fragment():
        return "".join(rng.choices("ab", k=rng.randint(0, 3)))

    fragments = [
        (make_fragment(), make_fragment(), make_fragment(), make_fragment())
        for _ in range(300)
    ]
    pairs = [
        (filler + a + filler + b, filler + c + filler + d) for a, b, c, d in fragments
    ]
    distances = [edit_distance(a, c) + edit_distance(b, d) for a, b, c, d in fragments]
    result_df = make_dataframe(spark, "x string, y string", pairs).select(
        "*", bounded_edit_distance("x", "y")
    )
    assert to_multiset(result_df) == to_multiset(
        (*pair, n if n <= 2 else -1) for pair, n in zip(pairs, distances)
    )


def test_fuzzy_join_limits_candidate_pairs_for_long_shared_prefix(spark, monkeypatch):
    rng = random.Random(7)
    candidate_counts = []
    original_join = similarity._meet

    def spy_on_join(*args):
        candidate_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(similarity, "_meet", spy_on_join)
    suffixes = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(4000)]
    names = [f"unidentified trauma patient {suffix}" for suffix in suffixes]
    probes_df = make_dataframe(
        spark, "probe string", zip([*names[:2000], names[-1] + "x"])
    )
    matches = fuzzy_join(
        probes_df, make_dataframe(spark, "target string", zip(names[2000:]))
    ).collect()
    assert (names[-1] + "x", names[-1], 1) in matches
    assert sum(candidate_counts) < 10_000


def test_stratified_sample_is_exact_unbiased_and_deterministic(spark):
    sizes = {"one": 1, "fifty": 50, "just over": 51, "many": 20_000}
    population_df = make_dataframe(
        spark, "kind string, n int", ((k, n) for k in sizes for n in range(sizes[k]))
    )
    sample = to_multiset(stratified_sample(population_df, "kind", 50, seed=7))
    assert Counter((stratum, size) for stratum, _, size in sample) == {
        (stratum, size): ceil(size / 50) for stratum, size in sizes.items()
    }
    first_quartile_count = sum(
        stratum == "many" and n < 5000 for stratum, n, _ in sample
    )
    assert abs(first_quartile_count - 100) < 4 * sqrt(100)
    assert (
        to_multiset(
            stratified_sample(population_df.orderBy(F.rand(1)), "kind", 50, seed=7)
        )
        == sample
    )
    assert to_multiset(stratified_sample(population_df, "kind", 50, seed=8)) != sample


def test_k_means_finds_clusters_absent_from_highest_weight_points(spark):
    rng = np.random.default_rng(5)
    blobs = [((0, 0), 1500, 2), ((10, 0), 400, 1), ((0, 10), 400, 1)]
    rows = [
        (float(x), float(y), weight, blob_id)
        for blob_id, (centroid, count, weight) in enumerate(blobs)
        for x, y in rng.normal(centroid, 0.5, (count, 2))
    ]
    points_df = make_dataframe(
        spark, "x double, y double, weight bigint, blob int", rows
    )
    model = k_means(points_df, ["x", "y"], 3)
    assert len(to_multiset(points_df.select("blob", model.cluster()))) == 3
    assert len(to_multiset(points_df.select(model.cluster()))) == 3
    assert np.array_equal(
        k_means(points_df.repartition(5), ["x", "y"], 3).means, model.means
    )
