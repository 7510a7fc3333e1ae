import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cryoledger.llm.mixing import mix_sources, explode_copies, weights_by_name
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_words,
    with_conflicting_columns,
)
from tests.support.tables import to_multiset, make_dataframe


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {"big": 3000, "Z": 30, "é": 700, "😀": 900, "￿": 5, "": 400, None: 1200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    generated_rows = [
        (n, "w " * rng.randint(0, 60), source) for n, source in enumerate(sources)
    ]
    edge_case_rows = [(None, text, "big") for text in EDGE_CASE_TEXTS]
    return [
        *generated_rows,
        *edge_case_rows,
        (-1, None, "wordless"),
        (-2, "w " * 50_000, "é"),
    ]


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if weights[source] * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        capped_targets |= {source: 2 * sizes[source] for source in over_cap}
        weights = {source: weights[source] for source in weights.keys() - over_cap}


def test_mix_matches_reference_pareto_sampling_per_source(spark, rows):
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    by_source = defaultdict(list)
    for doc in (
        mix_sources(make_documents(spark, rows))
        .withColumn("lot", uniform_draw)
        .collect()
    ):
        assert (doc.size, doc.taken) == (
            len(split_words(doc.text)),
            doc.copies * doc.size,
        )
        by_source[doc.source].append(doc)
    sizes = {
        source: sum(doc.size for doc in docs) for source, docs in by_source.items()
    }
    assert sum(map(len, by_source.values())) == len(rows)

    for source, target in expected_targets(sizes).items():
        docs = [doc for doc in by_source[source] if doc.size]
        assert all(doc.target == pytest.approx(target) for doc in by_source[source])
        assert all(doc.source_size == sizes[source] and doc.copies <= 2 for doc in docs)
        full_epochs, remaining_words = divmod(target, sizes[source] or 1)
        scale = remaining_words / (
            sum(doc.size * math.log1p(doc.size) for doc in docs) or 1
        )
        sort_keys = [
            doc.lot / (1 - doc.lot) * (1 / math.log1p(doc.size) - scale) for doc in docs
        ]
        for _, doc in sorted(zip(sort_keys, docs), key=lambda pair: pair[0]):
            assert doc.copies == full_epochs + (2 * remaining_words >= doc.size)
            remaining_words -= doc.size


def test_mix_is_deterministic_across_query_plans(spark, rows, request):
    baseline = to_multiset(mix_sources(make_documents(spark, rows)))
    request.getfixturevalue("as_if_large")
    assert (
        to_multiset(mix_sources(make_documents(spark, rows[::-1]).repartition(5)))
        == baseline
    )


def test_sampling_probability_is_proportional_to_preference(spark):
    docs = make_documents(spark, [(n, "a b") for n in range(9000)])
    preference = F.nullif(F.col("doc_id") % 3, F.lit(0))
    mixed = mix_sources(
        docs, weights_by_name({"web": 1}), share=0.3, preference=preference
    )
    sample_counts = Counter(doc.doc_id % 3 for doc in explode_copies(mixed).collect())
    assert sample_counts.total() == 2700
    assert [sample_counts[0], sample_counts[1], sample_counts[2]] == pytest.approx(
        [0, 900, 1800], rel=0.08
    )


def test_duplicate_rows_are_counted_and_unlisted_sources_are_not_sampled(spark):
    rows = [(1, "a b", "x")] * 3 + [(2, "a b c d", "y"), (3, "a", None)]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "size", "lot", "stratum", "weight", "copy", "rank"
    )
    mixed = mix_sources(docs, weights_by_name({"x": 1}), share=1.0)
    assert to_multiset(
        mixed.select("doc_id", "size", "target", "copies", "lot")
    ) == to_multiset(
        [(1, 2, 11.0, 2, "mine")] * 3 + [(2, 4, 0.0, 0, "mine"), (3, 1, 0.0, 0, "mine")]
    )
    assert explode_copies(mixed).select("doc_id", "copy").collect() == [(1, "mine")] * 6


@pytest.mark.parametrize("share", [0.5, 1.37])
def test_heavily_duplicated_rows_are_sampled_only_up_to_target(spark, share):
    rows = [(n, "a b c", source) for source in "xyz" for n in range(100)]
    rows += [(7, "a b c d", "x"), (None, "a b c d", "y")] * 600
    rows += [(n, "a b c d", "z") for n in range(100, 700)]
    schema = "doc_id bigint, text string, source string, note int"
    rows_with_notes = [(*row, n % 7) for n, row in enumerate(rows)]

    def mix(rows):
        docs = with_conflicting_columns(
            make_dataframe(spark, schema, rows), "drawn", "place", "serial"
        )
        return mix_sources(docs, weights_by_name({"x": 1}, default=1.0), share)

    mixed = mix(rows_with_notes).collect()
    assert len(mixed) == len(rows)
    for source in "xyz":
        sampled_words = sum(doc.taken for doc in mixed if doc.source == source)
        assert sampled_words == pytest.approx(share * 2700, abs=2)
    assert to_multiset(mix(rows_with_notes[::-1])) == to_multiset(mixed)


def test_epoch_cap_takes_precedence_over_requested_share(spark):
    mixed = mix_sources(
        make_documents(spark, [(1, "a b", "x"), (2, "a", "y")]), share=5.0
    )
    assert sorted(mixed.select("target", "taken").collect()) == [(2.0, 2), (4.0, 4)]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents(spark, [])).count() == 0
