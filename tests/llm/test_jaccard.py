import random
import string
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from cryoledger.llm import jaccard
from cryoledger.llm.components import merge_components
from cryoledger.llm.jaccard import (
    drop_near_duplicates,
    near_copy_groups,
    find_near_duplicate_components,
)
from cryoledger.llm.segments import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.tables import to_multiset, make_dataframe

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_words((text or "").translate(LOWER))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width=5, percent=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap >= percent * len(shingle_sets[a] | shingle_sets[b])
            and b not in components[a]
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        (
            doc_id,
            len(doc_shingles),
            min({rows[n][0] for n in component} - {None}, default=None),
        )
        for (doc_id, _), doc_shingles, component in zip(rows, shingle_sets, components)
    ]


def make_near_threshold_corpus(seed):
    """Build texts near the Jaccard threshold from random edits, sliding windows and shared prefixes."""
    rng = random.Random(seed)
    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [apply_random_edits(rng, base, rng.randint(2, 4)) for _ in range(250)]
    texts += [apply_random_edits(rng, base, 1) for _ in range(6)]
    texts += [f"{passage} {random_text(rng, rng.randint(5, 25))}" for _ in range(80)]
    for length in range(1, 90):
        words = random_text(rng, length + 30).split()
        texts += [
            " ".join(words[:n])
            for n in (length, length + length // 4 - rng.randint(0, 1))
        ]
    texts += [" ".join(rng.choices("abA", k=rng.randint(1, 12))) for _ in range(80)]
    chain_words = random_text(rng, 700).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 600, 10)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        *EDGE_CASE_TEXTS * 2,
        "école ÉCOLE",
        "ÉCOLE école",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:5],
        (None, texts[7]),
        (None, "no id"),
        (3, "an id that is taken"),
    ]


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 93)])
def test_components_match_brute_force(spark, width, percent):
    rows = make_near_threshold_corpus(percent)
    components = find_near_duplicate_components(
        make_documents(spark, rows), SimilarityConfig(width, percent)
    )
    assert to_multiset(components) == to_multiset(brute_force(rows, width, percent))


def test_tokens_map_one_to_one_to_shingles():
    texts = [text for _, text in make_near_threshold_corpus(0) if split_words(text)]
    shingle_sets = [shingles(text, 5) for text in texts]
    tokens = [
        hashes.tolist()
        for hashes in SimilarityConfig().tokens([text.encode() for text in texts])
    ]
    assert list(map(len, tokens)) == list(map(len, shingle_sets))
    assert len(set().union(*tokens)) == len(set().union(*shingle_sets))


def test_sample_corpus_components_match_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = brute_force(list(zip(table["doc_id"], table["text"])))
    assert to_multiset(
        near_copy_groups(spark, str(data_root / "sf0.001"))
    ) == to_multiset(expected)


def test_large_component_needs_few_comparisons_per_document(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(1)
    base = random_text(rng, 150)
    pair_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    texts = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(600)] + [
        "the same text"
    ] * 300
    rows = list(enumerate(texts))
    assert to_multiset(
        find_near_duplicate_components(make_documents(spark, rows))
    ) == to_multiset(brute_force(rows))
    assert sum(pair_counts) < 6 * 600


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_signature_overlap_of_similar_sets_exceeds_both_spare_counts(percent):
    rng = random.Random(2)
    config = SimilarityConfig(1, percent)
    for _ in range(2000):
        union = [str(n).encode() for n in rng.sample(range(10**9), rng.randint(1, 120))]
        n_differing = len(union) * (100 - percent) // 100
        offset = rng.randint(0, n_differing)
        pair = (union[offset:], union[: len(union) - n_differing + offset])
        small, large = sorted(
            config.tokens([b" ".join(words) for words in pair]), key=len
        )
        *_, small_segments = config.whole_segments(small)
        assert any(
            len({*small_segments["signatures"]} & {*large_segments["signatures"]})
            > max(small_segments["spare"], large_segments["spare"])
            for large_segments in config.whole_segments(large)
        )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(3)
    first = random_text(rng, 100)
    second = random_text(rng, 100)
    expected = [
        (1, first),
        (4, second),
        (7, None),
        (7, None),
        (8, " "),
        (None, "alone"),
    ]
    duplicates = [
        (1, first),
        (2, first.upper()),
        (3, apply_random_edits(rng, first, 1)),
        (None, second),
        (5, second),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, duplicates + expected), "digest", "node", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text", "digest")) == to_multiset(
        (*row, "mine") for row in expected
    )


@pytest.mark.parametrize("links_per_task", [0, 100])
def test_merges_components_with_either_strategy(spark, monkeypatch, links_per_task):
    monkeypatch.setattr("cryoledger.llm.components.LINKS_PER_TASK", links_per_task)
    existing_components = make_dataframe(
        spark, "node bigint, component bigint", [(5, 4), (4, 4), (3, 1), (1, 1)]
    )
    edges = make_dataframe(
        spark, "a bigint, b bigint", [(3, 5), (8, 9), (9, 8), (6, 6)]
    )
    expected = [(1, 1, 4), (3, 1, 4), (4, 1, 4), (5, 1, 4), (8, 8, 2), (9, 8, 2)]
    assert sorted(merge_components(edges, existing_components).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(make_documents(spark, [])).count() == 0
