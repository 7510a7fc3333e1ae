import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cryoledger.llm.decontamination import (
    contamination_report,
    flag_contaminated,
    window_similarities,
)
from cryoledger.llm.hashing import hash_words
from cryoledger.llm.simhash import HammingIndex, WindowVotes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import to_multiset, make_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"


def weighted_similarity(item, passage, width):
    item_shingles, passage_shingles = (
        Counter(zip(*(words[n:] for n in range(width)))) for words in (item, passage)
    )
    intersection, union = (
        [*counts.elements()]
        for counts in (
            item_shingles & passage_shingles,
            item_shingles | passage_shingles,
        )
    )
    return len(b"".join(sum(intersection, ()))) / len(b"".join(sum(union, ())))


@pytest.mark.parametrize("size", [1, 12, 4096])
def test_fingerprints_match_reference_simhash(size):
    text = random_text(random.Random(1), 40_000).encode()
    words, (hashes, lengths, _) = text.split(), hash_words([text])
    starts = np.array([0, 7, len(words) - size])
    for start, fingerprint in zip(
        starts, WindowVotes(hashes, lengths).fingerprints(starts, size)
    ):
        window = words[start : start + size]
        weighted_hashes = list(
            zip(hash_words(window).hashes.tolist(), map(len, window))
        )
        bit_sums = [
            sum(
                weight if value >> bit & 1 else -weight
                for value, weight in weighted_hashes
            )
            for bit in range(64)
        ]
        assert int(fingerprint) == sum(
            1 << bit for bit in range(64) if bit_sums[bit] > 0
        )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(500)]
    queries = [
        n ^ sum(1 << bit for bit in rng.sample(range(64), n % 14))
        for n in fingerprints * 4
    ]
    matches = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert {pair for pairs in matches for pair in zip(*pairs)} == {
        (i, j)
        for i, query in enumerate(queries)
        for j, fingerprint in enumerate(fingerprints)
        if (query ^ fingerprint).bit_count() <= radius
    }


def test_shingles_are_weighted_by_count_times_length():
    assert [
        *window_similarities(b"aaa b b".split(), b"aaa b cc".split(), range(1), 1)
    ] == [4 / 7]


def test_sliding_window_similarities_match_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        item, words = (
            rng.choices([b"a", b"bcd"], k=rng.randint(3, max_words))
            for max_words in (9, 20)
        )
        starts = range(rng.randint(-4, 4), rng.randint(5, 22))
        windows = (words[max(start, 0) : max(start + len(item), 0)] for start in starts)
        expected = [weighted_similarity(item, window, 3) for window in windows]
        assert [*window_similarities(item, words, starts, 3)] == expected


@pytest.mark.parametrize("in_blocks", [False, True])
def test_flags_verbatim_copies_at_any_length_and_offset(spark, request, in_blocks):
    if in_blocks:
        request.getfixturevalue("as_if_large")
        patch = request.getfixturevalue("monkeypatch")
        patch.setattr("cryoledger.llm.decontamination.WORDS_PER_BLOCK", 1500)
    rng = random.Random(3)
    items = [(n, random_text(rng, n) + "1") for n in [*range(1, 80), 300, 6000]]
    rows = [(0, random_text(rng, 50_000))]
    expected = [(0, False, 0, None, None, None)]
    for item_id, text in items:
        for offset in (0, rng.randint(1, 40), 8192 - item_id // 2):
            suffix = random_text(rng, rng.choice([0, 9]))
            rows.append(
                (len(rows), f"{random_text(rng, offset)}\n“{text.upper()}”, {suffix}")
            )
            expected.append((len(rows) - 1, True, 1, item_id, offset, 1.0))
    flagged = flag_contaminated(
        make_documents(spark, rows), make_dataframe(spark, ITEMS_SCHEMA, items)
    )
    assert to_multiset(flagged.drop("text", "source")) == to_multiset(expected)


def test_flags_edited_copies_with_high_recall_and_no_false_positives(spark):
    rng = random.Random(4)
    items = [random_text(rng, rng.randint(30, 110)) for _ in range(300)]
    texts = [
        f"{random_text(rng, 9)} {apply_random_edits(rng, item, rng.randint(1, 2))} end"
        for item in items
    ]

    def is_similar(item, text):
        item, words = item.encode().split(), text.encode().split()
        return any(
            weighted_similarity(item, words[n:][: len(item)], 5) >= 0.8
            for n in range(20)
        )

    expected_ids = {n for n, pair in enumerate(zip(items, texts)) if is_similar(*pair)}
    benchmark = make_dataframe(spark, ITEMS_SCHEMA, enumerate(items))
    flagged = flag_contaminated(make_documents(spark, enumerate(texts)), benchmark)
    flagged_ids = {row.doc_id for row in flagged.filter("contaminated").collect()}
    assert (
        flagged_ids <= expected_ids
        and len(flagged_ids) >= 0.97 * len(expected_ids)
        and 100 < len(expected_ids) < 250
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    first = "what is the capital of nowhere land"
    second = "name the seventh moon of nothing at all"
    items = [
        (9, first),
        (4, first.title()),
        (4, first),
        (None, second),
        (1, None),
        (2, " ?! "),
    ]
    rows = [
        (1, first),
        (1, first),
        (1, "clean"),
        (None, f"{second} {first} {first}"),
        (2, second),
    ]
    docs = make_documents(spark, rows + [(5, text) for text in EDGE_CASE_TEXTS])
    docs = with_conflicting_columns(docs, "document", "item_id")
    flagged = flag_contaminated(docs, make_dataframe(spark, ITEMS_SCHEMA, items))
    assert to_multiset(
        flagged.select("doc_id", "n_items", "item_id", "start_word")
    ) == to_multiset(
        [
            (1, 1, 4, 0),
            (1, 1, 4, 0),
            (1, 0, None, None),
            (None, 2, 4, 8),
            (2, 1, None, 0),
        ]
        + [(5, 0, None, None)] * len(EDGE_CASE_TEXTS)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            make_documents(spark, []), make_dataframe(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    flagged = flag_contaminated(
        make_documents(spark, [(1, "a")]), make_dataframe(spark, ITEMS_SCHEMA, [])
    )
    assert flagged.first().contaminated is False


def test_sample_corpus_report_matches_substring_search(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], any(item in doc["text"] for item in items)) for doc in docs
    ]
    report = contamination_report(spark, str(data_dir))
    assert to_multiset(report.select("doc_id", "contaminated")) == to_multiset(expected)
