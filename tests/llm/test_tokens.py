import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cryoledger.llm.encoding import DEFAULT_VOCABULARY, Encoder
from cryoledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from cryoledger.llm.token_files import (
    export_token_ids,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import to_multiset

EDGE_CASE_FRAGMENTS = [
    *"   \n\t\x1c\x85\xa0 ᠎ ’　aé7.'😀",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_all(encoder, texts):
    batches = encoder.encode(pa.array(["sliced off", *texts])[1:])
    return [
        part.tolist()
        for _, ids, lengths in batches
        for part in np.split(ids, np.cumsum(lengths)[:-1])
    ]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(vocabularies, name, special_as_text):
    vocabulary = (vocabularies / name).read_text(encoding="utf-8")
    encoder = Encoder(vocabulary, special_as_text)
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = special_as_text

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
            | st.text()
        )
    )
    def assert_encodings_match(texts):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode_all(encoder, texts) == [encoding.ids for encoding in expected]

    assert_encodings_match()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        "one",
        *(random_text(rng, rng.randint(0, 40)) for _ in range(190)),
    ] + [
        random_text(rng, 3_000),
        random_text(rng, 30_000),
    ]


def test_histogram_truncated_totals_and_quantiles_match_reference(
    spark, texts, plain_ids
):
    lengths = sorted(len(plain_ids(text)) for text in texts)
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    histogram = length_histogram(docs)

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def make_expected_row(n):
        tail_lengths = [length for length in lengths if length >= n]
        return (
            n,
            lengths.count(n),
            len(tail_lengths),
            sum(tail_lengths),
            count_retained_tokens(n),
            len(lengths),
            sum(lengths),
        )

    assert to_multiset(histogram) == to_multiset(map(make_expected_row, set(lengths)))
    limits = [0, 1, lengths[100], 5000, 10**9]
    quantiles = [0.005, 0.07, 0.5, 0.999, 1.0]
    assert to_multiset(truncated_totals(histogram, limits)) == to_multiset(
        (
            n,
            sum(length > n for length in lengths),
            sum(lengths) - count_retained_tokens(n),
            count_retained_tokens(n),
        )
        for n in limits
    )
    assert to_multiset(length_quantiles(histogram, quantiles)) == to_multiset(
        (quantile, lengths[math.ceil(round(quantile * len(lengths), 6)) - 1])
        for quantile in quantiles
    )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, texts, plain_ids):
    rows = list(zip([*range(-5, len(texts) - 6), None], texts, strict=True))
    rows.insert(20, rows[20])
    docs = with_conflicting_columns(
        make_documents(spark, rows[::-1]), "start", "origin", "ids"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = export_token_ids(spark, str(tmp_path), str(tmp_path / "out put"))

    expected_ids = [[*plain_ids(text), 0] for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert to_multiset(result) == to_multiset(
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), offset, token_ids in zip(rows, offsets, expected_ids)
    )
    files = sorted((tmp_path / "out put").glob("part-*.bin"))
    assert len(files) > 1
    assert [
        token_id for file in files for token_id in np.memmap(file, "<u2", "r")
    ] == sum(expected_ids, [])
    stored = read_token_files(spark, str(tmp_path / "out put")).orderBy("start")
    assert [row.ids for row in stored.collect()] == expected_ids


def test_large_token_ids_use_wider_dtype_and_overwrite_is_rejected(
    spark, tmp_path, plain_ids
):
    docs = make_documents(spark, [(1, "some text")])
    write_token_files(docs, str(tmp_path), end_id=70_000)
    assert read_token_files(spark, str(tmp_path)).first().ids == [
        *plain_ids("some text"),
        70_000,
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path))


def test_empty_input_returns_no_rows(spark, tmp_path):
    histogram = length_histogram(make_documents(spark, []))
    assert (
        truncated_totals(histogram, [8]).count()
        == length_quantiles(histogram, [1]).count()
        == 0
    )
    write_token_files(make_documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
