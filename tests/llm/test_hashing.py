from itertools import accumulate, product

from hypothesis import given, settings
from hypothesis import strategies as st

from cryoledger.llm.hashing import hash_words

BYTE_FRAGMENTS = st.sampled_from(
    [b" ", b"\n", b"\v", b"\0", b"\x1c", b"\xa0", b"a", b"12345678"]
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(BYTE_FRAGMENTS).map(b"".join)))
def test_word_boundaries_match_bytes_split(texts):
    words = b" ".join(texts).split()
    hashed = hash_words(texts)
    assert hashed.lengths.tolist() == [len(word) for word in words]
    assert hashed.bounds.tolist() == [
        0,
        *accumulate(len(text.split()) for text in texts),
    ]
    assert hashed.hashes.tolist() == [hash_words([word]).hashes[0] for word in words]


def test_similar_words_have_different_hashes():
    fragments = [b"", b"\0", b"a", b"b", b"aaaaaaaa", b"bbbbbbbb"]
    words = {b"".join(parts) for parts in product(fragments, repeat=7)} - {b""}
    assert len(set(hash_words(list(words)).hashes.tolist())) == len(words)
