"""64-bit hash functions that are deterministic across processes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cryoledger.llm.batches import concat_ranges

_IS_NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts, stored as flat arrays."""

    hashes: np.ndarray
    lengths: np.ndarray  # Word lengths in bytes
    bounds: np.ndarray  # Word offset of each text, followed by the total word count


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: Sequence[bytes]) -> HashedWords:
    """Hash the words ``bytes.split`` would return, in 8-byte chunks, without materializing them."""
    joined = b" ".join([b"", *texts, b" " * 8])
    is_word_byte = np.frombuffer(joined.translate(_IS_NON_WHITESPACE), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = concat_ranges(starts, chunk_counts, 8)
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_offsets).astype(np.uint64)
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    chunks = uint64_view[chunk_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining_bytes))[
        np.cumsum(chunk_counts) - 1
    ]
    text_offsets = starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return HashedWords(
        np.diff(prefix_sums, prepend=np.uint64(0)), ends - starts, text_offsets
    )
