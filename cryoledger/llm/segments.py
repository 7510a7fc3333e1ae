"""Text shingling and segment signatures, at least one of which similar sets must share.

If two sets differ in at most ``h`` tokens and are hash-partitioned into the same segments, at most
``h`` segments differ. More generally, allocate 0, 1 or 2 probe steps to each segment, ``h + 1`` in
total. Then either a segment with one step is equal in both sets, or one with two steps is equal
after at most one deletion. See Deng et al., "An Efficient Partition Based Method for Exact Set
Similarity Joins" (2015).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cryoledger.llm.hashing import hash_words, mix64

# Inclusive upper bound on set size for each band. A pair is compared in the smaller set's band.
_BAND_TOPS = sorted({math.floor(1.6**power) for power in range(48)})
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A set's entry for one size band: its number of surplus probe steps and its signatures.
BAND_TYPE = pa.struct({"spare": pa.int32(), "signatures": pa.list_(pa.int64())})

# Signatures of deletion variants come first, with their segment ids in ``deleted_from``.
# Whole-segment signatures follow in segment order.
NEIGHBOURHOOD_TYPE = pa.struct([*BAND_TYPE, ("deleted_from", pa.list_(pa.int32()))])


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and the minimum Jaccard similarity, in ``percent``, for two texts to match.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be 1 to 100."
            )

    def links(self, text: bytes, other_text: bytes) -> bool:
        """Check whether exact Jaccard similarity, on unhashed shingles, meets the threshold."""
        left = self._shingles(text)
        right = self._shingles(other_text)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def tokens(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text. Every text must contain a word."""
        words = hash_words([text.lower() for text in texts])
        shingle_size = self.shingle_words
        shingle_hashes = _shingle_hashes(words.hashes, shingle_size)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_size:
                yield _shingle_hashes(words.hashes[start:end], end - start)
                continue
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            dup_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            yield (
                np.delete(sorted_hashes, dup_indices)
                if len(dup_indices)
                else sorted_hashes
            )

    def whole_segments(self, tokens: np.ndarray) -> Iterator[dict]:
        """Yield a ``BAND_TYPE`` record for each band of a set, with one probe step per segment.

        Empty segments are skipped because they are too common to index.
        """
        for required_steps, segment_ids, signatures in self._bands(tokens):
            non_empty = signatures[
                np.bincount(segment_ids, minlength=len(signatures)) > 0
            ]
            yield {
                "spare": len(non_empty) - required_steps,
                "signatures": non_empty.view(np.int64),
            }

    def neighbourhoods(self, tokens: np.ndarray) -> Iterator[dict]:
        """Yield a ``NEIGHBOURHOOD_TYPE`` record for each band, with two probe steps per segment."""
        for required_steps, segment_ids, signatures in self._bands(tokens):
            yield {
                "spare": 2 * len(signatures) - required_steps,
                "signatures": np.concatenate(
                    [signatures[segment_ids] - tokens, signatures]
                ).view(np.int64),
                "deleted_from": segment_ids,
            }

    def _bands(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the required steps, each token's segment id and the segment signatures per band.

        A set belongs to its own size band and to every band that could contain a smaller match.
        """
        min_match_size = -(-len(tokens) * self.percent // 100)
        first_band, last_band = (
            bisect_left(_BAND_TOPS, size) for size in (min_match_size, len(tokens))
        )
        for band_max in _BAND_TOPS[first_band : last_band + 1]:
            # Use 25% more segments than any set in the band needs, so each can choose its probes.
            num_segments = self._steps_needed(band_max, band_max) * 5 // 4 + 1
            segment_ids = (tokens % np.uint64(num_segments)).astype(np.int32)
            signatures = np.arange(
                band_max << 32, (band_max << 32) + num_segments, dtype=np.uint64
            )
            np.add.at(signatures, segment_ids, tokens)
            yield self._steps_needed(len(tokens), band_max), segment_ids, signatures

    def _steps_needed(self, size: int, band_max: int) -> int:
        """Return one more than the largest symmetric difference with a match in this band."""
        max_match_size = 100 * size // self.percent if size <= band_max else band_max
        return (size + max_match_size) * (100 - self.percent) // (
            100 + self.percent
        ) + 1


def _shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    hashes = word_hashes[: max(len(word_hashes) - shingle_size + 1, 0)]
    for shift in range(1, shingle_size):
        hashes = (
            hashes * _WORD_HASH_MULTIPLIER + word_hashes[shift : shift + len(hashes)]
        )
    return mix64(hashes)
