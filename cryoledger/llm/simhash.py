"""SimHash fingerprints of word windows, and Hamming radius search over them."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from cryoledger.llm.batches import concat_ranges

# Words are weighted by length. Weight and window size are capped so per-bit sums fit in 16 bits.
_HEAVIEST_WORD, LONGEST_WINDOW = 15, 4096

_BLOCKS, _BLOCK_BITS = 4, 16
_COMPARISONS_PER_BATCH = 2**20


class WindowVotes:
    """Prefix sums of weighted per-bit votes, so that any window's totals take one subtraction."""

    def __init__(self, word_hashes: np.ndarray, word_lengths: np.ndarray):
        weights = np.minimum(word_lengths, _HEAVIEST_WORD)
        bits = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64)
        votes = np.zeros((len(word_hashes) + 1, 64), np.uint16)
        votes[1:] = bits * weights.astype(np.uint8)[:, None]
        # Sum four uint16 counters as one uint64. Carries between them cancel out on subtraction.
        self._votes = np.cumsum(votes.view(np.uint64), axis=0)
        self._weights = np.append(0, np.cumsum(weights))

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return each window's SimHash: a bit is set if it has over half of the total weight."""
        votes = self._votes.take(starts + size, axis=0) - self._votes.take(
            starts, axis=0
        )
        half_weight = (
            (self._weights[starts + size] - self._weights[starts]) // 2
        ).astype(np.uint16)
        return np.packbits(votes.view(np.uint16) > half_weight[:, None]).view(np.uint64)


def _bit_flip_masks(radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius // _BLOCKS`` bits of a block."""
    bits = [1 << position for position in range(_BLOCK_BITS)]
    return [
        sum(subset)
        for n in range(radius // _BLOCKS + 1)
        for subset in combinations(bits, n)
    ]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
    return (blocks + (np.arange(_BLOCKS, dtype=np.int32) << _BLOCK_BITS)).ravel()


class HammingIndex:
    """Multi-index hashing, based on Norouzi et al., "Fast Search in Hamming Space" (2012).

    If two fingerprints are within ``radius`` bits, at least one of their four blocks is within
    ``radius // 4`` bits. Each fingerprint is indexed under all such variants of its blocks, so four
    lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        keys = (
            _block_keys(fingerprints)[:, None]
            ^ np.array(_bit_flip_masks(radius), np.int32)
        ).ravel()
        self._fingerprints = fingerprints
        self._radius = radius
        self._filed = (np.argsort(keys) // self.keys_per_fingerprint(radius)).astype(
            np.int32
        )
        counts = np.bincount(keys, minlength=_BLOCKS << _BLOCK_BITS)
        self._bounds = np.append(0, np.cumsum(counts)).astype(np.int32)

    @staticmethod
    def keys_per_fingerprint(radius: int) -> int:
        return _BLOCKS * len(_bit_flip_masks(radius))

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and fingerprint indices within the radius. Pairs may repeat."""
        keys = _block_keys(queries)
        bucket_starts = self._bounds.take(keys)
        counts = (self._bounds.take(keys + 1) - bucket_starts).astype(np.int64)
        batch_bounds = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _COMPARISONS_PER_BATCH)) + 1
        )
        for start, end in zip([0, *batch_bounds], [*batch_bounds, len(keys)]):
            query_indices = np.repeat(
                np.arange(start, end) // _BLOCKS, counts[start:end]
            )
            candidate_indices = self._filed.take(
                concat_ranges(bucket_starts[start:end], counts[start:end])
            )
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(candidate_indices)
            )
            matches = np.flatnonzero(distances <= self._radius)
            yield query_indices[matches], candidate_indices[matches]
