"""Helpers for processing Arrow text batches in size-bounded chunks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` that exceed ``target_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values that begin at ``starts[i]``, ``step`` apart."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets * step, counts) + np.arange(
        0, counts.sum() * step, step
    )
