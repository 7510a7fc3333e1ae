"""Detect benchmark contamination in documents.

Windows of roughly an item's size slide over each full document. A window whose SimHash is within a
Hamming radius of the item's is a candidate, which is then verified by exact shingle similarity.

To cover all items with only a few window sizes, each item's size is rounded down to a predefined
size, and the stride is a quarter of the window. To compensate for both, every window of that size
within the item is indexed. An exact copy therefore always has a window at distance 0; an edited
copy is detected if any of its windows stays within the radius.
"""

import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.llm.batches import iter_batch_slices, concat_ranges
from cryoledger.llm.hashing import hash_words
from cryoledger.llm.simhash import LONGEST_WINDOW, HammingIndex, WindowVotes
from cryoledger.llm.tables import pack_row, read_corpus_table, unpack_row, sanitize_text
from cryoledger.operators.prefilter import sparse_left_join
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.sizing import repartition_if_small
from cryoledger.workspace import materialize

# The benchmark is broadcast in blocks. A new block starts once the current one reaches this many
# index keys or words. Each block requires a full scan of the corpus.
KEYS_PER_BLOCK, WORDS_PER_BLOCK = 2**24, 2**20

_WINDOW_SIZES = {
    min(base << power, LONGEST_WINDOW) for base in (1, 3) for power in range(13)
}
_BYTES_PER_PORTION, _WORDS_AT_ONCE = 2**18, 2**13
_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WIDE_PUNCTUATION = re.compile(rb"\xc2[\xa0\xa1\xab\xbb\xbf]|\xe2\x80[\x80-\xbf]")

Words = tuple[bytes, ...]


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a passage to an item. Use ``radius`` 7 or 3 for very large benchmarks."""

    radius: int = 11
    shingle_words: int = 5
    similarity: float = 0.8


DEFAULT_MATCH_CONFIG = MatchConfig()


def normalize_text(text: str) -> bytes:
    """Lowercase the text, encode it as UTF-8 and replace punctuation with spaces."""
    encoded = text.lower().encode().translate(_PUNCTUATION)
    return (
        _WIDE_PUNCTUATION.sub(b" ", encoded)
        if b"\xc2" in encoded or b"\xe2" in encoded
        else encoded
    )


def window_similarities(
    item_words: Sequence[bytes],
    doc_words: Sequence[bytes],
    starts: range,
    shingle_size: int,
) -> Iterator[float]:
    """Yield the weighted Jaccard similarity of the item to the same-length window at each start.

    Shingles are weighted by count times length. A window may extend past either end of ``doc_words``.
    """
    shingle_size = min(shingle_size, len(item_words))
    num_shingles = len(item_words) - shingle_size + 1
    missing_counts = Counter(
        tuple(item_words[i : i + shingle_size]) for i in range(num_shingles)
    )
    intersection = 0
    total = sum(
        count * sum(map(len, shingle)) for shingle, count in missing_counts.items()
    )
    for i in range(starts.start, starts.stop + num_shingles - 1):
        for position, delta in ((i, 1), (i - num_shingles, -1)):
            if max(starts.start, 0) <= position <= len(doc_words) - shingle_size:
                shingle = tuple(doc_words[position : position + shingle_size])
                weight = sum(map(len, shingle))
                prev_missing = missing_counts[shingle]
                missing_counts[shingle] = prev_missing - delta
                intersection += weight * (
                    max(prev_missing, 0) - max(prev_missing - delta, 0)
                )
                total += weight * delta
        if i - num_shingles + 1 in starts:
            yield intersection / (total - intersection)


def _stride(size: int) -> int:
    return max(size // 4, 1)


def _window_size(item: Words) -> int:
    """Return the largest size that guarantees a full window inside every occurrence of the item."""
    return max(size for size in _WINDOW_SIZES if size + _stride(size) - 1 <= len(item))


class _WindowIndex:
    """SimHash index over the windows of all items that share a window size."""

    def __init__(self, size: int, items: dict[int, Words], radius: int):
        offsets = [np.arange(len(words) - size + 1) for words in items.values()]
        hashed_items = (hash_words([b" ".join(words)]) for words in items.values())
        fingerprints = [
            WindowVotes(words.hashes, words.lengths).fingerprints(starts, size)
            for words, starts in zip(hashed_items, offsets)
        ]
        self.size = size
        self.items = np.repeat(list(items), [len(starts) for starts in offsets])
        self.offsets = np.concatenate(offsets)
        self.hamming = HammingIndex(np.concatenate(fingerprints), radius)


class _BenchmarkMatcher:
    """Matches documents against one benchmark block, using indexes built within the task."""

    def __init__(self, items: Sequence[Words], config: MatchConfig):
        items_by_size: dict[int, dict[int, Words]] = {}
        for item_idx, words in enumerate(items):
            items_by_size.setdefault(_window_size(words), {})[item_idx] = words
        self._items = items
        self._matching = config
        self._overlap = max(items_by_size, default=0)
        self._indexes = [
            _WindowIndex(*size_group, config.radius)
            for size_group in items_by_size.items()
        ]

    def passages(self, docs: list[bytes]) -> dict[tuple[int, int], tuple[float, int]]:
        """Return the best similarity and its earliest start for each matching (document, item)."""
        best_matches: dict[tuple[int, int], tuple[float, int]] = {}
        shingle_size = self._matching.shingle_words
        threshold = self._matching.similarity
        candidates = self._candidate_ranges(docs)
        words_by_doc = {
            doc: docs[doc].split() for doc in {doc for doc, _, _ in candidates}
        }
        for doc, item, starts in candidates:
            similarities = list(
                window_similarities(
                    self._items[item], words_by_doc[doc], starts, shingle_size
                )
            )
            if (score := max(similarities)) >= threshold and score > best_matches.get(
                (doc, item), (0,)
            )[0]:
                best_matches[doc, item] = score, max(
                    starts[similarities.index(score)], 0
                )
        return best_matches

    def _candidate_ranges(self, docs: list[bytes]) -> list[tuple[int, int, range]]:
        """Merge overlapping candidates into ranges of start offsets to avoid comparing words twice."""
        merged: list[tuple[int, int, range]] = []
        for doc, item, start in sorted(set(self._candidates(docs))):
            same_pair = merged and merged[-1][:2] == (doc, item)
            overlaps = same_pair and start < merged[-1][2].stop + len(self._items[item])
            merged.append(
                (doc, item, range(merged.pop()[2][0] if overlaps else start, start + 1))
            )
        return merged

    def _candidates(self, docs: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (document, item, implied start word) for each window within the Hamming radius."""
        words = hash_words(docs)
        doc_starts = words.bounds[:-1]
        doc_lengths = np.diff(words.bounds)
        window_starts = []
        for index in self._indexes:
            window_counts = np.maximum(
                (doc_lengths - index.size) // _stride(index.size) + 1, 0
            )
            window_starts.append(
                concat_ranges(doc_starts, window_counts, _stride(index.size))
            )
        for chunk_start in range(0, len(words.hashes), _WORDS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _WORDS_AT_ONCE + self._overlap)
            votes = WindowVotes(words.hashes[chunk], words.lengths[chunk])
            for index, all_starts in zip(self._indexes, window_starts):
                starts = all_starts[
                    slice(
                        *all_starts.searchsorted(
                            [chunk_start, chunk_start + _WORDS_AT_ONCE]
                        )
                    )
                ]
                fingerprints = votes.fingerprints(starts - chunk_start, index.size)
                for doc_window, item_window in index.hamming.search(fingerprints):
                    doc = doc_starts.searchsorted(starts[doc_window], "right") - 1
                    start = (
                        starts[doc_window]
                        - doc_starts[doc]
                        - index.offsets[item_window]
                    )
                    yield from zip(
                        doc.tolist(), index.items[item_window].tolist(), start.tolist()
                    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, radius: int
) -> Iterator[dict[Words, int | None]]:
    """Yield one or more blocks that map each distinct non-empty item to its minimum id."""
    distinct_items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    keys_per_window = HammingIndex.keys_per_fingerprint(radius)
    block, num_keys, num_words = {}, 0, 0
    for text, item_id in distinct_items.orderBy(
        F.asc_nulls_last("item_id")
    ).toLocalIterator():
        if num_keys >= KEYS_PER_BLOCK or num_words >= WORDS_PER_BLOCK:
            yield block
            block, num_keys, num_words = {}, 0, 0
        if (words := tuple(normalize_text(text).split())) and words not in block:
            block[words] = item_id
            num_keys += keys_per_window * (len(words) - _window_size(words) + 1)
            num_words += len(words)
    yield block


def _find_matching_passages(
    texts: DataFrame, block: dict[Words, int | None], config: MatchConfig
) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast(block)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _BenchmarkMatcher(list(broadcast.value), config)
        item_ids = list(broadcast.value.values())
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _BYTES_PER_PORTION):
                docs = [
                    normalize_text(text)
                    for text in batch["text"][row_slice].to_pylist()
                ]
                if matches := matcher.passages(docs):
                    similarities, starts = map(list, zip(*matches.values()))
                    yield pa.record_batch(
                        {
                            "document": batch["document"][row_slice].take(
                                [doc for doc, _ in matches]
                            ),
                            "item_id": pa.array(
                                [item_ids[item] for _, item in matches], pa.int64()
                            ),
                            "start_word": starts,
                            "similarity": similarities,
                        }
                    )

    key_type = texts.schema["document"].dataType.simpleString()
    schema = (
        f"document {key_type}, item_id bigint, start_word bigint, similarity double"
    )
    passages = materialize(texts.mapInArrow(scan_partition, schema))
    broadcast.unpersist()
    return passages


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Add a ``contaminated`` flag and the number of matched items, ``n_items``, to each document.

    ``item_id``, ``start_word`` and ``similarity`` describe the best match, or are null without one.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation.
    Items shorter than a shingle require an exact match. Documents and items whose text is null or
    has no words never match. Duplicate items count once, and ties are broken by lowest id, then
    earliest position. All rows are preserved, including duplicates, and each is evaluated on its
    own text. Either input may be empty. Existing columns with the same names are overwritten.
    """
    texts = repartition_if_small(
        docs.select(_document_key(), sanitize_text()).toDF("document", "text")
    )
    passages = union_by_name(
        _find_matching_passages(texts, block, config)
        for block in _iter_benchmark_blocks(benchmark, config.radius)
    )
    best_match_expr = "min_by((item_id, start_word, similarity), (-similarity, item_id IS NULL, item_id))"
    by_document = passages.distinct().groupBy("document")
    matches = by_document.agg(
        F.count("*").alias("n_items"), F.expr(best_match_expr).alias("best")
    )
    flagged = sparse_left_join(
        pack_row(docs, document=_document_key()), materialize(matches), ["document"]
    ).selectExpr(
        "row",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )
    return unpack_row(
        flagged, "contaminated", "n_items", "item_id", "start_word", "similarity"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its best match."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")
