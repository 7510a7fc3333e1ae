"""Prefilter wide tables to reduce the number of rows shuffled in a join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.sizing import broadcast_threshold, estimated_bytes

# A Bloom filter with this many 64-bit words has a false positive rate of 1 in 500 with a million
# keys, and 1 in 5 with ten million.
MAX_FILTER_WORDS = 2**19

_BROADCAST_BYTES_PER_WORD = 40


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys_df``, broadcast as a table of bounded size.

    The table has at most ``num_words`` rows regardless of the number of keys. The default is
    ``MAX_FILTER_WORDS`` or as many as fit the session's broadcast threshold, whichever is larger.

    There are no false negatives, and null is treated as a value. A saturated filter passes every
    row, so the subsequent join has the same cost and result as it would without the filter.
    """

    def __init__(self, keys_df: DataFrame, num_words: int | None = None):
        max_broadcast_words = (
            broadcast_threshold(keys_df.sparkSession) // _BROADCAST_BYTES_PER_WORD
        )
        num_words = num_words or max(MAX_FILTER_WORDS, max_broadcast_words)
        key_hash = F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in keys_df.schema)
        )
        self._word = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
        self._bits = reduce(
            Column.bitwiseOR, (_bit_mask(key_hash, shift) for shift in (0, 6, 12))
        )
        self._words = keys_df.groupBy(self._word.alias("_filter_word")).agg(
            F.bit_or(self._bits).alias("_filter_bits")
        )

    def split(self, df: DataFrame, among: str = "true") -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible key matches that satisfy predicate ``among``, and the rest."""
        joined = df.join(
            F.broadcast(self._words), self._word == F.col("_filter_word"), "left"
        )
        is_candidate = (
            F.col("_filter_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        )
        is_candidate &= F.expr(among).eqNullSafe(True)
        return joined.filter(is_candidate).select(*df.columns), joined.filter(
            ~is_candidate
        ).select(*df.columns)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that may match one of the keys."""
        return self.split(df)[0]


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` by the materialized ``keys_df`` without a shuffle. May keep false positives."""
    if estimated_bytes(keys_df) <= broadcast_threshold(df.sparkSession):
        return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)
    return KeyBloomFilter(keys_df).narrow(df)


def sparse_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a wide table with few matching rows, shuffling only the candidate matches.

    ``right`` must be materialized and have few rows per key.
    """
    if estimated_bytes(right) <= broadcast_threshold(left.sparkSession):
        return left.join(right, list(keys), "left")
    candidates, unmatched = KeyBloomFilter(right.select(*keys)).split(left)
    return union_by_name(
        [balanced_join(candidates, right, keys, "left", few_on_right=True), unmatched]
    )


def _bit_mask(key_hash: Column, shift: int) -> Column:
    position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
