"""Shard assignment for documents using a Maglev consistent hashing lookup table.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Slot
counts differ by at most one between shards, and adding or removing a shard moves few slots between
the others.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions import ColumnOrName
from cryoledger.functions.codes import collection_literal
from cryoledger.llm.tables import pack_row, read_corpus_table, unpack_row
from cryoledger.workspace import new_folder

DEFAULT_NUM_SHARDS = 64
DEFAULT_NUM_SLOTS = 65_537


def build_lookup_table(
    shards: Iterable[int], slots: int = DEFAULT_NUM_SLOTS
) -> list[int]:
    """Return each slot's shard, assigning shards their preferred free slots round-robin."""
    shards = sorted(set(shards))
    if slots < 2 or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be prime, which {slots} is not.")
    if not 0 < len(shards) <= slots:
        raise ValueError(f"A table of {slots} slots takes 1 to {slots} shards.")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _iter_preferred_slots(shard, slots)) for shard in shards]
    )
    for shard, preferences in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def _iter_preferred_slots(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. ``slots`` is prime, so any stride visits every slot."""
    seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    stride_seed, offset = divmod(seed, slots)
    stride = stride_seed % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int] = range(DEFAULT_NUM_SHARDS),
    key: ColumnOrName = "doc_id",
    slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Add the ``slot`` that ``key`` hashes to and the ``shard`` that owns it, without a shuffle.

    Only the lookup table, with ``slots`` rows, is broadcast. Use at least 100 slots per shard.
    Rows with equal keys, including null keys, get the same shard. No rows are filtered out, and
    empty input gives empty output. Both columns replace existing columns of the same name.
    """
    slot_to_shard = collection_literal(build_lookup_table(shards, slots), "array<int>")
    lookup_table = docs.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    docs_with_slot = pack_row(
        docs, slot=F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    )
    return unpack_row(
        docs_with_slot.join(F.broadcast(lookup_table), "slot"), "slot", "shard"
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/shard=<n>/`` and read it back. Large shards are split across tasks."""
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(folder)


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards and return the stored rows with their slot and shard."""
    sharded_docs = assign_shards(read_corpus_table(spark, data_dir, "documents"))
    return write_shards(sharded_docs, output_dir or new_folder(spark, "shards"))
