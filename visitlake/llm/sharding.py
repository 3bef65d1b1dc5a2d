"""Placing documents on shards through a lookup table that shards fill in turns.

Each shard prefers the table's slots in an order of its own, a permutation
given by a start and a stride.  The shards take turns, each claiming the first
free slot in its order, until the table is full.  Every shard then owns the
same number of slots, give or take one, and when a shard is added or removed
nearly all slots keep their owner.  A document's key hashes to a slot, so
placement is one lookup in a table of fixed size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.scratch import fresh
from visitlake.sources.tables import read_table

SHARDS = 64
SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` is prime and exceeds the shard count."""
    if not shards or len(shards) >= slots or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number above the number of shards, of which one at least is needed")
    turns = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        turns.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    owner = [-1] * slots
    left = slots
    while True:
        for shard, turn in enumerate(turns):
            slot, stride = turn
            while owner[slot] >= 0:
                slot = (slot + stride) % slots
            owner[slot] = shard
            turn[0] = slot
            left -= 1
            if not left:
                return owner


def place(docs: DataFrame, key: str = "doc_id", shards: int = SHARDS, slots: int = SLOTS, column: str = "shard") -> DataFrame:
    """``docs`` with the number of each row's shard in ``column``, which replaces one of that name.

    Equal keys share a shard, and so do all null keys.  The broadcast table
    has ``slots`` rows whatever the size of the input, and nothing is shuffled.
    """
    owner = fill_slots([f"shard-{i}" for i in range(shards)], slots)
    owned: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(owner):
        owned[shard].append(slot)
    docs = docs.drop(column) if column != key else docs
    slot_name, shard_name = fresh(docs, "slot", column)
    table = docs.sparkSession.createDataFrame(list(enumerate(owned)), f"`{shard_name}` int, slots array<int>")
    table = table.select(shard_name, F.explode("slots").alias(slot_name))
    # Unlike the hash of a value, the hash of a null is fixed by the seed.
    slot_of = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int")
    return docs.join(F.broadcast(table), slot_of == F.col(slot_name)).drop(slot_name)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard: doc_id, shard (0 to 63)."""
    return place(read_table(spark, sf_dir, "documents").select("doc_id"))
