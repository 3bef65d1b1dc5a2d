"""Finding benchmark items inside documents, however long the documents are.

An item counts as contained where at least a given share of its distinct word
shingles occurs in the document.  Items are partitioned by their number of
shingles n, doubling from one partition to the next.  An item that is contained
lacks at most n - ceil(share * n) of its shingles, so one of its
n - ceil(share * n) + 1 smallest hash values (its MinHash sketch) is certain to
be in the document.  A document's shingles are looked up in the sketches of
every partition whose items are small enough for it.  Only items whose own
sketch was hit are then compared, by all their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.scratch import fresh
from visitlake.llm.words import shingle_sets
from visitlake.sources.tables import read_table

WORDS = 5
SHARE_PERCENT = 80
BLOCK_ITEMS = 20_000

MATCHES = "item_id bigint, n_shared int, n_item_shingles int"


class Partition:
    """The sketches of items of similar size."""

    def __init__(self, owners: np.ndarray, sketches: list[np.ndarray], needed: np.ndarray):
        self.least = int(needed.min())
        owner, values = np.repeat(owners, [len(s) for s in sketches]), np.concatenate(sketches)
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """The items whose sketch shares a value with a sorted set of shingles."""
        at = np.searchsorted(shingles, self.values)
        return self.owner[shingles[np.minimum(at, len(shingles) - 1)] == self.values]


class ItemIndex:
    """One block of items, partitioned by size."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], percent: int):
        self.ids, self.sets = ids, sets
        sizes = np.array([len(s) for s in sets], np.int64)
        self.needed = np.maximum(-(-percent * sizes // 100), 1)
        band = np.frexp(sizes)[1]
        self.partitions = []
        for b in np.unique(band):
            at = np.flatnonzero(band == b)
            sketches = [sets[i][: sizes[i] - self.needed[i] + 1] for i in at]
            self.partitions.append(Partition(at, sketches, self.needed[at]))

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item id, shared shingles, item shingles) of the items contained in a sorted set of shingles."""
        hit = [p.candidates(shingles) for p in self.partitions if p.least <= len(shingles)]
        for i in np.unique(np.concatenate(hit)) if hit else ():
            own = self.sets[i]
            at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
            shared = int(np.count_nonzero(shingles[at] == own))
            if shared >= self.needed[i]:
                yield int(self.ids[i]), shared, len(own)


def find_items(docs: DataFrame, items: DataFrame, percent: int = SHARE_PERCENT, words: int = WORDS, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row for each document and item it contains: doc_id, item_id, n_shared, n_item_shingles.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored.  Items without an id, or with fewer words than a shingle,
    match nothing, since so few words occur by chance.  Equal items each match.
    Equal document rows each give their rows.  The items are searched in
    blocks of ``block_items``, so that what each task holds is bounded; every
    block is compared with all documents.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("bigint"), "text")
    blocks = max(1, -(-items.count() // block_items))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        sets = list(shingle_sets(part["text"].combine_chunks(), words, whole_if_short=False))
        long_enough = [i for i, s in enumerate(sets) if len(s)]
        ids = part["item_id"].to_numpy()[long_enough]
        one = docs.mapInArrow(searcher(ItemIndex(ids, [sets[i] for i in long_enough], percent), words), f"doc_id bigint, {MATCHES}")
        found = one if found is None else found.unionAll(one)
    return found


def searcher(index: ItemIndex, words: int):
    """A function over Arrow batches of doc_id and text that yields the matches in ``index``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, shingles in enumerate(shingle_sets(batch.column(1), words, whole_if_short=False)):
                for match in index.search(shingles):
                    rows.append(i)
                    found.append(match)
            item, shared, size = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(item, pa.int64()), pa.array(shared, pa.int32()), pa.array(size, pa.int32())],
                ["doc_id", "item_id", "n_shared", "n_item_shingles"],
            )

    return search


def drop_contaminated(docs: DataFrame, items: DataFrame, percent: int = SHARE_PERCENT) -> DataFrame:
    """``docs`` without the rows whose text contains an item; other rows with the same doc_id stay."""
    (row,) = fresh(docs, "row")
    docs_by_row = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    leaks = find_items(docs_by_row.select(F.col(row).alias("doc_id"), "text"), items, percent)
    return docs_by_row.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, n_shared, n_item_shingles."""
    return find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
