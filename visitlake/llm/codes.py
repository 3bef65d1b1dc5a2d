"""Compressing vectors to short codes, with codebooks fitted by Lloyd's method.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Fitting takes turns: every part goes
to its nearest entry, then every entry moves to the mean of its parts.

To find the nearest entries without comparing every part with every entry,
each task puts the vectors it reads into cover trees, once.  A tree node
covers all its points within a radius, and its children cover half that
distance each and lie further apart than that.  The points are held in tree
order with their cumulative sums.  Where by the triangle inequality no other
entry can be nearest to any point of a node, the whole subtree is assigned, and
its sum is the difference of two cumulative sums.  Only ambiguous nodes are
opened, and only the points of ambiguous leaves are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.scratch import PORTION, Scratch, broadcast_if_small, settings
from visitlake.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 26

CHUNK = 4096
LEAF = 8
COMPARED = 1 << 14


def ranges(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """All numbers from each ``lo`` up to before its ``hi``, in turn."""
    sizes = hi - lo
    return np.repeat(lo - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def to_integers(vectors: pa.Array, length: int) -> np.ndarray:
    """Each component times ``SCALE``, rounded down and held within ``LARGEST``; short vectors end in zeros."""
    out = np.zeros((len(vectors), length), np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    at = ranges(np.arange(len(vectors)) * length, np.arange(len(vectors)) * length + sizes)
    out.ravel()[at] = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return out


@dataclass
class Trees:
    """One cover tree over the points of each part.

    ``points`` are in tree order, part by part; ``row`` tells whose they are.
    Node i covers the points lo[i] to hi[i] within radius[i] of the first of
    them, and its children are the nodes child[i] to child[i] + children[i].
    The first node of each part is its root.
    """

    points: np.ndarray
    row: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    FIELDS = {"points": np.int32, "row": np.int32, "lo": np.int32, "hi": np.int32, "radius": np.float64, "child": np.int32, "children": np.int32}

    @classmethod
    def grow(cls, vectors: np.ndarray, parts: int) -> Trees:
        """Plant the rows of ``vectors``, all parts at once, level by level."""
        n, width = len(vectors), vectors.shape[1] // parts
        points = np.ascontiguousarray(vectors.reshape(n, parts, width).swapaxes(0, 1)).reshape(-1, width)
        order = np.arange(n * parts)
        lo = np.arange(parts) * n
        hi = lo + n
        radius = cls._radii(points, lo, hi)
        levels, made = [], parts
        while len(lo):
            split = np.flatnonzero((radius > 0) & (hi - lo > LEAF))
            child, children = np.zeros(len(lo), np.int64), np.zeros(len(lo), np.int64)
            levels.append((lo, hi, radius, child, children))
            if not len(split):
                break
            at = ranges(lo[split], hi[split])
            owner = np.repeat(np.arange(len(split)), (hi - lo)[split])
            reach = (radius[split] / 2) ** 2
            held = points[at]
            # The first point left in each node becomes a child and takes all points within its reach.
            turn, turns, left = np.zeros(len(at), np.int64), 0, np.arange(len(at))
            while len(left):
                own = owner[left]
                first = np.append(True, own[1:] != own[:-1])
                apart = held[left] - held[left[first]][np.cumsum(first) - 1]
                near = (apart * apart).sum(axis=1) <= reach[own]
                turn[left[near]] = turns
                left, turns = left[~near], turns + 1
            key = owner * turns + turn
            sort = np.argsort(key, kind="stable")
            key = key[sort]
            points[at], order[at] = held[sort], order[at][sort]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            children[split] = np.bincount(key[first] // turns, minlength=len(split))
            child[split] = made + np.cumsum(children[split]) - children[split]
            made += len(first)
            lo, hi = at[first], at[np.append(first[1:], len(at)) - 1] + 1
            radius = cls._radii(points, lo, hi)
        return cls(points, order % max(n, 1), *(np.concatenate(x) for x in zip(*levels, strict=True)))

    @staticmethod
    def _radii(points: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        at = ranges(lo, hi)
        apart = points[at] - np.repeat(points[lo], hi - lo, axis=0)
        return np.sqrt(np.maximum.reduceat((apart * apart).sum(axis=1), np.cumsum(hi - lo) - (hi - lo)))

    def assign(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every point, and the number and the sum of the points of every entry.

        ``books`` has the axes part, entry, component.  Of equally near entries the first counts.
        """
        parts, entries, width = books.shape
        n = len(self.points) // parts
        before = np.zeros((len(self.points) + 1, width), np.int64)
        np.cumsum(self.points, axis=0, out=before[1:])
        codes = np.zeros(len(self.points), np.int64)
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)

        def settle(lo: np.ndarray, hi: np.ndarray, entry: np.ndarray) -> None:
            codes[ranges(lo, hi)] = np.repeat(entry, hi - lo)
            slot = lo // n * entries + entry
            np.add.at(count, slot, hi - lo)
            np.add.at(total, slot, before[hi] - before[lo])

        nodes = np.arange(parts)
        while len(nodes):
            opened = []
            for some in np.array_split(nodes, -(-len(nodes) // COMPARED)):
                lo, hi, radius = self.lo[some], self.hi[some], self.radius[some]
                apart = squares(self.points[lo], books, lo // n)
                entry = apart.argmin(axis=1)
                far = np.sqrt(apart)
                # A little is added for the rounding of roots.
                bound = far.min(axis=1) + 2 * radius * (1 + 1e-9) + 1e-6
                sure = (radius == 0) | ((far <= bound[:, None]).sum(axis=1) == 1)
                settle(lo[sure], hi[sure], entry[sure])
                opened.append(some[~sure])
            nodes = np.concatenate(opened)
            leaves = nodes[self.children[nodes] == 0]
            single = ranges(self.lo[leaves], self.hi[leaves])
            for at in np.array_split(single, -(-len(single) // COMPARED) or 1):
                settle(at, at + 1, squares(self.points[at], books, at // n).argmin(axis=1))
            nodes = ranges(self.child[nodes], self.child[nodes] + self.children[nodes])
        return codes, count, total


def squares(points: np.ndarray, books: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The squared distance of each point to each entry of its part's codebook."""
    out = np.zeros((len(points), books.shape[1]), np.int64)
    for k in range(books.shape[2]):
        apart = points[:, k, None].astype(np.int64) - books[part, :, k]
        out += apart * apart
    return out


def plant(length: int, parts: int, schema: pa.Schema):
    """Arrow batches of vec_id, label and vector to one row of ids, labels and trees for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = Trees.grow(to_integers(batch.column(2), length), parts)
            arrays = [getattr(trees, name).astype(kind).tobytes() for name, kind in Trees.FIELDS.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, [batch.column(0).to_pylist(), batch.column(1).to_pylist(), *arrays], strict=True))], schema=schema)

    return run


def read_trees(batch: pa.RecordBatch, i: int, width: int) -> Trees:
    """The trees of one row that ``plant`` made."""
    found = {name: np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in Trees.FIELDS.items()}
    found = {name: x.astype(np.int64) if x.dtype == np.int32 else x for name, x in found.items()}
    return Trees(**found | {"points": found["points"].reshape(-1, width)})


def sum_up(books: np.ndarray):
    """Arrow batches of trees to the number and the sums of each entry's points in them: slot, total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                _, count, total = read_trees(batch, i, books.shape[2]).assign(books)
                totals[:, 0] += count
                totals[:, 1:] += total
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], ["slot", "total"])

    return run


def encode(books: np.ndarray):
    """Arrow batches of trees to the code of every vector in them: vec_id, label, code, error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                trees = read_trees(batch, i, books.shape[2])
                found, _, _ = trees.assign(books)
                n = len(found) // len(books)
                part = np.arange(len(found)) // n
                codes, error = np.zeros((n, len(books)), np.uint8), np.zeros(n, np.int64)
                codes[trees.row, part] = found
                apart = trees.points - books[part, found]
                np.add.at(error, trees.row, (apart * apart).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, batch.column("labels")[i].values, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["vec_id", "label", "code", "error"]
                )

    return run


def compress(vectors: DataFrame, work: Scratch, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks) of a table with vec_id, embedding and label.

    Codes: vec_id, label, ``code`` (a byte for each part) and ``error``, the
    squared distance between a vector and what its code stands for.  The
    codebooks have the axes part, entry, component; they start as the vectors
    with the smallest vec_id, and there are fewer than ``entries`` (256 at most)
    if there are fewer vectors.

    Components are compared as whole numbers of 1/256, at most 2^26 of them
    either way.  Rows without a vector, or with a component that is null or not
    finite, are left out.  Vectors shorter than the longest count as ending in
    zeros.  Repeated rows each get their row; an empty table gives none.
    """
    kept = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull())
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = kept.where(finite)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 1
    length = -(-longest // parts) * parts
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    start = to_integers(first["embedding"].combine_chunks(), length)
    books = np.ascontiguousarray(start.reshape(len(start), parts, length // parts).swapaxes(0, 1))

    kinds = [kept.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    held = f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, " + ", ".join(f"{name} binary" for name in Trees.FIELDS)
    schema = kept.select(F.array("vec_id").alias("ids"), F.array("label").alias("labels"), *(F.lit(b"").alias(name) for name in Trees.FIELDS)).limit(0).toArrow().schema
    trees = work.save(kept.mapInArrow(plant(length, parts, schema), held), "trees", rows=CHUNK)
    for _ in range(rounds if len(start) else 0):
        with settings(work.spark, {PORTION: "1"}):
            sums = trees.drop("ids", "labels").mapInArrow(sum_up(books), "slot bigint, total bigint").groupBy("slot").agg(F.sum("total").alias("total")).collect()
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for r in sums:
            totals.ravel()[r["slot"]] = r["total"]
        count = totals[..., :1]
        books = np.where(count > 0, totals[..., 1:] // np.maximum(count, 1), books)
    codes = trees.mapInArrow(encode(books), f"vec_id {kinds[0]}, label {kinds[1]}, code binary, error bigint")
    return work.save(codes, "codes", rows=1), books


def encode_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's code and error, with the error of its label and a digest of the codebooks."""
    codes, books = compress(read_table(spark, sf_dir, "embeddings"), Scratch(spark, "codes"))
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    one, other = codes.alias("one"), broadcast_if_small(labels).alias("other")
    return one.join(other, F.col("one.label").eqNullSafe(F.col("other.label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
