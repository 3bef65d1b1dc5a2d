"""Removing long strings that occur more than once anywhere in a corpus.

All places where a string of the given length can start are compared through
suffix arrays.  To share the work out, each such string is filed under its
anchor, the 32-byte piece of it with the smallest hash.  Equal strings have
equal anchors, and neighbouring strings mostly share theirs, so a text falls
into runs of neighbouring strings with one anchor each.

Runs that are equal as a whole need no closer look.  Where runs differ though
their anchors agree, their texts are gathered and a suffix array is built over
them: only the suffixes smaller than their successors are sorted directly, the
rest follow from one scan over the buckets of first bytes.  Neighbours in the
array whose common prefix reaches the length are repeats.  An anchor with very
many different runs has them cut into short parts, by distance from the anchor.
Equal strings are in parts with the same core, the bytes that all strings of a
part share, so parts are filed under it and their strings compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.scratch import Scratch
from visitlake.llm.words import BYTE_VALUE, MULTIPLIER, U, mix, powers
from visitlake.sources.tables import read_table

LENGTH = 400
ANCHOR = 32
CHUNK = 1 << 19
BUSY = 1000
PART = 16
ARRAY_BYTES = 1 << 18


@cache
def scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier, and of its inverse."""
    inverse = U(pow(int(MULTIPLIER), -1, 1 << 64))
    return powers(n), np.multiply.accumulate(np.full(n, inverse, U))


class Rolling:
    """Hashes of any part of a piece of text."""

    def __init__(self, data: np.ndarray):
        up, self.down = scales(CHUNK + 4 * LENGTH)
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum(BYTE_VALUE[data] * up[: len(data)], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each piece that can be an anchor, and where the anchor of each string is."""
        place = np.arange(len(self.sums) - ANCHOR)
        pieces = self.between(place, place + ANCHOR)
        # Of equal anchors the first counts, by the low bits.
        low = U((1 << 20) - 1)
        return pieces, (window_minimum((pieces & ~low) | place.astype(U), LENGTH - ANCHOR + 1) & low).astype(np.int64)


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, ~U(0))
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def runs_of(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of a text: first string's start, number of strings, anchor, and a hash of the run's text."""
    for at in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[at : at + CHUNK + LENGTH - 1]
        hashes = Rolling(part)
        anchors, best = hashes.anchors()
        starts = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
        counts = np.diff(np.append(starts, len(best)))
        content = hashes.between(starts, starts + counts - 1 + LENGTH)
        yield starts + at, counts, anchors[best[starts]], content


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of doc and text to the runs of each text: doc, start, n, anchor, content."""
    for batch in batches:
        docs, found = [], [[np.zeros(0, np.int64)] * 4]
        for doc, text in zip(batch.column(0), batch.column(1), strict=True):
            for runs in runs_of(np.frombuffer(text.as_buffer() or b"", np.uint8)):
                docs.append(np.full(len(runs[0]), doc.as_py(), np.int64))
                found.append([x.astype(np.int64) for x in runs])
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *docs])), *map(pa.array, columns)], ["doc", "start", "n", "anchor", "content"])


def parts_of(run: np.ndarray, n: int) -> Iterator[tuple[int, int, int, bytes]]:
    """A run in parts of up to ``PART`` strings: hash of the core, first string, number of strings, and their hashes."""
    hashes = Rolling(run)
    place = np.arange(n)
    strings = hashes.between(place, place + LENGTH)
    # All strings of a run have the same anchor, so the first tells where it is.
    anchor = int(hashes.anchors()[1][0])
    part = (anchor - place) // PART
    first = np.flatnonzero(np.diff(part, prepend=-1))
    # What the longest possible part at this distance has in common.
    ends = anchor - np.minimum(part[first] * PART + PART - 1, LENGTH - ANCHOR) + LENGTH
    cores = hashes.between(anchor - part[first] * PART, ends).astype(np.int64)
    for core, lo, hi in zip(cores.tolist(), first.tolist(), [*first[1:].tolist(), n], strict=True):
        yield core, lo, hi - lo, strings[lo:hi].tobytes()


def fetch_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of text and wanted runs to what is compared: key, anchor, content, known, offset, n, text, strings.

    A run of a busy anchor gives a row for each of its parts, with the core's hash as key and the strings' hashes
    instead of the text.
    """
    schema = pa.schema(
        [("key", pa.int64()), ("anchor", pa.int64()), ("content", pa.int64()), ("known", pa.bool_()), ("offset", pa.int32()), ("n", pa.int32()), ("text", pa.binary()), ("strings", pa.binary())]
    )
    for batch in batches:
        found = []
        for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
            data = text.as_buffer()
            for r in wanted.as_py():
                part = data[r["start"] : r["start"] + r["n"] - 1 + LENGTH]
                if r["busy"]:
                    for core, first, n, strings in parts_of(np.frombuffer(part, np.uint8), r["n"]):
                        found.append((core, r["anchor"], r["content"], r["known"], first, n, None, strings))
                else:
                    found.append((r["anchor"], r["anchor"], r["content"], r["known"], 0, r["n"], part.to_pybytes(), None))
        columns = list(zip(*found, strict=True)) or [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in order of their first ``depth`` bytes at least; ``text`` ends with its only or last 0.

    Suffixes smaller than their successors are sorted directly.  Each other
    suffix follows from its successor: going through the order from the
    smallest on, it takes the next place in the bucket of its first byte.
    """
    n = len(text)
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    following = change[np.searchsorted(change, np.arange(n))]
    smaller = np.append(text, 0)[following + 1] > text
    smaller[following == n - 1] = False

    direct = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(rows).view(f"S{depth}").ravel(), kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []

    def pass_on(found: np.ndarray, byte: int) -> np.ndarray:
        """File the predecessors of sorted suffixes; those in the same bucket come next."""
        order.append(found)
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        for b in np.unique(first[first != byte]):
            waiting[b].append(before[first == b])
        return before[first == byte]

    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(wave):
            wave = pass_on(wave, byte)
        sorted_here = direct[bounds[byte] : bounds[byte + 1]]
        if len(sorted_here):
            pass_on(sorted_here, byte)
    return np.concatenate(order)


def repeated_starts(texts: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings at the beginnings of the texts occur twice or more: text and offset of each.

    Of each text the first ``counts`` places start a string.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    # UTF-8 never uses the largest bytes, so all can move up by one to free 0 as an end mark.
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)
    base = np.cumsum(sizes) - sizes
    order = suffix_array(joined, LENGTH)
    owner = np.repeat(np.arange(len(texts)), sizes)[order]
    offset = order - base[owner]
    valid = offset < counts[owner]
    order, owner, offset = order[valid], owner[valid], offset[valid]
    # The common prefix of neighbours, up to the length.
    rows = np.lib.stride_tricks.sliding_window_view(joined, LENGTH)
    alike = np.zeros(len(order) + 1, bool)
    for lo in range(0, len(order) - 1, 1 << 15):
        hi = min(lo + (1 << 15), len(order) - 1)
        part = np.ascontiguousarray(rows[order[lo : hi + 1]]).view(U)
        alike[lo + 1 : hi + 1] = (part[1:] == part[:-1]).all(axis=1)
    twice = alike[:-1] | alike[1:]
    return owner[twice], offset[twice]


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``fetch_runs`` sorted by key to the repeated strings of each run: anchor, content, first, after.

    Runs known to repeat as a whole are compared with the others, but not reported again.
    """

    def ranges(anchor, content, known, owner, offset) -> pa.RecordBatch:
        owner, offset = owner[~known[owner]], offset[~known[owner]]
        order = np.lexsort((offset, owner))
        owner, offset = owner[order], offset[order]
        begins = np.ones(len(owner), bool)
        begins[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(owner)) - 1 if len(first) else first
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor[owner[first]]), pa.array(content[owner[first]]), pa.array(offset[first].astype(np.int32)), pa.array((offset[last] + 1).astype(np.int32))], ["anchor", "content", "first", "after"]
        )

    def solve(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
        known = rows["known"].to_numpy()
        has_text = rows["text"].is_valid().to_numpy()
        if has_text.any():
            at = np.flatnonzero(has_text)
            owner, offset = repeated_starts([rows["text"][i].as_py() for i in at], rows["n"].to_numpy()[at])
            yield ranges(anchor, content, known, at[owner], offset)
        if not has_text.all():
            n = np.where(has_text, 0, rows["n"].to_numpy())
            owner = np.repeat(np.arange(len(n)), n)
            offset = np.arange(len(owner)) + (rows["offset"].to_numpy() - np.cumsum(n) + n)[owner]
            strings = np.frombuffer(b"".join(rows["strings"].drop_null().to_pylist()), U)
            _, place, count = np.unique(strings, return_inverse=True, return_counts=True)
            twice = count[place] > 1
            yield ranges(anchor, content, known, owner[twice], offset[twice])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if batch.column(0)[-1] == held[0].column(0)[0]:
            continue  # no key is complete
        rows = pa.Table.from_batches(held)
        keys = rows["key"].to_numpy()
        # Keys are solved in groups of bounded size; the last may go on in the next batch.
        weight = np.cumsum(text_sizes(rows))
        ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], False)) + 1
        lo = 0
        while len(ends) and lo < ends[-1]:
            limit = (weight[lo - 1] if lo else 0) + ARRAY_BYTES
            fit = ends[(ends > lo) & (weight[ends - 1] <= limit)]
            hi = int(fit[-1]) if len(fit) else int(ends[ends > lo][0])
            yield from solve(rows.slice(lo, hi - lo))
            lo = hi
        held = rows.slice(lo).to_batches()
    if held:
        yield from solve(pa.Table.from_batches(held))


def text_sizes(rows: pa.Table) -> np.ndarray:
    """Bytes of each row's text or hashes, and a few for the row."""
    return pc.binary_length(pc.coalesce(rows["text"], rows["strings"])).to_numpy().astype(np.int64) + 8


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of doc_id, text and ranges of repeated strings to what is left of each text."""
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, found in zip(batch.column(1), batch.column(2), strict=True):
            data = text.as_buffer() or pa.py_buffer(b"")
            step = np.zeros(len(data) + 1, np.int64)
            for r in found.as_py() or ():
                step[r["first"]] += 1
                step[r["after"] - 1 + LENGTH] -= 1
            out = np.cumsum(step[:-1]) > 0
            removed.append(int(out.sum()))
            spans.append(int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) > 0)))
            kept.append(np.frombuffer(data, np.uint8)[~out].tobytes() if removed[-1] else data.to_pybytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_removed", "n_spans", "kept"])


def drop_repeats(docs: DataFrame, work: Scratch) -> DataFrame:
    """doc_id, n_removed, n_spans and ``kept``, the bytes of each text outside every repeated string.

    A string is ``LENGTH`` bytes of UTF-8 within one text.  It is repeated if it
    also starts anywhere else, in the same text or another; all its
    occurrences go.  A null text counts as empty.  Equal rows repeat each other.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))
    runs = docs.where(F.length("text") >= LENGTH).select("doc", "text").mapInArrow(find_runs, "doc bigint, start bigint, n bigint, anchor bigint, content bigint")
    runs = work.save(runs, "runs")

    kinds = runs.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct("doc", "start", "n")).alias("one"))
    kinds = work.save(kinds, "kinds")
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
    wanted = kinds.join(anchors, "anchor").groupBy("one.doc").agg(
        F.collect_list(F.struct("one.start", "one.n", "anchor", "content", (F.col("times") > 1).alias("known"), (F.col("contents") > BUSY).alias("busy"))).alias("wanted")
    )
    texts = docs.select("doc", "text").join(wanted, "doc").select("text", "wanted")
    texts = texts.mapInArrow(fetch_runs, "key bigint, anchor bigint, content bigint, known boolean, offset int, n int, text binary, strings binary")
    parts = texts.repartition("key").sortWithinPartitions("key").mapInArrow(compare_runs, "anchor bigint, content bigint, first int, after int")
    whole = kinds.where("times > 1").select("anchor", "content", F.lit(0).alias("first"), F.col("one.n").cast("int").alias("after"))
    found = work.save(parts.unionAll(whole), "repeated")

    spans = runs.join(found, ["anchor", "content"]).groupBy("doc").agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("after")).alias("after"))).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(cut_out, f"doc_id {kind}, n_removed bigint, n_spans bigint, kept binary")


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated strings take from every document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    cut = drop_repeats(read_table(spark, sf_dir, "documents"), Scratch(spark, "repeats"))
    n_bytes = (F.length("kept") + F.col("n_removed")).alias("n_bytes")
    return cut.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
