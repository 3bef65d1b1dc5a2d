"""Exact join of documents whose sets of word shingles overlap.

Two sets link when their Jaccard similarity reaches a threshold.  They then
differ in at most H shingles, where H follows from their sizes.  Shingles are
hashed into segments, more of them than H, so two linked sets must agree on
whole segments: only sets that share a segment's content are compared.

Sizes are cut into bands with a number of segments each.  A set is indexed in
its own band, and in the one below where sets there can still reach it.  In
some segments the content is also indexed with each single shingle left out;
such a segment still matches when the sets differ by one shingle there and
so does the work of two.  A cost estimate from the number of sets in the band
decides how many segments are treated so.

Equal sets are one node throughout, and keys that the same few nodes share are
one key: two near copies agree in most segments, which says no more than one.
Links are needed only between sets not yet known to be connected.  First,
nodes are compared with the most central node of each segment they share: the
one that shares most with others, as the original of many edited copies does.
That leaves few links to find.  Nodes of different components that still share
a segment are then compared through sketches, once for each central node that
they have in common, and only those that look alike are passed on and verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.components import connected_components
from visitlake.llm.scratch import Scratch, broadcast_if_small, fresh
from visitlake.llm.words import U, mix, shingle_sets
from visitlake.sources.tables import read_table

PERCENT = 85
WORDS = 4
BAND = 1.5
LEADER_ROUNDS = 3
PROPOSALS = (4,)
SKETCH_LONGS = 8
WIDE_LONGS = 64
SHARED = 0.01
SMALL_GROUP = 16


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` shingles: segments, how many of them tolerate one difference, spare segments."""

    low: int
    high: int
    segments: int
    tolerant: int
    spare: int


def most_apart(a: int, b: int, percent: int) -> int:
    """The largest number of differing shingles between linked sets of sizes ``a`` and ``b``."""
    return (100 - percent) * (a + b) // (100 + percent)


def plan_bands(counts: dict[int, int], percent: int) -> list[Band]:
    """Choose each band's segments by estimated cost; ``counts`` has the number of sets by band."""
    bands, low = [], 1
    for k in range(max(counts, default=-1) + 1):
        high = next_low(low) - 1
        apart = most_apart(high, 100 * high // percent, percent)
        best = None
        for tolerant in range((apart + 1) // 2 + 1):
            segments = apart + 1 - tolerant
            empty = segments * math.exp(-low / segments)
            spare = math.ceil(empty + 2 * math.sqrt(empty)) if segments > 1 else 0
            segments += spare
            held = low / segments
            chance = counts.get(k, 0) * SHARED**held
            cost = (segments - tolerant) * (1 + chance) + tolerant * (1 + held) * (1 + chance / SHARED)
            if best is None or cost < best[0]:
                best = cost, Band(low, high, segments, tolerant, spare)
        bands.append(best[1])
        low = high + 1
    return bands


def next_low(low: int) -> int:
    """Where the band after the one that begins at ``low`` begins."""
    return int(low * BAND) + 1


def band_of(n: int) -> int:
    """The number of the band that holds sets of ``n`` shingles."""
    k, low = 0, 1
    while next_low(low) <= n:
        k, low = k + 1, next_low(low)
    return k


def segment_keys(shingles: np.ndarray, k: int, band: Band) -> np.ndarray:
    """The index keys of one set in one band."""
    values = mix(shingles + mix(np.array([k + 1], U)))
    segment = ((values >> U(32)) * U(band.segments) >> U(32)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    values, segment = mix(values[order]), segment[order]
    count = np.bincount(segment, minlength=band.segments)
    total = np.zeros(len(values) + 1, U)
    np.cumsum(values, out=total[1:])
    ends = np.cumsum(count)
    content = total[ends] - total[ends - count]
    place = np.arange(band.segments, dtype=U) + U(k << 32)
    # Empty segments agree without meaning anything.  As many are spare, so they only count in sets that have more.
    empty = count == 0
    empty[: band.tolerant] = False
    used = ~empty if empty.sum() <= band.spare else np.ones(band.segments, bool)
    keys = [mix(content + mix(place))[used]]
    if band.tolerant:
        inside = segment < band.tolerant
        keys.append(mix(content[segment[inside]] - values[inside] + mix(place[segment[inside]])))
    return np.concatenate(keys)


def fingerprint(shingles: np.ndarray) -> int:
    """A number for a whole set; equal sets have equal numbers."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + U(len(shingles)))[0].astype(np.int64))


def describe(words: int):
    """Arrow batches of doc_id, text and copy to doc_id, copy, n_shingles and the set's node (null if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), fingerprint(s) if len(s) else None) for s in shingle_sets(batch.column(1), words, whole_if_short=True)]
            n, node = zip(*sets, strict=True) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(node, pa.int64())], ["doc_id", "copy", "n_shingles", "node"])

    return run


def index(words: int, bands: list[Band], percent: int):
    """Arrow batches of text to rows of key and node, one for each key of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes, sizes = [], [], []
            for s in shingle_sets(batch.column(0), words, whole_if_short=True):
                if not len(s):
                    continue
                k = band_of(len(s))
                own = [segment_keys(s, k, bands[k])]
                if k and percent * len(s) <= 100 * bands[k - 1].high:
                    own.append(segment_keys(s, k - 1, bands[k - 1]))
                keys += own
                nodes.append(fingerprint(s))
                sizes.append(sum(map(len, own)))
            key = np.concatenate([*keys, np.zeros(0, U)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.repeat(np.array(nodes, np.int64), sizes))], ["key", "node"])

    return run


def shared_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key and node to the groups of nodes that have a key in common: key, node.

    A small group is named by its nodes, so all keys that the same few nodes
    share give the same rows.  Larger groups keep their keys, each of which
    later draws a leader of its own.  Keys of one node give no rows.  The last
    key of a batch waits for the next while its group is small.
    """
    key, node, crowded = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in chain(batches, [None]):
        if batch is not None:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            node = np.concatenate([node, batch.column(1).to_numpy()])
        if not len(key):
            continue
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node = key[new], node[new]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        named = mix(np.add.reduceat(mix(node.astype(U)), starts) + sizes.astype(U)).astype(np.int64)
        by_key = sizes > SMALL_GROUP
        if crowded is not None:
            by_key |= key[starts] == crowded
        if by_key[-1]:
            crowded = key[-1]
        named[by_key] = key[starts][by_key]
        wanted = np.repeat((sizes > 1) | by_key, sizes)
        done = len(key) if batch is None or by_key[-1] else starts[-1]
        group = np.repeat(named, sizes)[:done][wanted[:done]]
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(node[:done][wanted[:done]])], ["key", "node"])
        key, node = key[done:], node[done:]


def hold_sets(words: int):
    """Arrow batches of text to node, n, the shingles as bytes, and sketches of them; texts without words give no row.

    Sketch bit i tells whether an odd number of shingles hashes to i.  Each
    differing shingle changes one bit, so two sketches never differ in more
    bits than their sets do in shingles.  The wide sketch has fewer shingles
    that share a bit, and so seldom takes two sets for closer than they are.
    """

    def parity(s: np.ndarray, longs: int) -> np.ndarray:
        return np.packbits(np.bincount((s & U(64 * longs - 1)).astype(np.int64), minlength=64 * longs) & 1).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0), words, whole_if_short=True) if len(s)]
            sketch = np.array([parity(s, SKETCH_LONGS) for s in sets], np.int64).reshape(-1, SKETCH_LONGS)
            wide = pa.array([parity(s, WIDE_LONGS) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([fingerprint(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()), wide, *(pa.array(np.ascontiguousarray(x)) for x in sketch.T)],
                ["node", "n", "shingles", "wide", *(f"s{i}" for i in range(SKETCH_LONGS))],
            )

    return run


def check(percent: int):
    """Arrow batches of a, b and their shingles to the a and b that link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), U), np.frombuffer(y.as_buffer(), U)
                at = np.searchsorted(x, y)
                both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], ["a", "b"])

    return run


def close(percent: int):
    """A condition on the sizes and sketches of x and y that every link meets."""
    apart = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SKETCH_LONGS)), F.lit(0))
    x, y = F.col("x.n"), F.col("y.n")
    return (100 * x >= percent * y) & (100 * y >= percent * x) & ((100 + percent) * apart <= (100 - percent) * (x + y))


def close_widely(percent: int):
    """The same condition on the wide sketches of x and y."""
    bits = F.zip_with("x.wide", "y.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return (100 + percent) * apart <= (100 - percent) * (F.col("x.n") + F.col("y.n"))


def group_similar(docs: DataFrame, work: Scratch, percent: int, words: int) -> DataFrame:
    """Every row's group of near copies: doc_id, copy, n_shingles, first.

    ``copy`` is a hash of the text, which tells apart rows of one doc_id.
    ``first`` has the doc_id and copy of the group's row with the smallest
    doc_id; it is null for a text without words.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = work.save(docs.mapInArrow(describe(words), f"doc_id {kind}, copy bigint, n_shingles bigint, node bigint"), "sets")
    first = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "copy")
    nodes = work.save(known.where("node is not null").groupBy("node").agg(F.min(first).alias("first"), F.first("n_shingles").alias("n")), "nodes")

    sizes = nodes.groupBy("n").count().collect()  # a row for each size that occurs
    counts: dict[int, int] = {}
    for r in sizes:
        counts[band_of(r["n"])] = counts.get(band_of(r["n"]), 0) + r["count"]
    keys = docs.select("text").mapInArrow(index(words, plan_bands(counts, percent), percent), "key bigint, node bigint")
    keys = keys.repartition("key").sortWithinPartitions("key", "node")
    groups = keys.mapInArrow(shared_groups, "key bigint, node bigint").groupBy("key", "node").agg(F.count("*").alias("times"))
    shared = with_leads(work.save(groups, "shared"), work)

    # One text of each set is enough.  Its row is found by doc_id and copy, as an id may be missing or occur with several texts.
    wanted = nodes.join(shared.select("node").distinct(), "node", "left_semi").select(F.col("first.doc_id").alias("id"), F.col("first.copy").alias("of"))
    wanted = broadcast_if_small(work.save(wanted, "wanted"))
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of")), "left_semi").select("text")
    sketch = ", ".join(f"s{i} bigint" for i in range(SKETCH_LONGS))
    sets = work.save(texts.mapInArrow(hold_sets(words), f"node bigint, n bigint, shingles binary, wide array<bigint>, {sketch}").dropDuplicates(["node"]), "shingles", rows=200)
    labels = merge_components(shared, sets, work, percent)
    work.drop(shared, sets)

    # The first row of each component, then of each node, then of each document.
    placed = nodes.join(labels, "node", "left").select("node", "first", F.coalesce("label", "node").alias("label"))
    placed = placed.select("node", "label").join(placed.groupBy("label").agg(F.min("first").alias("first")), "label").select("node", "first")
    return known.join(placed, "node", "left").select("doc_id", "copy", "n_shingles", "first")


def with_leads(shared: DataFrame, work: Scratch) -> DataFrame:
    """``shared``, saved rows of key, node and times, as key, node and each key's most central node as ``lead``.

    A node is the more central the more rows its keys have in all; a key
    counts as many times as it was found.
    """
    crowd = shared.groupBy("key").agg(F.count("*").alias("crowd"))
    central = shared.join(crowd, "key").groupBy("node").agg(F.sum(F.col("crowd") * F.col("times")).alias("central"))
    lead = shared.join(central, "node").groupBy("key").agg(F.max_by("node", F.struct("central", "node")).alias("lead"))
    led = work.save(shared.drop("times").join(lead, "key"), "shared")
    work.drop(shared)
    return led


def link_components(docs: DataFrame, work: Scratch, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """The component of every document under links between similar ones: doc_id, n_shingles, component_id.

    ``docs`` has doc_id (an integer) and text.  component_id is the smallest
    doc_id that links lead to, or null where no document of the component has
    one.  A text of fewer than ``words`` words has its whole sequence as its
    one shingle; null texts and texts without words have none and link with
    nothing.  Every row gives a row, repeated ones too; an empty table gives none.
    """
    return group_similar(docs, work, percent, words).select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def merge_components(shared: DataFrame, sets: DataFrame, work: Scratch, percent: int) -> DataFrame:
    """Connect the nodes that share keys and are similar: node, label."""
    sketches = sets.drop("shingles", "wide")
    labels = sets.select("node", F.col("node").alias("label"))
    links = None

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = broadcast_if_small(work.save(pairs, "pairs"))
        x, y = sets.select("node", "n", "wide").alias("x"), sets.select("node", "n", "wide").alias("y")
        pairs = x.join(pairs, F.col("x.node") == F.col("a")).join(y, F.col("b") == F.col("y.node")).where(close_widely(percent)).select("a", "b")
        pairs = broadcast_if_small(work.save(pairs, "pairs"))
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")).join(pairs, "a")
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")).join(pairs, "b", "left_semi")
        full = left.join(right, "b").select("a", "b", "x", "y")
        return work.save(full.mapInArrow(check(percent), "a bigint, b bigint"), "links", rows=100)

    for turn in range(LEADER_ROUNDS):
        # Each key is led by its most central node, and in later rounds by any other, drawn for each key by itself.
        # Each component proposes one link.
        met = shared.join(labels, "node")
        behind = F.col("node") != F.col("lead") if turn == 0 else F.lit(False)
        order = F.struct(behind.alias("behind"), F.xxhash64("key", "node", F.lit(turn)).alias("order"), "node", "label")
        leaders = met.groupBy("key").agg(F.min(order).alias("head"), F.max("label").alias("high"), F.min("label").alias("low")).where("low <> high")
        pairs = met.join(leaders, "key").where("label <> head.label")
        pairs = pairs.select("label", F.col("node").alias("a"), F.col("head.node").alias("b")).distinct()
        x, y = sketches.alias("x"), sketches.alias("y")
        pairs = pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node")).where(close(percent))
        chosen = pairs.groupBy("label").agg(F.min(F.struct(F.xxhash64("b").alias("order"), "a", "b")).alias("p")).select("p.a", "p.b")
        found = verified(chosen)
        links = found if links is None else work.save(links.unionAll(found), "links")
        labels = relabel(sets, links, work)

    # Nodes that still share a key across components also share its lead, and are compared once for each lead.
    met = shared.join(labels, "node")
    open_keys = met.groupBy("key").agg(F.max("label").alias("high"), F.min("label").alias("low")).where("low <> high").select("key")
    met = met.join(open_keys, "key", "left_semi").select("lead", "node", "label").distinct()
    unsettled = work.save(met.join(sets.drop("shingles"), "node"), "open")
    x, y = unsettled.alias("x"), unsettled.alias("y")
    pairs = x.join(y, (F.col("x.lead") == F.col("y.lead")) & (F.col("x.label") < F.col("y.label")) & close(percent) & close_widely(percent))
    pairs = work.save(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "candidates")
    work.drop(unsettled)
    for each in PROPOSALS:
        # One link joins two components, so a few pairs of each are tried before all that are left.
        one, two = (labels.select(F.col("node").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab")
        apart = pairs.join(one, "a").join(two, "b").where("label_a <> label_b")
        draw = F.pmod(F.xxhash64("a", "b"), F.lit(each))
        ends = apart.select("a", "b", draw.alias("draw"), F.explode(F.array("label_a", "label_b")).alias("label"))
        tried = work.save(ends.groupBy("label", "draw").agg(F.min(F.struct("a", "b")).alias("p")).select("p.a", "p.b").distinct(), "tried")
        links = work.save(links.unionAll(verified(tried)), "links")
        labels = relabel(sets, links, work)
        pairs = work.save(apart.select("a", "b").join(tried, ["a", "b"], "left_anti"), "candidates")
    one, two = (labels.select(F.col("node").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab")
    pairs = pairs.join(one, "a").join(two, "b").where("label_a <> label_b").select("a", "b")
    return connected_components(links.unionAll(verified(pairs)), work)


def relabel(sets: DataFrame, links: DataFrame, work: Scratch) -> DataFrame:
    """The label of every node; a node without links is its own."""
    found = connected_components(links, work)
    return work.save(sets.select("node").join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label")), "labels")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies: doc_id, n_shingles, component_id."""
    return link_components(read_table(spark, sf_dir, "documents"), Scratch(spark, "similarity"))


def drop_similar(docs: DataFrame, work: Scratch, percent: int = 80, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    Rows equal in doc_id and text are one document; rows that share only the
    doc_id are judged each by its own text.  A document without a doc_id stays
    only if no near copy has one.  Documents without words stay.
    """
    groups = group_similar(docs, work, percent, words)
    doc_id, copy = fresh(docs, "dropped_id", "dropped_copy")
    # Most rows stay as they are.  Only those that repeat are gathered, so that few texts are moved.
    first = F.col("first").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("copy") == F.col("first.copy")))
    judged = groups.groupBy(F.col("doc_id").alias(doc_id), F.col("copy").alias(copy)).agg(F.first(first).alias("stays"), F.count("*").alias("times"))
    judged = work.save(judged.where("not stays or times > 1"), "judged")
    same = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(copy))
    single = docs.join(broadcast_if_small(judged.select(doc_id, copy)), same, "left_anti")
    repeated = docs.join(broadcast_if_small(judged.where("stays").select(doc_id, copy)), same, "left_semi")
    return single.unionAll(repeated.dropDuplicates(["doc_id", "text"]))
