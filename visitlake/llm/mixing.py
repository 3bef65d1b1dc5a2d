"""Mixing sources to target weights, where a document may belong to several sources.

Documents are first added up by membership pattern, the set of sources they
belong to.  A small min-cost flow then routes each pattern's words to the
sources' quotas: a pattern offers its words once for free, a second time at a
cost of 1, a third time at a cost of 2, so nothing is repeated while fresh text
is left.  Last, documents are drawn by a seeded hash so that each pattern
delivers what the flow asks of it.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlake.llm.scratch import Scratch, fresh
from visitlake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLOTS = 4096
SEED = 17

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Each source's target: its weight's share of all words, at most ``repeats`` times its own size.

    Sources take the weights in turn by code point, null last.  What the
    limit cuts off is shared out again by weight until no target exceeds it.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, open_ = float(sum(sizes.values())), {}, list(order)
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > repeats * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in full:
            targets[s] = float(repeats * sizes[s])
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(capacity: dict[str, int], members: dict[str, list[str | None]], quota: dict[str | None, float], repeats: int = MAX_REPEATS) -> dict[tuple[str, str | None], float]:
    """Words that each pattern gives to each source: a maximal flow with the least repetition.

    Each search finds the cheapest way with room left from the patterns to an
    unfilled source, which may take words back from an earlier choice.
    """
    start, end = ("start", None), ("end", None)
    arcs: list[list] = []  # to, room, cost; an arc's reverse is its neighbour in the list
    leaving: dict[tuple, list[int]] = {start: [], end: []}

    def connect(a: tuple, b: tuple, room: float, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0.0, -cost)):
            leaving.setdefault(x, []).append(len(arcs))
            arcs.append([y, r, c])

    for p, words in capacity.items():
        for k in range(repeats):
            connect(start, ("pattern", p), float(words), k)
    given = {}
    for p, sources in members.items():
        for s in sources:
            given[p, s] = len(arcs)
            connect(("pattern", p), ("source", s), float("inf"), 0)
    for s, words in quota.items():
        connect(("source", s), end, words, 0)
    least = 1e-9 * max(1.0, sum(quota.values()))
    while True:
        cost, via, queue = {start: 0}, {}, deque([start])
        while queue:
            x = queue.popleft()
            for a in leaving[x]:
                y, room, c = arcs[a]
                if room > least and cost[x] + c < cost.get(y, float("inf")):
                    cost[y], via[y] = cost[x] + c, a
                    queue.append(y)
        if end not in via:
            return {k: arcs[a ^ 1][1] for k, a in given.items()}
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = arcs[via[x] ^ 1][0]
        amount = min(arcs[a][1] for a in path)
        for a in path:
            arcs[a][1] -= amount
            arcs[a ^ 1][1] += amount


def spans(given: list[tuple[str | None, float]], words: int) -> list[tuple[str | None, float, float]]:
    """Lay a pattern's gifts end to end over repeated passes of its documents: (source, from, to) within a pass."""
    out, at = [], 0.0
    for source, amount in given:
        left = amount / words if words else 0.0
        while left > 1e-12:
            begin = at % 1.0
            part = min(left, 1.0 - begin)
            out.append((source, begin, begin + part))
            at, left = at + part, left - part
            if 1.0 - at % 1.0 < 1e-9:
                at = float(round(at))
    return out


def mix(docs: DataFrame, sources: Column, size: Column, work: Scratch, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Draw documents so that each source comes near its target.

    ``sources`` is an array column of the sources a document belongs to (an
    element may be null), ``size`` its number of words.  Returns ``docs`` with
    the column ``taken_for``, an array holding one source for each time the
    document is taken, and a table of source, source_size and target.

    A document is taken ``repeats`` times at most.  The draw depends on doc_id
    and ``seed`` alone, so reruns agree and equal rows are taken alike.  The
    driver sees one row for each membership pattern, never documents.
    """
    pattern, slot, words = fresh(docs, "pattern", "slot", "words")
    docs = docs.drop("taken_for")
    columns = docs.columns
    key = F.to_json(F.array_sort(F.array_distinct(sources)))
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(SLOTS)).cast("int")
    docs = docs.withColumns({pattern: key, slot: draw, words: size})

    # A pattern's documents stand in the order of their slots; a slot lies where its middle word lies.
    totals = docs.groupBy(F.col(pattern).alias("pattern"), F.col(slot).alias("slot")).agg(F.sum(words).alias("words"))
    totals = work.save(totals, "slot-words")
    capacity = {r["pattern"]: r["words"] for r in totals.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}
    members = {p: json.loads(p) for p in capacity}
    held: dict[str | None, int] = {}
    for p, inside in members.items():
        for s in inside:
            held[s] = held.get(s, 0) + capacity[p]
    targets = share_out(held, weights, repeats)
    flow = route(capacity, members, targets, repeats)
    wanted = [(p, i, *x) for p in capacity for i, x in enumerate(spans([(s, flow[p, s]) for s in members[p]], capacity[p]))]
    spark = docs.sparkSession
    wanted = spark.createDataFrame(wanted, "pattern string, turn int, source string, lo double, hi double")

    line = Window.partitionBy("pattern").orderBy("slot")
    middle = (F.sum("words").over(line) - F.col("words") / 2) / F.sum("words").over(Window.partitionBy("pattern"))
    placed = totals.select("pattern", "slot", "words", middle.alias("middle"))
    inside = (F.col("middle") >= F.col("lo")) & (F.col("middle") < F.col("hi"))
    cuts = placed.join(F.broadcast(wanted), "pattern").groupBy("pattern", "turn", "source").agg(
        F.min(F.when(inside, F.col("slot"))).alias("first"),
        F.max(F.when(inside, F.col("slot"))).alias("last"),
        (F.first("hi") - F.first("lo")).alias("share"),
        F.sum(F.when(inside, F.col("words")).otherwise(0)).alias("got"),
        F.sum("words").alias("all"),
    )
    cuts = cuts.groupBy("pattern").agg(
        F.collect_list(F.struct("turn", "source", "first", "last")).alias("cuts"),
        F.max_by(F.struct("turn", "first", "last", "source"), "turn").alias("end"),
        (F.sum(F.col("share") * F.col("all")) - F.sum("got")).alias("gap"),
    )
    cuts = work.save(cuts, "cuts")
    fix = closing_documents(docs.select(F.col(pattern).alias("pattern"), F.col(slot).alias("slot"), F.col(words).alias("words"), "doc_id"), cuts)
    cuts = cuts.join(F.broadcast(work.save(fix, "closing")), "pattern", "left")

    names = fresh(docs, "cut_pattern", "cuts", "end", "gap", "closing")
    cuts = cuts.select("pattern", "cuts", "end", "gap", "closing").toDF(*names)
    cut_pattern, all_cuts, end, gap, closing = (F.col(x) for x in names)
    drawn = F.transform(F.filter(all_cuts, lambda c: F.col(slot).between(c["first"], c["last"])), lambda c: c["source"])
    toggled = F.when(gap > 0, F.concat(drawn, F.array(end["source"]))).otherwise(F.slice(drawn, 1, F.size(drawn) - 1))
    taken = F.when(F.col("doc_id") == closing, toggled).otherwise(F.coalesce(drawn, F.array().cast("array<string>")))
    docs = docs.join(F.broadcast(cuts), F.col(pattern) == cut_pattern, "left").select(*(F.col(f"`{c}`") for c in columns), taken.alias("taken_for"))
    report = [(s, held[s], targets[s]) for s in held]
    return docs, spark.createDataFrame(report, "source string, source_size long, target double")


def closing_documents(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """One document of each pattern that, put in or left out, brings its words nearest to what was asked.

    Whole slots are drawn, so a pattern misses its amount by up to half a
    slot.  Where too little was drawn the document is one that the last pass
    left out, else one that it took.
    """
    end = F.col("end")
    in_end = F.coalesce(F.col("slot").between(end["first"], end["last"]), F.lit(False))
    passed = F.exists("cuts", lambda c: (c["turn"] == end["turn"] - 1) & F.col("slot").between(c["first"], c["last"]) & (c["last"] < end["first"]))
    free = ~in_end & ~F.coalesce(passed, F.lit(False))
    miss = F.abs(F.col("words") - F.abs("gap"))
    fits = F.when(F.col("gap") > 0, free).otherwise(in_end) & (miss < F.abs("gap"))
    best = F.min(F.struct(miss.alias("miss"), F.col("doc_id").alias("doc_id")))
    return docs.join(F.broadcast(cuts), "pattern").where(fits).groupBy("pattern").agg(best["doc_id"].alias("closing"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken."""
    work = Scratch(spark, "mixing")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size"))
    docs = work.save(docs, "sizes")
    mixed, report = mix(docs, F.array("source"), F.col("size"), work)
    taken = (F.col("size") * F.size("taken_for")).alias("taken")
    return mixed.join(F.broadcast(report), mixed["source"].eqNullSafe(report["source"])).select("doc_id", "size", "source_size", "target", taken)
