"""Versions of sessions, gaps in the marts, and what joins hits with sessions, on typed-in rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import marts, raw_rows, session
from visitlake.operators import ordered
from visitlake.operators.dedup import with_global_position
from visitlake.operators.flatten import flatten_sessions
from visitlake.plans import history, journeys

D = [dt.date(2024, 1, n) for n in range(1, 11)]


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK", 7)


def test_running_sums_and_neighbours_equal_plain_windows(spark, small_blocks):
    draw = random.Random(2)
    rows = [(draw.choice(["hot", "hot", "hot", None, "a", "b"]), i, draw.randint(0, 9)) for i in range(300)]
    df = with_global_position(spark.createDataFrame(rows, "k string, i int, v int").repartition(5), ["k", "i"])
    w = Window.partitionBy("k").orderBy("i")
    got = ordered.running_sum(df, ["k"], "v", "total").withColumn("want", F.sum("v").over(w))
    assert got.where("total <> want OR total IS NULL").count() == 0 and got.count() == 300
    everywhere = Window.orderBy("_pos")
    for offset in (-1, 1):
        seen = ordered.with_neighbour(df, offset, ["k", "i"], "near").withColumn("want", F.lag("i", -offset).over(everywhere))
        assert seen.where("NOT (near.i <=> want)").count() == 0 and seen.count() == 300


def test_versions_open_and_close_as_a_session_changes(spark, small_blocks):
    loads = [  # one session's page views by load; the state of the first load comes back
        ("a1", 0, 1), ("a2", 60, 1), ("a3", 120, 5), ("a4", 120, 5), ("a5", 180, 1), ("a6", 180, None),
    ]
    rows = [(i, t, session(totals={"pageviews": v}), n) for n, (i, t, v) in enumerate(loads)]
    rows += [("b1", 30, session(visit=9), 50), ("c", 0, session(visit="abc"), 51)]
    rows += [(f"h{i:03}", i, session(visit=7, totals={"hits": i // 10}), 100 + i) for i in range(100)]
    found = history.session_versions(flatten_sessions(raw_rows(spark, rows))).orderBy("visitId", "version").collect()
    assert len(found) == 1 + 10 + 4 and sum(r["loads"] for r in found) == 107
    at = lambda seconds: None if seconds is None else dt.datetime(2024, 5, 1, 6) + dt.timedelta(seconds=seconds)
    states = [(r["version"], r["pageviews"], r["valid_from"], r["valid_to"], r["loads"]) for r in found[-4:]]
    assert states == [
        (n, v, at(a), at(b), k) for n, v, a, b, k in [(1, 1, 0, 120, 2), (2, 5, 120, 180, 2), (3, 1, 180, 180, 1), (4, None, 180, None, 1)]
    ]
    assert [(r["version"], r["loads"]) for r in found[:10]] == [(n + 1, 10) for n in range(10)]


def test_gaps_are_whole_ranges_of_missing_days(spark, scratch):
    sessions = [("v", D[1], 1, "A"), ("v", D[2], 1, "A"), ("w", D[5], 2, "A")]
    base = marts(spark, scratch, sessions, [("v", 1, "PAGE", 0), ("x", 1, "PAGE", 0)], [(D[0], 5), (D[1], None), (D[6], 1)])
    found = sorted(tuple(r) for r in history.backfill_gaps(spark, base).collect())
    assert found == [
        ("mart_daily_visits", D[1], D[5], 5),
        ("mart_ga_hits", D[0], D[0], 1),
        ("mart_ga_hits", D[2], D[6], 5),
        ("mart_ga_sessions", D[0], D[0], 1),
        ("mart_ga_sessions", D[3], D[4], 2),
        ("mart_ga_sessions", D[6], D[6], 1),
    ]


def test_credits_of_every_kind_add_up_to_the_conversions(spark, scratch, small_blocks):
    sessions = [("v", D[0], 1, "Ads"), ("v", D[1], 2, "Mail"), ("v", D[1], 3, None), ("v", D[2], 3, "Ads"), ("v", D[3], 4, "Late")]
    sessions += [("crawler", D[i % 10], 1000 + i, "Direct") for i in range(50)]
    hits = [("v", 2, "TRANSACTION", 1), ("v", 2, "TRANSACTION", 2), ("v", 3, "TRANSACTION", 1), ("v", 4, "PAGE", 1), ("crawler", 1049, "TRANSACTION", 0)]
    found = {r["channelGrouping"]: tuple(r)[1:] for r in journeys.conversion_attribution(spark, marts(spark, scratch, sessions, hits)).collect()}
    want = {"Ads": (2, 0, 1 / 2 + 1 / 3), "Mail": (0, 1, 1 / 2 + 1 / 3), None: (0, 1, 1 / 3), "Direct": (1, 1, 1.0)}
    assert found.keys() == want.keys()
    for channel, credits in want.items():
        assert found[channel][:2] == credits[:2] and math.isclose(found[channel][2], credits[2])


def test_durations_equal_a_plain_sort(spark, scratch, small_blocks):
    draw = random.Random(4)
    lengths = {i: draw.choice([None, -5, 0, *range(10, 400, 7)]) for i in range(200)}
    sessions = [("v", D[0], i, "A" if i % 4 else None) for i in lengths] + [("v", D[1], 1, "A"), ("u", D[2], 1, "B")]
    hits = [("v", i, "PAGE", t) for i, t in lengths.items()] + [("v", i, "EVENT", 0) for i in lengths if i % 9 == 0]
    found = {(r["date"], r["channelGrouping"]): r for r in journeys.session_duration(spark, marts(spark, scratch, sessions, hits)).collect()}
    for channel in ("A", None):
        mine = [i for i in lengths if (i % 4 == 0) == (channel is None)]
        timed = sorted(max(lengths[i] or 0, 0) for i in mine if i % 9 == 0 or (lengths[i] is not None and lengths[i] >= 0))
        r, n = found[D[0], channel], len(timed)
        assert (r["sessions"], r["timed"], r["max_ms"]) == (len(mine), n, timed[-1])
        assert (r["median_ms"], r["p90_ms"]) == (timed[math.ceil(n / 2) - 1], timed[math.ceil(0.9 * n) - 1])
        assert math.isclose(r["mean_ms"], sum(timed) / n)
    assert tuple(found[D[1], "A"])[2:] == tuple(found[D[2], "B"])[2:] == (1, 0, None, None, None, None)


def test_bucketed_marts_meet_without_a_shuffle(spark, scratch):
    sessions = [("v", D[1], 1, "Late"), ("v", D[0], 1, "Early"), ("w", D[2], 2, "Other")]
    hits = [("v", 1, "PAGE", 1), ("v", 1, "PAGE", 1), ("x", 5, "PAGE", 1)]
    base = marts(spark, f"{scratch}/marts", sessions, hits)
    tables = journeys.Buckets(spark, f"{scratch}/buckets", 4)
    stored = tables.store(spark.read.parquet(f"{base}/mart_ga_hits.parquet"), "hits")
    firsts = tables.store(journeys.first_sessions(spark.read.parquet(f"{base}/mart_ga_sessions.parquet"), *journeys.SESSION_DETAILS), "sessions")
    wide = journeys.widen_hits(stored, firsts)
    assert "Exchange" not in wide._jdf.queryExecution().executedPlan().toString()
    tables.drop()
    found = journeys.hits_with_sessions(spark, base, scratch)
    assert sorted(str((r["fullVisitorId"], r["date"], r["channelGrouping"])) for r in found.collect()) == sorted(map(str, [("v", D[0], "Early")] * 2 + [("x", None, None)]))
    assert len(found.where(F.col("date") == D[0]).inputFiles()) >= 1
