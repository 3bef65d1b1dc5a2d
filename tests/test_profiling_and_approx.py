"""Jobs without reference SQL, checked against brute force, laws or exact answers."""

import datetime as dt
import hashlib
import json
import os
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F
from visitlake.functions.casts import PLACEHOLDER
from visitlake.plans import extract, metrics, quality
from visitlake.sources.tables import read_table


def brute_profile(docs):
    stats = defaultdict(lambda: defaultdict(int))
    rows = defaultdict(set)

    def walk(path, v, rid):
        s = stats[path]
        s["occurrences"] += 1
        rows[path].add(rid)
        if v is None:
            s["nulls"] += 1
        elif isinstance(v, bool):
            s["booleans"] += 1
        elif isinstance(v, (int, float)):
            s["numbers"] += 1
        elif isinstance(v, str):
            s["strings"] += 1
            s["placeholders"] += v == PLACEHOLDER
        elif isinstance(v, dict):
            s["objects"] += 1
            for k, x in v.items():
                walk(f"{path}.{k}", x, rid)
        else:
            s["arrays"] += 1
            for x in v:
                walk(f"{path}[*]", x, rid)

    for rid, d in docs:
        walk("$", d, rid)
    return {p: {**{k: s[k] for k in ("occurrences", "nulls", "strings", "numbers", "booleans", "objects", "arrays", "placeholders")}, "rows": len(rows[p])} for p, s in stats.items()}


def test_freshness_age_in_whole_seconds(spark, sf001):
    as_of = "2025-02-01 00:00:00.5"
    got = {r.source_endpoint: r for r in quality.freshness_by_endpoint(spark, sf001, as_of=as_of).collect()}
    ref = dt.datetime(2025, 2, 1, 0, 0, 0, 500000)
    for r in got.values():
        latest = r.latest_load
        assert r.age_seconds == int((ref - latest).total_seconds() // 1)


def test_approx_queries_within_their_bounds(spark, odd):
    mart = read_table(spark, odd, "mart_ga_sessions")
    exact = {r.date: r.v for r in mart.groupBy("date").agg(F.count_distinct("fullVisitorId").alias("v")).collect()}
    for r in metrics.approx_distinct_visitors_daily(spark, odd).collect():
        assert abs(r.visitors - exact[r.date]) <= 0.05 * exact[r.date] and r.visitors <= r.sessions
    pdf = mart.select("channelGrouping", "pageviews").toPandas()
    for r in metrics.approx_pageview_quantiles(spark, odd).collect():
        vals = sorted(pdf[(pdf.channelGrouping == r.channelGrouping) if r.channelGrouping is not None else pdf.channelGrouping.isna()].pageviews.dropna().astype(int))
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not vals:
                assert got is None
                continue
            target = -(-q * len(vals) // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1
    hits = read_table(spark, odd, "mart_ga_hits").where((F.col("type") == "PAGE") & F.col("pagePath").isNotNull())
    n = hits.count()
    true = {r.pagePath: r["count"] for r in hits.groupBy("pagePath").count().collect()}
    got = {r.pagePath: r.pageviews for r in metrics.approx_top_pages(spark, odd).collect()}
    assert {p for p, c in true.items() if c >= 0.01 * n} <= set(got)
    assert all(true[p] >= 0.009 * n and abs(c - true[p]) <= 0.001 * n for p, c in got.items())


def test_extracted_session_batch(spark, sf001):
    raw = extract.extract_sessions_raw(spark, sf001).collect()
    recs = extract.read_feed_pages(spark, sf001).where(F.col("endpoint") == "ga-sessions-data").collect()
    assert len(raw) == len(recs) and len({r.record_id for r in raw}) == len(raw)
    seqs = [r.ingest_seq for r in raw]
    assert len(set(seqs)) == len(seqs)
    by_seq = sorted(raw, key=lambda r: r.ingest_seq)
    assert [r.load_timestamp for r in by_seq] == sorted(r.load_timestamp for r in raw)
    params = defaultdict(set)
    for r in recs:
        params[json.dumps(json.loads(r.record_json), sort_keys=True)].add(r.params)
    for r in raw:
        doc = json.loads(r.raw_json)
        day = doc.pop("_source_date")
        assert r.source_endpoint == "ga-sessions-data"
        assert f"date={day}" in params[json.dumps(doc, sort_keys=True)]
    assert extract.extract_sessions_raw(spark, sf001, "2030-01-02", "2030-01-01").count() == 0
