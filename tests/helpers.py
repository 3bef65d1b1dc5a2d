"""Builders of small made-up raw tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from visitlake.entities import HIT_SCHEMA, RAW_SCHEMA, SESSION_SCHEMA
from visitlake.plans.batch import HIT_MART_COLUMNS, SESSION_MART_COLUMNS

T0 = dt.datetime(2024, 5, 1, 6, 0, 0)


def raw_rows(spark, records, endpoint="ga-sessions-data"):
    """records: (record_id, seconds after T0, payload dict or raw text, ingest_seq)."""
    rows = []
    for rid, secs, payload, seq in records:
        text = payload if isinstance(payload, str) else json.dumps(payload)
        rows.append((rid, T0 + dt.timedelta(seconds=secs), endpoint, text, seq))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def session(visitor="0000000000000000042", date="20240101", visit=1704103200, **extra):
    """A made-up session record; keys set to None are left out."""
    rec = {
        "fullVisitorId": visitor,
        "date": date,
        "channelGrouping": "Referral",
        "visitId": visit,
        "visitNumber": 1,
        "visitStartTime": 1704103200,
        "geoNetwork": {"continent": "Europe", "country": "France", "region": "not available in demo dataset", "city": None},
        "device": {"browser": "Firefox", "operatingSystem": "Linux", "isMobile": False},
        "trafficSource": {"medium": "referral", "source": "example.org", "referralPath": "/links"},
        "totals": {"pageviews": 1, "hits": 1, "bounces": 1, "newVisits": 1},
        "hits_sample": [{"hitNumber": 1, "time": 0, "type": "PAGE", "isInteraction": True, "pagePath": "/home", "pageTitle": "Home", "hostname": "shop.example.com"}],
    }
    rec.update(extra)
    return {k: v for k, v in rec.items() if v is not None}


def marts(spark, folder, sessions, hits, daily=()):
    """Marts of made-up rows: (visitor, date, visit, channel) and (visitor, visit, type, time, path), the path optional."""
    full = [{"fullVisitorId": v, "date": d, "visitId": n, "channelGrouping": c, "record_id": "r", "load_timestamp": T0} for v, d, n, c in sessions]
    spark.createDataFrame([tuple(r.get(c) for c in SESSION_MART_COLUMNS) for r in full], SESSION_SCHEMA).write.parquet(f"{folder}/mart_ga_sessions.parquet")
    full = [{"fullVisitorId": v, "visitId": n, "type": k, "time": t, "pagePath": path[0] if path else None} for v, n, k, t, *path in hits]
    spark.createDataFrame([tuple(r.get(c) for c in HIT_MART_COLUMNS) for r in full], HIT_SCHEMA).write.parquet(f"{folder}/mart_ga_hits.parquet")
    spark.createDataFrame(list(daily), "visit_date date, total_visits bigint").write.parquet(f"{folder}/mart_daily_visits.parquet")
    return folder
