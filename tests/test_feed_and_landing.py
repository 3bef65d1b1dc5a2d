"""Walking captured feed pages, landing envelopes and raw extraction."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from visitlake.operators.lineage import stamp_source_date
from visitlake.plans.extract import extract_to_raw
from visitlake.sources.feed_pages import read_feed_records
from visitlake.sources.landing import read_envelopes, read_landing_folder, write_landing

PAGE_SCHEMA = "request_id string, run_id string, endpoint string, params string, page bigint, status bigint, body string, fetched_at timestamp"
T = dt.datetime(2024, 12, 1, 6, 0, 0)


def body(records, has_next=None, pagination=True):
    doc = {"records": records}
    if pagination:
        doc["pagination"] = {"page": 1, "limit": 2} if has_next is None else {"page": 1, "limit": 2, "has_next": has_next}
    return json.dumps(doc)


def pages(spark, rows):
    return spark.createDataFrame(
        [(r, "run", "ga-sessions-data", "date=20241201", p, s, b, T + dt.timedelta(seconds=p)) for r, p, s, b in rows], PAGE_SCHEMA
    )


def walk(spark, rows, max_pages=None):
    records, stops = read_feed_records(pages(spark, rows), max_pages)
    return records.collect(), {r.request_id: r for r in stops.collect()}


def test_walk_stops_after_last_page_and_ignores_stale_pages(spark):
    recs, stops = walk(spark, [
        ("r", 1, 200, body([{"a": 1}, {"a": 2}], True)),
        ("r", 2, 200, body([], True)),
        ("r", 3, 200, body([{"a": 3}], False)),
        ("r", 4, 200, body([{"a": 9}], True)),
    ])
    assert sorted(json.loads(r.record_json)["a"] for r in recs) == [1, 2, 3]
    s = stops["r"]
    assert (s.stop_page, s.outcome, s.ignored_pages) == (3, "ok", 1)


def test_failures_missing_page_bad_status_unparsable(spark):
    recs, stops = walk(spark, [
        ("gap", 1, 200, body([{"a": 1}], True)),
        ("gap", 3, 200, body([{"a": 3}], False)),
        ("err", 1, 200, body([{"a": 1}], True)),
        ("err", 2, 500, '{"error": "boom"}'),
        ("trunc", 1, 200, '{"records": [{"a": 1}'),
        ("tail", 1, 200, body([{"a": 1}], True)),
        ("nopag", 1, 200, body([{"a": 5}], pagination=False)),
        ("notarray", 1, 200, json.dumps({"records": {"a": 1}, "pagination": {"has_next": False}})),
    ])
    assert [json.loads(r.record_json)["a"] for r in recs] == [5]
    assert (stops["gap"].outcome, stops["gap"].bad_status, stops["gap"].stop_page) == ("failed", None, 2)
    assert (stops["err"].outcome, stops["err"].bad_status) == ("failed", 500)
    assert (stops["trunc"].outcome, stops["trunc"].bad_status) == ("failed", None)
    assert (stops["tail"].outcome, stops["tail"].stop_page) == ("failed", 2)
    assert stops["nopag"].outcome == "ok" and stops["notarray"].outcome == "ok"


def test_max_pages(spark):
    recs, stops = walk(spark, [("r", 1, 200, body([{"a": 1}], True)), ("r", 2, 200, body([{"a": 2}], False))], max_pages=1)
    assert [json.loads(r.record_json)["a"] for r in recs] == [1]
    assert stops["r"].outcome == "ok"


def test_landing_round_trip_is_exact(spark, scratch):
    # Made-up records, including nulls, nesting, unicode and repeats.
    items = [{"i": i, "s": "é" * (i % 3), "n": None, "o": {"x": [i, None]}} for i in range(11)] + [{"i": 0}] * 2
    recs = spark.createDataFrame([(json.dumps(x),) for x in items], "record_json string").repartition(3)
    folder, files, n = write_landing(spark, recs, "ga-sessions-data", scratch, T, records_per_file=4)
    assert n == len(items) and files >= 4
    assert "/landing/ga-sessions-data/2024/12/01/ga_sessions_raw_20241201T060000Z.json" in folder
    back, quarantine = read_envelopes(read_landing_folder(spark, folder, "ga-sessions-data"))
    got = sorted(json.dumps(json.loads(r.record_json), sort_keys=True) for r in back.collect())
    assert got == sorted(json.dumps(x, sort_keys=True) for x in items)
    assert quarantine.count() == 0
    assert write_landing(spark, recs.limit(0), "ga-sessions-data", scratch, T) == (None, 0, 0)


def test_read_envelopes_quarantines_and_keeps_copies(spark):
    files = spark.createDataFrame(
        [
            ("p1", "ga-sessions-data", '{"records": [{"a": 1}]}'),
            ("p2", "ga-sessions-data", '{"records": [{"a": 1}]}'),
            ("p3", "ga-sessions-data", '{"items": [{"a": 1}]}'),
            ("p4", "ga-sessions-data", '{"records": [{"a": 1}'),
        ],
        "path string, endpoint string, body string",
    )
    recs, quarantine = read_envelopes(files)
    assert sorted(r.path for r in recs.collect()) == ["p1", "p2"]
    assert [r.path for r in quarantine.collect()] == ["p4"]


def test_stamp_source_date_replaces_and_keeps_nulls(spark):
    df = spark.createDataFrame([('{"a": null, "_source_date": "x", "b": [1]}',), ('"bare"',)], "r string")
    out = [r.s for r in df.select(stamp_source_date(F.col("r"), F.lit("20240101")).alias("s")).collect()]
    assert json.loads(out[0]) == {"a": None, "b": [1], "_source_date": "20240101"}
    assert out[1] == '"bare"'


def test_empty_extract_leaves_raw_and_landing_untouched(spark, scratch):
    raw_path = os.path.join(scratch, "raw")
    spark.createDataFrame([("old",)], "record_json string").write.parquet(raw_path)
    empty = spark.createDataFrame([], "record_id string, raw_json string")
    assert extract_to_raw(spark, empty, "ga-sessions-data", raw_path, scratch) == 0
    assert spark.read.parquet(raw_path).first().record_json == "old"
    assert not os.path.exists(os.path.join(scratch, "landing"))
