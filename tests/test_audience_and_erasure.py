"""Paths, audience, feed structure and erasure on typed-in rows."""

import contextlib
import datetime as dt
import io
import json
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import marts, raw_rows, session
from visitlake.entities import SESSION_REJECT_SCHEMA
from visitlake.plans import audience, batch, documents, drift, erasure, forecast, quality

D = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(60)]


def test_active_visitors_count_once_in_each_window(spark, scratch):
    sessions = [("a", D[0], 1, "A"), ("a", D[0], 2, "A"), ("a", D[3], 3, "A"), ("", D[1], 4, "A"), ("b", D[40], 5, "A")]
    found = {r["date"]: tuple(r)[1:] for r in audience.active_visitors(spark, marts(spark, scratch, sessions, [])).collect()}
    assert sorted(found) == D[:41]
    assert found[D[0]] == (1, 1, 1, 1.0) and found[D[3]] == (1, 2, 2, 0.5)
    assert found[D[8]] == (0, 1, 2, 0.0) and found[D[30]] == (0, 0, 1, 0.0) and found[D[31]] == (0, 0, 0, None)


def test_drift_shows_new_vanished_and_retyped_keys(spark):
    day = 86400
    rows = [(f"a{n}", n, {"id": 1, "old": "x"}, n) for n in range(20)]
    rows += [(f"b{n}", 2 * day, {"id": "1" if n < 1 else 1, "new": [None, True]}, n) for n in range(20)] + [("bad", 3 * day, "{", 0)]
    found = {(r["path"], r["value_type"]): (r["load_date"], r["share_before"], r["share"]) for r in drift.structure_changes(raw_rows(spark, rows)).collect()}
    on = dt.date(2024, 5, 3)
    assert found == {
        ("$.id", "number"): (on, 1.0, 0.95),
        ("$.id", "string"): (on, 0.0, 0.05),
        ("$.old", "string"): (on, 1.0, 0.0),
        ("$.new", "array"): (on, 0.0, 1.0),
        ("$.new[*]", "null"): (on, 0.0, 1.0),
        ("$.new[*]", "boolean"): (on, 0.0, 1.0),
    }


def test_a_strict_stage_stops_exactly_at_the_listed_records(spark, scratch):
    rows = [("date", 0, session(date="2024-01-01"), 1), ("visit", 0, session(visit="9.0"), 2), ("both", 0, session(date="x", visit="y"), 3)]
    rows += [("no hits", 0, session(visit="z", hits_sample=[]), 4), ("nobody", 0, session(visitor=None, visit="z"), 5), ("missing", 0, session(date=None), 6), ("broken", 0, "{", 7)]
    raw_rows(spark, rows).write.parquet(f"{scratch}/raw_ga_sessions.parquet")
    raw_rows(spark, [("day", 0, {"visit_date": 20240101}, 1), ("fine", 0, {"visit_date": "2024-1-1"}, 2)]).write.parquet(f"{scratch}/raw_daily_visits.parquet")
    assert sorted(map(tuple, quality.strict_stage_failures(spark, scratch).collect())) == [
        ("stg_daily_visits", "day", "visit_date", "20240101"),
        ("stg_ga_hits", "both", "visitId", "y"),
        ("stg_ga_hits", "visit", "visitId", "9.0"),
        ("stg_ga_sessions", "both", "date", "x"),
        ("stg_ga_sessions", "date", "date", "2024-01-01"),
    ]
    for stage in (batch.stage_sessions, batch.stage_hits, batch.stage_daily_visits):
        with pytest.raises(batch.StrictModeError):
            stage(spark, scratch, strict=True)


@pytest.fixture()
def layers(spark, scratch):
    """Made-up layers that hold the visitors 7 and 8."""
    base = marts(spark, f"{scratch}/in", [("7", D[0], 1, "A"), ("8", D[50], 1, "A")], [("7", 1, "PAGE", 0), ("8", 1, "PAGE", 0), ("8", 1, "PAGE", 1)])
    raw = raw_rows(spark, [("a", 0, session("7"), 1), ("b", 0, session("8"), 2), ("c", 0, session(None), 3), ("d", 0, '{"fullVisitorId": 7, "date": 5}', 4), ("e", 0, '{"fullVisitorId": "7"', 5)])
    raw.write.parquet(f"{base}/raw_ga_sessions.parquet")
    raw.selectExpr("record_id", "raw_json", "load_timestamp AS corrected_at").write.parquet(f"{base}/replay_payloads.parquet")
    spark.createDataFrame([("7",), (None,)], "fullVisitorId string").selectExpr(*(c if c == "fullVisitorId" else f"CAST(NULL AS {t}) AS {c}" for c, t in spark.createDataFrame([], SESSION_REJECT_SCHEMA).dtypes)).write.parquet(f"{base}/reject_ga_sessions.parquet")
    mixed = '{"note": {"v": 1.50}, "records": [{"fullVisitorId": "7"}, {"fullVisitorId": "8", "n": 12.50, "big": 123456789012345678901234567890}, {"fullVisitorId": 7}, 7]}'
    files = [("s/1", "ga-sessions-data", mixed), ("s/2", "ga-sessions-data", '{"records":[ {"fullVisitorId": "8"} ]}'), ("s/3", "ga-sessions-data", '{"records": [{"fullVisitorId": "7"'), ("s/4", "ga-sessions-data", "{}"), ("d/1", "daily-visits", '{"records": [{"fullVisitorId": "7"}]}')]
    spark.createDataFrame(files, "path string, endpoint string, body string").selectExpr("*", "TIMESTAMP '2024-01-01' AS written_at").write.parquet(f"{base}/landing_files.parquet")
    return base


COUNTS = {"raw_ga_sessions": (2, 2, 1), "replay_payloads": (2, 2, 1), "mart_ga_sessions": (1, 1, 0), "mart_ga_hits": (1, 2, 0), "reject_ga_sessions": (1, 1, 0), "landing_files": (2, 3, 2)}


def test_erased_visitors_leave_every_table(spark, layers, scratch):
    out = f"{scratch}/out"
    report = lambda df: {r[0]: tuple(r)[1:] for r in df.collect()}
    assert report(erasure.erase_visitors(spark, layers, ["7"], out)) == COUNTS
    body = {r["path"]: r["body"] for r in spark.read.parquet(f"{out}/landing_files.parquet").collect()}
    before = {r["path"]: r["body"] for r in spark.read.parquet(f"{layers}/landing_files.parquet").collect()}
    assert {p for p in body if body[p] != before[p]} == {"s/1"} and body.keys() == before.keys()
    assert json.loads(body["s/1"], parse_float=str) == {"note": {"v": "1.50"}, "records": [{"fullVisitorId": "8", "n": "12.50", "big": 123456789012345678901234567890}, 7]}
    listed = {tuple(r) for r in spark.read.parquet(f"{out}/erasure_unreadable.parquet").collect()}
    assert listed == {("raw_ga_sessions", "e"), ("replay_payloads", "e"), ("landing_files", "s/3"), ("landing_files", "s/4")}
    again = report(erasure.erase_visitors(spark, out, ["7"], out))  # in place
    assert again == {name: (0, kept, unreadable) for name, (_, kept, unreadable) in COUNTS.items()}


def test_a_failed_erasure_changes_no_table(spark, layers, monkeypatch):
    monkeypatch.setattr(erasure, "erase_from_landing", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        erasure.erase_visitors(spark, layers, ["7"], layers)
    assert spark.read.parquet(f"{layers}/raw_ga_sessions.parquet").count() == 5 and spark.read.parquet(f"{layers}/mart_ga_hits.parquet").count() == 3


def test_forecasts_tell_regular_visitors_from_others(spark):
    """Made-up visitors: some come every week, the others came once."""
    rows = [(f"often{v}", D[0] + dt.timedelta(7 * w + v % 7)) for v in range(40) for w in range(20)]
    rows += [(f"once{v}", D[0] + dt.timedelta(v % 130)) for v in range(400)]
    sessions = spark.createDataFrame(rows, "fullVisitorId string, date date")
    day = D[0] + dt.timedelta(100)
    found = {r["fullVisitorId"]: r for r in forecast.forecast_returns(sessions, day).collect()}
    assert found.keys() == {v for v, d in rows if d <= day} and all(0 < r["return_probability"] < 1 for r in found.values())
    assert min(r["return_probability"] for v, r in found.items() if v < "on") > 0.8 > 0.2 > max(r["return_probability"] for v, r in found.items() if v > "on")
    past = forecast.forecast_returns(sessions.where(F.col("date") <= day), day)
    assert {r["fullVisitorId"]: r["return_probability"] for r in past.collect()} == pytest.approx({v: r["return_probability"] for v, r in found.items()})
    assert forecast.forecast_returns(sessions, D[3]).agg(F.min("return_probability"), F.max("return_probability")).first() == (0.5, 0.5)
    assert forecast.forecast_returns(sessions.limit(0), day).count() == 0


def test_the_dictionary_document_describes_every_column(spark, scratch):
    marts(spark, scratch, [("a|b", D[0], 1, None), ("c", D[1], 2, "A\nB")], [])
    lines = documents.data_dictionary_document(spark, scratch, out=f"{scratch}/docs", descriptions={"visitId": "Own words"}).collect()
    assert [r["line"] for r in lines] == list(range(1, len(lines) + 1)) and len(lines) == 4 + len(batch.SESSION_MART_COLUMNS)
    assert lines[0]["text"] == "# mart_ga_sessions"
    assert lines[4]["text"].endswith("| string | yes | a\\|b, c |") and lines[6]["text"].endswith("| string | no, 1 missing | A B |")
    assert lines[7]["text"] == "| visitId | Own words | bigint | yes | 1, 2 |"


def test_a_record_is_parsed_once_to_find_its_visitor(spark):
    found = spark.createDataFrame([('{"fullVisitorId": 7.0}',)], "record string").select(erasure.visitor_of(F.col("record")).alias("visitor"))
    assert found.first().visitor == "7.0"
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain(True)
    physical = plan.getvalue().split("== Physical Plan ==")[1]
    assert len(re.findall(r"parse_?json\(", physical, re.IGNORECASE)) == 1
