"""Inputs that are valid but unusual keep all their data."""

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, raw_rows
from visitlake.functions.json import numbers_as_written, parse_json
from visitlake.operators.flatten import flatten_daily_visits, flatten_hits, flatten_sessions
from visitlake.operators.stage import stage_sessions_from_flat
from visitlake.plans.extract import landing_raw_rows, sessions_raw_batch
from visitlake.sources.feed_pages import read_feed_records
from visitlake.sources.landing import read_envelopes
from visitlake.streaming.landing import _batch_seq

# A made-up session record in which one key occurs twice.
REPEATED_KEY = '{"fullVisitorId": "1", "visitId": 5, "date": "20240101", "channelGrouping": "A", "channelGrouping": "B"}'


def test_repeated_keys_are_valid(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    staged = stage_sessions_from_flat(flatten_sessions(raw_rows(spark, [("r", 0, REPEATED_KEY, 1)]))).collect()
    assert [(r["visitId"], r["channelGrouping"]) for r in staged] == [(5, "B")]
    body = f'{{"records": [{REPEATED_KEY}, {{"visitId": 6}}]}}'
    files = spark.createDataFrame([("p", "ga-sessions-data", body)], "path string, endpoint string, body string")
    records, quarantine = read_envelopes(files)
    assert records.count() == 2 and quarantine.count() == 0


def test_landing_numbers_grow_past_many_batches(spark):
    rows = spark.createDataFrame([(0, 0), (0, 5), (65_535, 0)], "unit bigint, position bigint")
    numbers = [r[0] for b in (32_767, 32_768, 5_000_000) for r in rows.select(_batch_seq(b)).orderBy("unit", "position").collect()]
    assert numbers == sorted(set(numbers)) and numbers[0] > 0
    with pytest.raises(Exception, match="files per batch"):
        rows.select(_batch_seq(1).alias("n"), (F.col("unit") + 1).alias("unit"), "position").select(_batch_seq(1)).collect()


# A made-up session record with numbers that parsers like to respell.
SPELLED = (
    r'{"fullVisitorId": 12.50, "visitId": 9.0, "visitNumber": 7, "channelGrouping": "1.0, \"2.0\": 3.0",'
    r' "geoNetwork": {"city": 1e3, "region": 123456789012345678901234567890123456789012}, "totals": {"pageviews": 3.0, "hits": -3},'
    r' "hits_sample": [{"hitNumber": 2.0}, {"hitNumber": 2}]}'
)


def test_numbers_are_read_as_written(spark):
    raw = raw_rows(spark, [("r", 0, SPELLED, 1)])
    (r,) = flatten_sessions(raw).collect()
    assert (r["fullVisitorId"], r["city"], r["region"]) == ("12.50", "1e3", "123456789012345678901234567890123456789012")
    assert (r["visitId"], r["pageviews"], r["visitNumber"], r["hits"]) == (None, None, 7, -3)
    assert r["channelGrouping"] == '1.0, "2.0": 3.0'
    hits = flatten_hits(raw).orderBy("position").collect()
    assert [(h["fullVisitorId"], h["visitId"], h["hitNumber"]) for h in hits] == [("12.50", None, None), ("12.50", None, 2)]
    days = [("d", 0, '{"visit_date": "2024-01-01", "total_visits": 5.0}', 1), ("e", 0, '{"visit_date": "2024-01-02", "total_visits": 5}', 2)]
    assert [d["total_visits"] for d in flatten_daily_visits(raw_rows(spark, days)).orderBy("record_id").collect()] == [None, 5]


def test_numbers_reach_the_raw_tables_as_served(spark):
    """From feed pages and from landing files alike, and staging then treats them as it does untouched records."""
    body = f'{{"records": [{SPELLED}, 12.50], "pagination": {{"has_next": false}}}}'
    page = [("q", "r", "ga-sessions-data", "date=20240101", 1, 200, body, T0)]
    pages = spark.createDataFrame(page, "request_id string, run_id string, endpoint string, params string, page bigint, status bigint, body string, fetched_at timestamp")
    files = spark.createDataFrame([("p", "ga-sessions-data", T0, body)], "path string, endpoint string, written_at timestamp, body string")
    exact = lambda text: json.loads(text, parse_float=str, parse_int=str)
    for raw, stamp in ((sessions_raw_batch(pages)[0], {"_source_date": "20240101"}), (landing_raw_rows(files), {})):
        record, number = raw.orderBy("ingest_seq").collect()
        assert exact(record["raw_json"]) == exact(SPELLED) | stamp
        assert number["raw_json"] == "12.50"
        (staged,) = flatten_sessions(raw.where(F.col("raw_json") != "12.50")).collect()
        assert (staged["visitId"], staged["pageviews"], staged["hits"], staged["fullVisitorId"]) == (None, None, -3, "12.50")


@pytest.mark.parametrize("text", ['{"a": 01.5}', '{"a": 1.5.5}', "{1.5: 2}", '{"a": 1.}', '{"a": 1.5', '{"a": "1.5}', '{"a": 1-2.5}'])
def test_invalid_numbers_stay_invalid(spark, text):
    parsed = spark.createDataFrame([(text,)], "t string").select(parse_json(numbers_as_written(F.col("t"))).isNull())
    assert parsed.first()[0]


def large_body(spark, end):
    """An object of 140 MB with 140 records."""
    record = F.concat(F.lit('{"v": "'), F.repeat(F.lit("a"), (F.col("id") + 1_000_000).cast("int")), F.lit('"}'))
    return spark.range(1).select(F.concat(F.lit('{"records": ['), F.array_join(F.array_repeat(record, 140), ","), F.lit(end)).alias("body"))


@pytest.mark.parametrize(("end", "whole"), [("]}", True), ("]}}", False), ("]}]", False), ("]", False)])
def test_large_landing_files_are_read_whole(spark, end, whole):
    files = large_body(spark, end).select(F.lit("p").alias("path"), F.lit("ga-sessions-data").alias("endpoint"), "body")
    records, quarantine = read_envelopes(files)
    assert (records.count(), quarantine.count()) == ((140, 0) if whole else (0, 1))


def test_large_feed_pages_are_read_whole(spark):
    pages = large_body(spark, '], "pagination": {"has_next": true}}').selectExpr("1L AS page", "body")
    pages = pages.unionAll(spark.createDataFrame([(2, '{"records": [{"v": 1}]}')], "page bigint, body string"))
    pages = pages.selectExpr("'q' AS request_id", "'r' AS run_id", "'e' AS endpoint", "'p' AS params", "page", "200L AS status", "body", "current_timestamp() AS fetched_at")
    records, stops = read_feed_records(pages)
    assert records.count() == 141
    assert stops.first()["stop_page"] == 2
