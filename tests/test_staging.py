"""Stage and reject rules of sessions, hits and daily visits on made-up records."""

import os

from pyspark.sql import functions as F

from tests.helpers import raw_rows, session
from visitlake.operators import flatten as fl
from visitlake.operators import stage as st
from visitlake.plans import batch


def split(spark, records):
    flat = fl.flatten_sessions(raw_rows(spark, records))
    return st.stage_sessions_from_flat(flat).collect(), st.reject_sessions_from_flat(flat).collect()


def test_newest_copy_wins_ties_broken_by_ingest_seq(spark):
    staged, rejected = split(spark, [("a", 0, session(), 1), ("b", 0, session(), 3), ("c", 0, session(), 2)])
    assert [r.record_id for r in staged] == ["b"]
    assert sorted((r.record_id, r.reject_reason) for r in rejected) == [("a", "Duplicate PK"), ("c", "Duplicate PK")]


def test_later_load_beats_higher_ingest_seq(spark):
    staged, _ = split(spark, [("a", 10, session(), 1), ("b", 0, session(), 9)])
    assert [r.record_id for r in staged] == ["a"]


def test_visit_id_number_and_text_are_one_key(spark):
    staged, rejected = split(spark, [("a", 0, session(visit=7), 1), ("b", 0, session(visit="7"), 2)])
    assert len(staged) == 1 and staged[0].visitId == 7
    assert [r.reject_reason for r in rejected] == ["Duplicate PK"]


def test_missing_key_outranks_duplicate(spark):
    rec = session()
    del rec["fullVisitorId"]
    staged, rejected = split(spark, [("a", 0, rec, 1), ("b", 0, rec, 2)])
    assert staged == []
    assert sorted(r.reject_reason for r in rejected) == ["Missing PK field", "Missing PK field"]


def test_odd_visitor_ids_are_staged_unchanged(spark):
    ids = ["", "0000000000000000001", "99999999999999999999999"]
    staged, rejected = split(spark, [(str(i), 0, session(visitor=v), i) for i, v in enumerate(ids)])
    assert sorted(r.fullVisitorId for r in staged) == sorted(ids)
    assert rejected == []


def test_same_visit_on_two_dates_is_two_sessions(spark):
    staged, _ = split(spark, [("a", 0, session(date="20240101"), 1), ("b", 0, session(date="20240102"), 2)])
    assert len(staged) == 2


def test_malformed_record_is_missing_pk_with_null_columns(spark):
    # A truncated record, made up for the test.
    staged, rejected = split(spark, [("a", 0, '{"fullVisitorId": "1", "date": "2024', 1)])
    assert staged == []
    r = rejected[0]
    assert r.reject_reason == "Missing PK field" and r.fullVisitorId is None and r.channelGrouping is None


def test_bad_date_and_placeholder_and_flags(spark):
    rec = session(date="20240230")
    rec["device"] = {"browser": {"name": "x"}, "isMobile": "TRUE"}
    rec["totals"] = {"pageviews": "n/a", "hits": 1.5, "bounces": True, "newVisits": "1"}
    flat = fl.flatten_sessions(raw_rows(spark, [("a", 0, rec, 1)])).first()
    assert flat.date is None and flat.browser is None and flat.isMobile is True
    assert flat.region is None and flat.city is None and flat.country == "France"
    assert (flat.pageviews, flat.hits, flat.bounces, flat.newVisits) == (None, None, None, 1)


def test_hits_follow_parent_keys(spark):
    two_hits = [{"hitNumber": 1, "time": 0, "type": "PAGE"}, {"hitNumber": 2, "time": 5, "type": "EVENT"}]
    bad = session(visit="abc", hits_sample=two_hits)
    no_date = session(date=None, hits_sample=two_hits, _source_date="20240101")
    no_date.pop("date", None)
    records = [("bad", 0, bad, 1), ("nodate", 0, no_date, 2)]
    for i, sample in enumerate([None, [], {"hitNumber": 1}, "x"]):
        rec = session(visitor=f"v{i}")
        if sample is None:
            rec.pop("hits_sample")
        else:
            rec["hits_sample"] = sample
        records.append((f"h{i}", 0, rec, 10 + i))
    records.append(("scalar", 0, session(visitor="s", hits_sample=["bare", None]), 20))
    flat_h = fl.flatten_hits(raw_rows(spark, records))
    staged = st.stage_hits_from_flat(flat_h).collect()
    rejected = st.reject_hits_from_flat(flat_h).collect()
    assert sorted(r.record_id for r in rejected) == ["bad", "bad"]
    assert {r.reject_reason for r in rejected} == {"Missing fullVisitorId or visitId in GA Hits"}
    assert sorted(r.record_id for r in staged) == ["nodate", "nodate", "scalar", "scalar"]
    assert all(r.hitNumber is None and r.type is None for r in staged if r.record_id == "scalar")


def test_daily_visits_rules(spark):
    recs = [
        ("ok", 0, {"visit_date": "2024-3-5", "total_visits": -4}, 1),
        ("na", 0, {"visit_date": "2024-03-06", "total_visits": "n/a"}, 2),
        ("frac", 0, {"visit_date": "2024-03-07", "total_visits": 1.5}, 3),
        ("flag", 0, {"visit_date": "2024-03-08", "total_visits": True}, 4),
        ("big", 0, '{"visit_date": "2024-03-09", "total_visits": 9223372036854775808}', 5),
        ("nodate", 0, {"total_visits": 5}, 6),
        ("slash", 0, {"visit_date": "05/03/2024", "total_visits": 5}, 7),
        ("space", 0, {"visit_date": " 2024-03-05", "total_visits": 5}, 8),
        ("bad", 0, {"visit_date": "2024-02-30", "total_visits": 5}, 9),
    ]
    flat = fl.flatten_daily_visits(raw_rows(spark, recs, "daily-visits"))
    staged = {r.record_id: r.total_visits for r in st.stage_daily_from_flat(flat).collect()}
    assert staged == {"ok": -4, "na": None, "frac": None, "flag": None, "big": None}
    rejected = st.reject_daily_from_flat(flat).collect()
    assert sorted(r.record_id for r in rejected) == ["bad", "nodate", "slash", "space"]
    assert all(r.visit_date is None for r in rejected)


def test_stage_and_reject_partition_the_input(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "raw_ga_sessions.parquet"))
    flat = fl.flatten_sessions(raw)
    staged = st.stage_sessions_from_flat(flat).select("record_id")
    rejected = st.reject_sessions_from_flat(flat).select("record_id")
    assert staged.count() + rejected.count() == raw.count()
    assert staged.union(rejected).distinct().count() == raw.count()
    keys = batch.stage_sessions(spark, odd).groupBy("fullVisitorId", "date", "visitId").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "raw_ga_sessions.parquet"))
    a = st.stage_sessions_from_flat(fl.flatten_sessions(raw.repartition(1)))
    b = st.stage_sessions_from_flat(fl.flatten_sessions(raw.repartition(13)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_strict_mode_raises_on_malformed_keys(spark, scratch):
    import pytest

    raw = raw_rows(spark, [("a", 0, session(date="20240230"), 1), ("b", 0, session(), 2)])
    raw.write.parquet(os.path.join(scratch, "raw_ga_sessions.parquet"))
    assert batch.stage_sessions(spark, scratch).count() == 1
    with pytest.raises(batch.StrictModeError):
        batch.stage_sessions(spark, scratch, strict=True)


def test_strict_hits_raise_on_a_malformed_visit_id(spark, scratch):
    import pytest

    raw = raw_rows(spark, [("a", 0, session(visit="abc"), 1), ("b", 0, session(), 2)])
    raw.write.parquet(os.path.join(scratch, "raw_ga_sessions.parquet"))
    assert [r.record_id for r in batch.stage_hits(spark, scratch).collect()] == ["b"]
    with pytest.raises(batch.StrictModeError):
        batch.stage_hits(spark, scratch, strict=True)


def test_rows_are_dealt_out_before_parsing_only_where_set(spark):
    raw = raw_rows(spark, [(str(i), 0, session(visit=i + 1), i) for i in range(20)]).coalesce(1)
    assert fl.with_parsed(raw, []).rdd.getNumPartitions() == 1
    spark.conf.set(fl.PARSE_PARTITIONS, "5")
    try:
        dealt = fl.with_parsed(raw, [])
        assert dealt.rdd.getNumPartitions() == 5 and dealt.count() == 20
    finally:
        spark.conf.unset(fl.PARSE_PARTITIONS)


def test_duplicate_keys_and_date_spine(spark):
    from visitlake.functions.dates import date_spine
    from visitlake.plans.quality import duplicate_keys

    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert [tuple(r) for r in duplicate_keys(df, ["k"]).collect()] == [("a", 2)]
    d = spark.createDataFrame([("2024-01-30", "2024-02-02"), ("2024-02-02", "2024-01-30")], "s string, e string")
    out = d.select(F.size(date_spine(F.to_date("s"), F.to_date("e"))).alias("n")).collect()
    assert [r.n for r in out] == [4, 0]


def test_single_parse_flatten_equals_separate_flattens(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "raw_ga_sessions.parquet"))
    sessions, hits = fl.flatten_sessions_and_hits(raw)
    for a, b in ((sessions, fl.flatten_sessions(raw)), (hits, fl.flatten_hits(raw))):
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
