"""Streaming jobs: results independent of batch boundaries and of restarts."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.helpers import raw_rows, session
from visitlake.operators import flatten as fl
from visitlake.operators import stage as st
from visitlake.streaming import dedup
from visitlake.streaming.common import batch_output, read_landing_rows_stream, read_raw_stream
from visitlake.streaming.counts import daily_session_counts, start_daily_session_counts
from visitlake.streaming.dedup import kept_sessions, start_dedup_sessions
from visitlake.streaming.landing import session_mart, start_landing_to_marts


def made_up_raw(spark):
    """Copies of a few sessions over three loads, one late copy and one without a key."""
    recs = []
    seq = 0
    for load in range(3):
        for v in range(4):
            seq += 1
            rec = session(visitor=f"v{v}", date=f"2024010{1 + v % 2}", totals={"pageviews": load})
            recs.append((f"r{seq:03d}", load * 100, rec, seq))
    seq += 1
    recs.append((f"r{seq:03d}", 50, session(visitor="v0", date="20231201"), seq))
    seq += 1
    nokey = session()
    nokey.pop("visitId")
    recs.append((f"r{seq:03d}", 60, nokey, seq))
    return raw_rows(spark, recs)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dedup_stream_survives_restart_and_matches_batch(spark, scratch):
    raw = made_up_raw(spark)
    inp, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    parts = [raw.where(F.col("ingest_seq") <= 5), raw.where((F.col("ingest_seq") > 5) & (F.col("ingest_seq") <= 10)), raw.where(F.col("ingest_seq") > 10)]
    parts[0].coalesce(1).write.mode("append").parquet(inp)
    run(start_dedup_sessions(spark, read_raw_stream(spark, inp), root))
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(inp)
    run(start_dedup_sessions(spark, read_raw_stream(spark, inp), root))
    expected = st.stage_sessions_from_flat(fl.flatten_sessions(raw))
    got = kept_sessions(spark, root)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rejects = spark.read.parquet(os.path.join(root, "rejects"))
    assert rejects.count() == raw.count() - expected.count()
    assert rejects.select("record_id").distinct().count() == rejects.count()


def test_dedup_stream_finds_rejects_without_computing_the_kept_rows_again(spark, scratch, monkeypatch):
    plans = []

    def keep_plan(spark, folder, batch_id, build):
        plans.append(build()._jdf.queryExecution().optimizedPlan().toString())
        return batch_output(spark, folder, batch_id, build)

    monkeypatch.setattr(dedup, "batch_output", keep_plan)
    inp, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    raw = made_up_raw(spark)
    for part in (raw.where("ingest_seq <= 8"), raw.where("ingest_seq > 8")):
        part.coalesce(1).write.mode("append").parquet(inp)
        run(start_dedup_sessions(spark, read_raw_stream(spark, inp), root))
    assert len(plans) == 2 and not any("Aggregate" in plan for plan in plans)


def test_dedup_stream_with_every_row_twice(spark, scratch):
    inp, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    raw = made_up_raw(spark)
    for part in (raw.where("ingest_seq <= 8"), raw.where("ingest_seq > 8")):
        part.unionAll(part).coalesce(1).write.mode("append").parquet(inp)
        run(start_dedup_sessions(spark, read_raw_stream(spark, inp), root))
    kept = sorted(r.record_id for r in kept_sessions(spark, root).collect())
    assert kept == ["r009", "r010", "r011", "r012", "r013"]
    rejects = spark.read.parquet(os.path.join(root, "rejects")).groupBy("record_id", "reject_reason").count().collect()
    # A row that was kept is displaced once; the others were never kept, and both copies are rejected.
    assert {r.record_id: r["count"] for r in rejects} == {f"r{i:03d}": 2 if i in (1, 2, 3, 4, 14) else 1 for i in (1, 2, 3, 4, 5, 6, 7, 8, 14)}


def test_daily_counts_stream_counts_late_copies_once(spark, scratch):
    raw = made_up_raw(spark)
    inp, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    raw.where(F.col("ingest_seq") <= 8).coalesce(1).write.mode("append").parquet(inp)
    run(start_daily_session_counts(spark, read_raw_stream(spark, inp), root))
    raw.where(F.col("ingest_seq") > 8).coalesce(1).write.mode("append").parquet(inp)
    run(start_daily_session_counts(spark, read_raw_stream(spark, inp), root))
    got = {r.date.isoformat(): r.sessions for r in daily_session_counts(spark, root).collect()}
    assert got == {"2024-01-01": 2, "2024-01-02": 2, "2023-12-01": 1}


def test_daily_counts_keep_seen_keys_in_a_table_and_stand_a_repeated_batch(spark, scratch):
    raw = made_up_raw(spark)
    inp, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for part in (raw.where("ingest_seq <= 8"), raw.where("ingest_seq > 8")):
        part.coalesce(1).write.mode("append").parquet(inp)
        query = start_daily_session_counts(spark, read_raw_stream(spark, inp), root)
        run(query)
        assert not query.lastProgress["stateOperators"]
    # As after a stop between the batch's output and its commit.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(root, "_checkpoint", "commits", name))
    run(start_daily_session_counts(spark, read_raw_stream(spark, inp), root))
    assert sorted(r.sessions for r in daily_session_counts(spark, root).collect()) == [1, 2, 2]
    keys = spark.read.parquet(os.path.join(root, "keys")).select("fullVisitorId", "date", "visitId")
    assert keys.count() == keys.distinct().count() == 5


def test_landing_stream_restart_gives_same_mart(spark, scratch):
    t0 = dt.datetime(2024, 2, 1)
    rows = []
    for i in range(4):
        recs = [session(visitor=f"v{v}", totals={"pageviews": i}) for v in range(3)]
        rows.append((f"landing/f{i}.json", "ga-sessions-data", t0 + dt.timedelta(hours=i), json.dumps({"records": recs}, indent=2)))
    # A truncated file, made up for the test.
    rows.append(("landing/bad.json", "ga-sessions-data", t0 + dt.timedelta(hours=5), '{"records": ['))
    files = spark.createDataFrame(rows, "path string, endpoint string, written_at timestamp, body string")
    inp, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    files.where(F.col("written_at") < t0 + dt.timedelta(hours=2)).coalesce(1).write.mode("append").parquet(inp)
    run(start_landing_to_marts(spark, read_landing_rows_stream(spark, inp), root))
    files.where(F.col("written_at") >= t0 + dt.timedelta(hours=2)).coalesce(1).write.mode("append").parquet(inp)
    run(start_landing_to_marts(spark, read_landing_rows_stream(spark, inp), root))
    got = session_mart(spark, root).collect()
    assert len(got) == 3 and {r.pageviews for r in got} == {3}
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == 1
    raw = spark.read.parquet(os.path.join(root, "raw", "raw_ga_sessions"))
    assert raw.count() == 12 and raw.select("record_id").distinct().count() == 12


def test_a_first_batch_without_a_valid_session_does_not_stop_the_stream(spark, scratch):
    inp, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    raw = made_up_raw(spark)
    raw.where("record_id = 'r014'").coalesce(1).write.mode("append").parquet(inp)
    run(start_dedup_sessions(spark, read_raw_stream(spark, inp), root))
    assert kept_sessions(spark, root).count() == 0
    raw.where("record_id <> 'r014'").coalesce(1).write.mode("append").parquet(inp)
    run(start_dedup_sessions(spark, read_raw_stream(spark, inp), root))
    assert kept_sessions(spark, root).count() == 5


def test_landing_files_that_arrive_together_make_one_batch(spark, scratch):
    inp, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    # The newest record lies in the file that is listed first.
    for hour in (5, 4, 3, 2, 1):
        body = json.dumps({"records": [session(totals={"pageviews": hour})]})
        row = (f"landing/f{hour}.json", "ga-sessions-data", dt.datetime(2024, 2, 1, hour), body)
        spark.createDataFrame([row], "path string, endpoint string, written_at timestamp, body string").coalesce(1).write.mode("append").parquet(inp)
    run(start_landing_to_marts(spark, read_landing_rows_stream(spark, inp), root))
    assert [r.pageviews for r in session_mart(spark, root).collect()] == [5]
    assert len([x for x in os.listdir(os.path.join(root, "raw", "raw_ga_sessions")) if x.startswith("batch_id=")]) == 1


def test_raw_files_that_arrive_together_are_counted_in_one_batch(spark, scratch):
    inp, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    made_up_raw(spark).repartition(5).write.parquet(inp)
    run(start_daily_session_counts(spark, read_raw_stream(spark, inp), root))
    assert sum(r.sessions for r in daily_session_counts(spark, root).collect()) == 5
    assert os.path.exists(os.path.join(root, "_checkpoint", "commits", "0"))
    assert not os.path.exists(os.path.join(root, "_checkpoint", "commits", "1"))
