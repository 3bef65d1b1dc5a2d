"""Plan shape: JVM-only expressions, one JSON parse per plan, pruned scans, bounded broadcasts."""

import os

from tests.helpers import raw_rows, session
from visitlake.plans import batch, metrics, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_udfs(spark, sf001):
    for job in (batch.stage_sessions, batch.reject_sessions, batch.stage_hits, batch.merge_sessions, metrics.landing_pages):
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_stage_parses_each_record_once(spark, sf001):
    text = plan_text(batch.stage_sessions(spark, sf001))
    assert text.count("parseJson") == 1


def test_merge_reads_the_batch_once(spark, sf001):
    # The staged batch is materialized, so the raw JSON is not parsed again by
    # the touched-date, join and NULL-key branches of the upsert.
    df = batch.merge_sessions(spark, sf001)
    assert plan_text(df).count("parseJson") == 0
    assert df.count() > 0


def test_metric_scans_read_only_needed_columns(spark, sf001):
    df = metrics.visitor_summary(spark, sf001)
    df.count()
    text = plan_text(df)
    scan = [ln for ln in text.split("\n") if "FileScan parquet" in ln][0]
    assert "referralPath" not in scan and "fullVisitorId" in scan


def test_upsert_broadcasts_only_the_touched_dates(spark, sf001):
    df = batch.merge_sessions(spark, sf001)
    df.count()
    text = df._jdf.queryExecution().executedPlan().toString()
    for line in text.split("\n"):
        if "BroadcastExchange" in line:
            assert "input[0, date" in line


def test_upsert_scan_reads_only_touched_partitions(spark, sf001, scratch):
    import os

    from visitlake.operators.merge import prune_to_touched
    from visitlake.sources.tables import read_table

    path = os.path.join(scratch, "mart")
    read_table(spark, sf001, "mart_ga_sessions").write.partitionBy("date").parquet(path)
    source = read_table(spark, sf001, "mart_ga_sessions").orderBy("date").limit(3)
    pruned = prune_to_touched(spark.read.parquet(path), source, "date")
    scan = [ln for ln in plan_text(pruned).split("\n") if "FileScan parquet" in ln][0]
    assert "PartitionFilters: [" in scan and ("INSET" in scan or " IN (" in scan)


def balance_of(spark, folder, sessions, daily):
    for name, records in (("raw_ga_sessions", sessions), ("raw_daily_visits", daily)):
        raw_rows(spark, records).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return quality.raw_stage_reject_balance(spark, folder)


def test_balance_finds_records_on_both_sides(spark, scratch):
    hit = {"hitNumber": 1}
    day = {"visit_date": "2024-01-01", "total_visits": 3}
    sessions = [
        ("r1", 0, session(hits_sample=[hit, hit]), 1),
        ("r1", 0, session(visitor=None, hits_sample=[hit]), 2),  # another record with the same id
        ("r2", 9, session(), 3),  # a newer copy of the first
        ("r3", 0, "no json", 4),
        (None, 0, session(visitor="v"), 5),
        (None, 0, session(visitor=None), 6),
    ]
    daily = [("d1", 0, day, 1), ("d2", 0, {"visit_date": "soon"}, 2), (None, 0, day, 3), (None, 0, {}, 4)]
    got = {r.entity: tuple(r)[1:] for r in balance_of(spark, scratch, sessions, daily).collect()}
    assert got == {"daily_visits": (4, 2, 2, True), "sessions": (6, 2, 5, False), "hits": (6, 4, 2, False)}


def test_balance_of_empty_tables(spark, scratch):
    assert {tuple(r)[1:] for r in balance_of(spark, scratch, [], []).collect()} == {(0, 0, 0, True)}


def test_balance_works_out_the_rejects_once(spark, scratch):
    balance = balance_of(spark, scratch, [("r1", 0, session(), 1)], [])
    assert balance._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
