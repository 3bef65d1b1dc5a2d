"""From the live feeds to the raw tables, and from the feeds all the way to the marts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.entities import DAILY_ENDPOINT, LINEAGE, SESSION_COLUMNS, SESSIONS_ENDPOINT
from visitlake.operators.merge import Run, finish_runs, path_exists, replace_table
from visitlake.plans import pipeline
from visitlake.plans.extract import daily_raw_batch, extract_to_raw, sessions_raw_batch
from visitlake.plans.pipeline import LayerStore
from visitlake.session import new_run_folder
from visitlake.sources.feed_pages import read_feed_records
from visitlake.sources.landing import write_landing
from visitlake.sources.live_feed import FeedDataSource, read_feed
from visitlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Each feed with the function that makes its raw batch, and its raw table.
FEEDS = (
    (DAILY_ENDPOINT, daily_raw_batch, "raw.raw_daily_visits"),
    (SESSIONS_ENDPOINT, sessions_raw_batch, "raw.raw_ga_sessions"),
)


def load_live_feeds(
    spark: SparkSession, store: LayerStore, requests: dict[str, list[str]], source: type[FeedDataSource] = FeedDataSource, **options
) -> DataFrame:
    """Make ``requests`` (query strings by endpoint), load what they serve into the raw tables, and report on each.

    Every response is saved below ``{store}/captures`` as it comes in, so no
    later step, retry or rerun of a step asks the service again.  A request
    that fails gives no records and stops no other.  Each feed's raw table is
    replaced and its batch archived as landing files, unless nothing was served.

    Returns source_endpoint, params, loaded, pages (up to the last one read)
    and records; pages and records are 0 where the request failed.
    ``options`` are those of the feed source.
    """
    report, most = None, options.get("max_pages")
    for endpoint, build, table in FEEDS:
        wanted = dict.fromkeys(requests.get(endpoint, []))
        captured = f"{new_capture_folder(store)}/{endpoint}"
        read_feed(spark, source, endpoint=endpoint, requests="\n".join(wanted), **options).write.parquet(captured)
        pages = spark.read.parquet(captured)
        batch, _ = build(pages, max_pages=most)
        extract_to_raw(spark, batch, endpoint, store.path(table), store.root)
        records, stops = read_feed_records(pages, most)
        counts = records.groupBy("request_id").agg(F.count("*").alias("records"))
        loaded = F.col("outcome") == "ok"
        rows = stops.join(counts, "request_id", "left").select(
            F.col("endpoint").alias("source_endpoint"),
            "params",
            loaded.alias("loaded"),
            F.when(loaded, F.col("stop_page")).otherwise(0).cast("bigint").alias("pages"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        )
        report = rows if report is None else report.unionAll(rows)
    return report


def new_capture_folder(store: LayerStore) -> str:
    """A folder for the responses of one load, named by its time."""
    return f"{store.folder('captures')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}"


def load_range(
    spark: SparkSession,
    pages: DataFrame,
    store: LayerStore,
    start_date=None,
    end_date=None,
    given: dict[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Take the captured feed ``pages`` of a date range to the marts of ``store``; returns rows per table.

    Both raw tables, the stage tables, the rejects and the marts are first
    written aside and then switched in together.  A run that stopped during the
    switch is finished before the new one begins, and one that stopped earlier
    has changed nothing.  A feed without records leaves its raw table as it is,
    and that table is processed again.  ``given`` holds tables that the store
    starts from where it has none of its own.
    """
    given = given or {}
    finish_runs(spark, store.runs())
    run = Run(spark, store.runs())
    counts, raw = {}, {}
    for endpoint, build, table in FEEDS:
        batch, _ = build(pages, start_date, end_date)
        path = store.path(table)
        if batch.isEmpty():
            log.info("%s: nothing served, %s is processed as it is", endpoint, table)
            raw[endpoint] = spark.read.parquet(path) if path_exists(spark, path) else given[table]
            continue
        counts[table] = replace_table(spark, batch, path, run=run)
        raw[endpoint] = run.read(path)
        landed, _, _ = write_landing(spark, raw[endpoint].select(F.col("raw_json").alias("record_json")), endpoint, run.folder)
        run.add("replace", landed, landed.replace(run.folder, store.root, 1))
    counts |= pipeline.run_batch(spark, raw[SESSIONS_ENDPOINT], raw[DAILY_ENDPOINT], store, given, run)
    run.finish()
    return counts


def feed_to_marts(spark: SparkSession, base: str, start_date=None, end_date=None, out: str | None = None) -> DataFrame:
    """The session mart after extracting, loading, staging and merging both feeds for an inclusive date range.

    All layers are written below ``out`` (a fresh run folder by default), which
    starts from the raw tables and marts found in ``base``.
    """
    store = LayerStore(out or new_run_folder(spark, "feed"))
    given = pipeline.given_marts(spark, base) | {table: read_table(spark, base, table.split(".")[1]) for _, _, table in FEEDS}
    load_range(spark, read_table(spark, base, "feed_pages"), store, start_date, end_date, given)
    return spark.read.parquet(store.path(pipeline.MART_SESSIONS)).select(*SESSION_COLUMNS, *LINEAGE)
