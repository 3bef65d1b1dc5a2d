"""Feed extraction into the raw layer: captured pages or landing files to raw rows.

Query functions return the batch as a DataFrame.  The ``*_to_raw`` jobs also
write it: the raw table is replaced (unless the batch is empty) and the batch
is archived as landing envelopes read back from the written raw table, so
both copies hold the same ids.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.entities import DAILY_ENDPOINT, SESSIONS_ENDPOINT
from visitlake.functions.casts import to_compact_date, to_iso_date
from visitlake.operators.lineage import ingest_seq, new_nonce, number_units, record_uuid, stamp_source_date
from visitlake.operators.materialize import broadcast_if_small
from visitlake.operators.merge import replace_table
from visitlake.session import new_run_folder
from visitlake.sources.feed_pages import pages_to_read, read_feed_records, sequence_stops, walk_records
from visitlake.sources.landing import read_envelopes, write_landing
from visitlake.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def _param(params, name: str):
    return F.regexp_extract(params, rf"(?:^|&){name}=([^&]*)", 1)


def _bound(value):
    return None if value is None else F.to_date(F.lit(str(value)))


def session_sequences(pages: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Session pages whose request day (``date=yyyyMMdd``) lies in the range."""
    day = to_compact_date(_param(F.col("params"), "date"))
    cond = (F.col("endpoint") == SESSIONS_ENDPOINT) & day.isNotNull()
    if start_date is not None:
        cond = cond & (day >= _bound(start_date))
    if end_date is not None:
        cond = cond & (day <= _bound(end_date))
    return pages.where(cond)


def daily_sequences(pages: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Daily-visits pages whose requested start and end both lie in the range."""
    lo = to_iso_date(_param(F.col("params"), "start_date"))
    hi = to_iso_date(_param(F.col("params"), "end_date"))
    cond = F.col("endpoint") == DAILY_ENDPOINT
    for b, op in ((start_date, "ge"), (end_date, "le")):
        if b is not None:
            bb = _bound(b)
            cond = cond & ((lo >= bb) & (hi >= bb) if op == "ge" else (lo <= bb) & (hi <= bb))
    return pages.where(cond)


def _raw_batch(pages: DataFrame, endpoint: str, raw_json, nonce: str | None, max_pages: int | None) -> tuple[DataFrame, DataFrame]:
    """(raw rows, sequence stops) of one feed's pages, numbered by load time, request, page and position."""
    stops = sequence_stops(pages, max_pages)
    chosen = number_units(pages_to_read(pages, stops), ["fetched_at", "request_id", "page"])
    records = walk_records(pages, broadcast_if_small(chosen))
    rows = records.select(
        record_uuid(nonce or new_nonce(), "request_id", "page", "position").alias("record_id"),
        F.col("fetched_at").alias("load_timestamp"),
        F.lit(endpoint).alias("source_endpoint"),
        raw_json.alias("raw_json"),
        ingest_seq(F.col("unit"), F.col("position")).alias("ingest_seq"),
    )
    return rows, stops


def sessions_raw_batch(pages: DataFrame, start_date=None, end_date=None, nonce: str | None = None, max_pages: int | None = None):
    """(raw rows, sequence stops) of the session feed for a date range."""
    day_text = F.date_format(to_compact_date(_param(F.col("params"), "date")), "yyyyMMdd")
    stamped = stamp_source_date(F.col("record_json"), day_text)
    return _raw_batch(session_sequences(pages, start_date, end_date), SESSIONS_ENDPOINT, stamped, nonce, max_pages)


def daily_raw_batch(pages: DataFrame, start_date=None, end_date=None, nonce: str | None = None, max_pages: int | None = None):
    """(raw rows, sequence stops) of the daily-visits feed for a date range."""
    return _raw_batch(daily_sequences(pages, start_date, end_date), DAILY_ENDPOINT, F.col("record_json"), nonce, max_pages)


def extract_sessions_raw(spark: SparkSession, base: str, start_date=None, end_date=None) -> DataFrame:
    """Raw session batch from the captured feed for an inclusive date range."""
    return sessions_raw_batch(read_table(spark, base, "feed_pages"), start_date, end_date)[0]


def extract_daily_visits_raw(spark: SparkSession, base: str, start_date=None, end_date=None) -> DataFrame:
    """Raw daily-visits batch from the captured feed for a date range."""
    return daily_raw_batch(read_table(spark, base, "feed_pages"), start_date, end_date)[0]


def extract_to_raw(
    spark: SparkSession,
    batch: DataFrame,
    endpoint: str,
    raw_path: str,
    landing_root: str,
    written_at: dt.datetime | None = None,
) -> int:
    """Replace the raw table with ``batch`` and archive it as landing files.

    An empty batch leaves both the raw table and landing untouched.  Returns
    the number of records loaded, which is also logged.
    """
    if batch.isEmpty():
        log.info("%s: empty extract, raw table left as it was", endpoint)
        return 0
    n = replace_table(spark, batch, raw_path)
    written = spark.read.parquet(raw_path).select(F.col("raw_json").alias("record_json"))
    write_landing(spark, written, endpoint, landing_root, written_at)
    log.info("%s: loaded %d records into %s", endpoint, n, raw_path)
    return n


def extract_both_feeds(spark: SparkSession, base: str, start_date=None, end_date=None, out: str | None = None) -> DataFrame:
    """Daily-visits then session extraction for one range; one summary row per feed.

    Raw tables and landing files are written below ``out`` (a fresh run folder
    under the checkpoint root by default).
    """
    out = out or new_run_folder(spark, "extract")
    pages = read_table(spark, base, "feed_pages")
    rows = []
    for endpoint, build, table in (
        (DAILY_ENDPOINT, daily_raw_batch, "raw_daily_visits"),
        (SESSIONS_ENDPOINT, sessions_raw_batch, "raw_ga_sessions"),
    ):
        batch, stops = build(pages, start_date, end_date)
        n = extract_to_raw(spark, batch, endpoint, table_path(f"{out}/raw", table), out)
        counts = stops.agg(
            F.count_if(F.col("outcome") == "ok").alias("ok"), F.count_if(F.col("outcome") == "failed").alias("failed")
        ).first()
        rows.append((endpoint, n, int(counts["ok"] or 0), int(counts["failed"] or 0)))
    return spark.createDataFrame(
        rows, "endpoint string, records bigint, sequences_ok bigint, sequences_failed bigint"
    )


# ------------------------------------------------------------ feed pages
def read_feed_pages(spark: SparkSession, base: str, max_pages: int | None = None) -> DataFrame:
    """Records of every non-failing captured request sequence."""
    records, _ = read_feed_records(read_table(spark, base, "feed_pages"), max_pages)
    return records.drop("fetched_at")


def feed_chain_failures(spark: SparkSession, base: str) -> DataFrame:
    """Per request sequence: pages read, records taken, pages ignored, outcome."""
    pages = read_table(spark, base, "feed_pages")
    records, stops = read_feed_records(pages)
    per_seq = records.groupBy("request_id").agg(F.count(F.lit(1)).alias("records"))
    return stops.join(per_seq, "request_id", "left").select(
        "request_id",
        "run_id",
        "endpoint",
        "params",
        F.col("stop_page").alias("pages_read"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.col("ignored_pages").cast("bigint").alias("ignored_pages"),
        "outcome",
        F.col("bad_status").cast("bigint").alias("bad_status"),
    )


def wrap_raw_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Feed records wrapped with a UUID, load time, endpoint and JSON text."""
    records, _ = read_feed_records(read_table(spark, base, "feed_pages"))
    nonce = new_nonce()
    return records.select(
        record_uuid(nonce, "request_id", "page", "position").alias("record_id"),
        F.col("fetched_at").alias("load_timestamp"),
        F.col("endpoint").alias("source_endpoint"),
        F.col("record_json").alias("raw_json"),
        "request_id",
        "page",
        "position",
    )


def write_landing_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Archive each endpoint's feed records as envelope files; files and records per endpoint."""
    out = out or new_run_folder(spark, "landing")
    records, _ = read_feed_records(read_table(spark, base, "feed_pages"))
    rows = []
    for endpoint in (DAILY_ENDPOINT, SESSIONS_ENDPOINT):
        _, files, n = write_landing(spark, records.where(F.col("endpoint") == endpoint), endpoint, out)
        rows.append((endpoint, files, n))
    return spark.createDataFrame(rows, "endpoint string, files bigint, records bigint")


# --------------------------------------------------------------- landing
def read_landing_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """One row per element of each archived file's records array."""
    records, _ = read_envelopes(read_table(spark, base, "landing_files"))
    return records.select("path", "endpoint", "position", "record_json")


def landing_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Archived files that cannot be read, with path and reason."""
    return read_envelopes(read_table(spark, base, "landing_files"))[1]


def numbered_files(files: DataFrame) -> DataFrame:
    """``files`` with ``unit``, each file's place in the order of write time and path."""
    numbers = broadcast_if_small(number_units(files.select("written_at", "path"), ["written_at", "path"]))
    same = [files[c].eqNullSafe(numbers[c]) for c in ("written_at", "path")]
    return files.join(numbers, same).select(*(files[c] for c in files.columns), "unit")


def landing_raw_rows(files: DataFrame, nonce: str | None = None) -> DataFrame:
    """Raw rows of landing files: load time is the file's written_at."""
    records, _ = read_envelopes(numbered_files(files))
    return records.select(
        record_uuid(nonce or new_nonce(), "path", "position").alias("record_id"),
        F.col("written_at").alias("load_timestamp"),
        F.col("endpoint").alias("source_endpoint"),
        F.col("record_json").alias("raw_json"),
        ingest_seq(F.col("unit"), F.col("position")).alias("ingest_seq"),
    )


def load_landing_to_raw(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows rebuilt from archived landing files, both endpoints."""
    return landing_raw_rows(read_table(spark, base, "landing_files"))


def load_landing_to_raw_tables(spark: SparkSession, files: DataFrame, out: str) -> dict[str, int]:
    """Write raw_ga_sessions and raw_daily_visits under ``out`` from landing files."""
    raw = landing_raw_rows(files)
    counts = {}
    for endpoint, table in ((SESSIONS_ENDPOINT, "raw_ga_sessions"), (DAILY_ENDPOINT, "raw_daily_visits")):
        part = raw.where(F.col("source_endpoint") == endpoint)
        counts[table] = replace_table(spark, part, table_path(f"{out}/raw", table))
    read_envelopes(files)[1].write.mode("append").parquet(f"{out}/quarantine/landing_files")
    return counts
