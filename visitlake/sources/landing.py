"""Landing envelopes: archived ``{"records": [...]}`` files of feed batches.

Writing splits a batch into envelopes of at most ``records_per_file`` records
and writes one envelope per file (``maxRecordsPerFile=1`` on the text writer),
so files stay bounded however large the batch.  The files of one batch go to
``{root}/landing/{endpoint}/yyyy/MM/dd/{prefix}_{yyyyMMddTHHmmssZ}.json/``,
dated by the UTC write time; that folder holds the batch's envelope files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.entities import DAILY_ENDPOINT, SESSIONS_ENDPOINT
from visitlake.functions.json import array_field, is_json, mark_numbers, parse_json, unmark_numbers

FILE_PREFIX = {SESSIONS_ENDPOINT: "ga_sessions_raw", DAILY_ENDPOINT: "daily_visits_raw"}
RECORDS_PER_FILE = 400
REASON_UNPARSABLE = "body is not valid JSON"


def landing_folder(root: str, endpoint: str, written_at: dt.datetime) -> str:
    """Dated landing location of one batch of ``endpoint`` written at ``written_at`` (UTC)."""
    stamp = written_at.astimezone(dt.timezone.utc)
    prefix = FILE_PREFIX.get(endpoint, endpoint.replace("-", "_") + "_raw")
    return (
        f"{root.rstrip('/')}/landing/{endpoint}/{stamp:%Y/%m/%d}/"
        f"{prefix}_{stamp:%Y%m%dT%H%M%SZ}.json"
    )


def envelopes(records: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Group record texts into envelope bodies of at most ``records_per_file`` records.

    A record's chunk is its position within its input partition divided by
    the bound, so every group is bounded and no ordering shuffle is needed.
    Returns (chunk_partition, chunk, records, body).
    """
    mid = F.monotonically_increasing_id()
    chunked = records.select(
        F.shiftright(mid, 33).alias("_part"),
        F.floor(mid.bitwiseAND(F.lit((1 << 33) - 1)) / records_per_file).alias("_chunk"),
        "record_json",
    )
    grouped = chunked.groupBy("_part", "_chunk").agg(
        F.collect_list("record_json").alias("_recs"), F.count(F.lit(1)).alias("records")
    )
    return grouped.select(
        "_part",
        "_chunk",
        "records",
        F.concat(F.lit('{"records": [\n  '), F.array_join("_recs", ",\n  "), F.lit("\n]}")).alias("body"),
    )


def write_landing(
    spark: SparkSession,
    records: DataFrame,
    endpoint: str,
    root: str,
    written_at: dt.datetime | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> tuple[str | None, int, int]:
    """Archive ``records`` (a ``record_json`` column) as envelope files.

    Returns (folder, files, records).  An empty batch writes nothing and
    returns (None, 0, 0).
    """
    if records.isEmpty():
        return None, 0, 0
    written_at = written_at or dt.datetime.now(dt.timezone.utc)
    folder = landing_folder(root, endpoint, written_at)
    env = envelopes(records, records_per_file)
    env.select("body").write.mode("errorifexists").option("maxRecordsPerFile", 1).text(folder)
    written = spark.read.text(folder, wholetext=True)
    files = written.count()
    n = read_envelopes(written.select(F.lit(folder).alias("path"), F.lit(endpoint).alias("endpoint"), F.col("value").alias("body")))[0].count()
    return folder, files, n


def read_landing_folder(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """Envelope files under ``folder`` as rows (path, endpoint, written_at, body)."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(endpoint).alias("endpoint"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )


def read_envelopes(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of landing files given as rows with ``path`` and ``body``.

    Records: one row per element of each valid body's ``records`` array, with
    path, endpoint, position and record_json (numbers spelled as in the file), plus ``written_at`` and
    ``unit`` (the file's number) when the input has them.  A body that is not valid JSON goes to quarantine with its
    path and reason; a body without a ``records`` array gives no rows.
    """
    extra = [c for c in ("written_at", "unit") if c in files.columns]
    marked = files.select("path", "endpoint", *extra, mark_numbers(F.col("body")).alias("body"))
    parsed = marked.withColumn("_v", parse_json(F.col("body")))
    quarantine = parsed.where(~is_json(F.col("body"), F.col("_v"))).select(
        "path", "endpoint", F.lit(REASON_UNPARSABLE).alias("reason")
    )
    recs = parsed.select(
        "path",
        "endpoint",
        *extra,
        F.posexplode(array_field(F.col("body"), F.col("_v"), "records")).alias("position", "_r"),
    ).select(
        "path",
        "endpoint",
        F.col("position").cast("bigint").alias("position"),
        unmark_numbers(F.to_json(F.col("_r"))).alias("record_json"),
        *extra,
    )
    return recs, quarantine
