"""Landing files streamed into raw, stage rejects and the session mart.

Each micro-batch holds whole landing files.  Per batch, once: unreadable
files go to quarantine, records become raw rows with lineage (ids derived
from the stream's checkpoint, the file path and the position, so a replay
gives the same ids), rejects are appended, and the batch's newest row per
session key is upserted into the mart.  Files are taken oldest first, so a
later file's record of a key replaces an earlier one.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlake.entities import LINEAGE, RAW_SCHEMA, SESSION_COLUMNS, SESSION_KEY, SESSION_SCHEMA, SESSIONS_ENDPOINT
from visitlake.operators import flatten as fl
from visitlake.operators import stage as st
from visitlake.operators.lineage import record_uuid
from visitlake.operators.merge import path_exists, replace_table, upsert_table
from visitlake.plans.extract import numbered_files
from visitlake.sources.landing import read_envelopes
from visitlake.streaming.common import batch_output

# A sequence number holds the batch in its upper bits, then the file within the
# batch and the record within the file, so that numbers increase across
# batches.  At a batch a minute the batch's 23 bits last for 15 years.
_FILE_BITS, _RECORD_BITS = 16, 24


def _batch_seq(batch_id: int) -> Column:
    """The sequence number of the record ``position`` of the file ``unit``; fails where one does not fit."""
    fits = (F.col("unit") < 1 << _FILE_BITS) & (F.col("position") < 1 << _RECORD_BITS)
    number = F.lit(batch_id << (_FILE_BITS + _RECORD_BITS)) + F.col("unit") * (1 << _RECORD_BITS) + F.col("position")
    many = f"a batch takes {1 << _FILE_BITS} files of {1 << _RECORD_BITS} records at most; set fewer files per batch"
    return F.when(fits, number.cast("bigint")).otherwise(F.raise_error(F.lit(many)).cast("bigint"))


def _apply_batch(spark: SparkSession, files: DataFrame, batch_id: int, root: str, nonce: str) -> None:
    files = files.where(F.col("endpoint") == SESSIONS_ENDPOINT)
    batch_output(spark, f"{root}/quarantine", batch_id, lambda: read_envelopes(files)[1])

    def raw_rows() -> DataFrame:
        return read_envelopes(numbered_files(files))[0].select(
            record_uuid(nonce, "path", "position").alias("record_id"),
            F.col("written_at").alias("load_timestamp"),
            F.col("endpoint").alias("source_endpoint"),
            F.col("record_json").alias("raw_json"),
            _batch_seq(batch_id).alias("ingest_seq"),
        )

    raw_path = batch_output(spark, f"{root}/raw/raw_ga_sessions", batch_id, raw_rows)
    flat = fl.flatten_sessions(spark.read.schema(RAW_SCHEMA).parquet(raw_path)).persist(StorageLevel.MEMORY_AND_DISK)
    batch_output(spark, f"{root}/rejects", batch_id, lambda: st.reject_sessions_from_flat(flat))
    source = st.stage_sessions_from_flat(flat)
    upsert_table(
        spark, f"{root}/mart/mart_ga_sessions", source, SESSION_KEY, partition_by="date", required=SESSION_KEY, table="mart_ga_sessions"
    )
    flat.unpersist()


def start_landing_to_marts(
    spark: SparkSession,
    files_stream: DataFrame,
    root: str,
    initial_mart: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting landing files (path, endpoint, written_at, body) below ``root``.

    ``initial_mart`` seeds ``{root}/mart/mart_ga_sessions`` on the first start.
    """
    mart_path = f"{root}/mart/mart_ga_sessions"
    if initial_mart is not None:
        if not path_exists(spark, mart_path):
            replace_table(spark, initial_mart.select(*SESSION_COLUMNS, *LINEAGE), mart_path, ["date"])
    checkpoint = f"{root}/_checkpoint"
    nonce = hashlib.sha256(checkpoint.encode("utf-8")).hexdigest()
    writer = files_stream.writeStream.foreachBatch(lambda df, bid: _apply_batch(spark, df, bid, root, nonce)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def session_mart(spark: SparkSession, root: str) -> DataFrame:
    """The session mart maintained by the landing stream."""
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{root}/mart/mart_ga_sessions").select(*SESSION_COLUMNS, *LINEAGE)
