"""Streaming deduplication of raw session records into a newest-per-key table.

Each micro-batch is flattened and combined with the rows already kept for the
same dates; the newest row of each session key wins, so the result does not
depend on batch boundaries or on arrival order.  The kept table is partitioned
by session date and only touched dates are rewritten.  Rejects of a batch (missing keys, copies beaten within the batch,
and kept rows a newer copy displaces) are written once per batch id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from visitlake.entities import LINEAGE, REASON_DUPLICATE_PK, REASON_MISSING_PK, SESSION_COLUMNS, SESSION_KEY, SESSION_SCHEMA
from visitlake.operators import flatten as fl
from visitlake.operators import stage as st
from visitlake.operators.merge import Run, path_exists, prune_to_touched, replace_table, runs_of
from visitlake.streaming.common import batch_output

KEPT_COLUMNS = [*SESSION_COLUMNS, *LINEAGE, "ingest_seq"]
# As long as no session is kept, the table has no file to tell its schema.
KEPT_SCHEMA = StructType([*SESSION_SCHEMA.fields, StructField("ingest_seq", LongType())])


def _apply_batch(spark: SparkSession, raw_batch: DataFrame, batch_id: int, root: str) -> None:
    kept_path = f"{root}/kept"
    flat = fl.flatten_sessions(raw_batch).persist(StorageLevel.MEMORY_AND_DISK)
    pool = st.session_keys_present(flat).select(*KEPT_COLUMNS)
    if path_exists(spark, kept_path):
        # Only the date partitions this batch touches are read.
        kept = spark.read.schema(KEPT_SCHEMA).parquet(kept_path).select(*KEPT_COLUMNS)
        pool = pool.unionByName(prune_to_touched(kept, pool, "date"))

    # The new kept rows are computed once, beside the table; the rejects are what they leave of the pool.
    run = Run(spark, runs_of(kept_path))
    replace_table(spark, st.newest_sessions(pool), kept_path, ["date"], dynamic=True, cluster_by=["fullVisitorId", "visitId"], run=run)

    def rejects() -> DataFrame:
        cols = [*SESSION_COLUMNS, *LINEAGE]
        missing = flat.where(~st.all_not_null(SESSION_KEY)).select(*cols, F.lit(REASON_MISSING_PK).alias("reject_reason"))
        beaten = pool.join(run.read(kept_path).select("record_id"), "record_id", "left_anti")
        return missing.unionByName(beaten.select(*cols, F.lit(REASON_DUPLICATE_PK).alias("reject_reason")))

    # Rejects are fixed from the state before this batch, then the state moves on.
    batch_output(spark, f"{root}/rejects", batch_id, rejects)
    run.finish()
    flat.unpersist()


def start_dedup_sessions(spark: SparkSession, raw_stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming dedup of ``raw_stream`` into ``{root}/kept`` and ``{root}/rejects``.

    The checkpoint lives in ``{root}/_checkpoint``; restarting with the same
    root resumes after the last committed batch.
    """
    writer = raw_stream.writeStream.foreachBatch(lambda df, bid: _apply_batch(spark, df, bid, root)).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def kept_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The current newest row of every session key, in stage column order."""
    return spark.read.schema(KEPT_SCHEMA).parquet(f"{root}/kept").select(*SESSION_COLUMNS, *LINEAGE)
