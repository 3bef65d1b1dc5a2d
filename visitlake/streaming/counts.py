"""Distinct valid sessions per day, maintained while raw records stream in.

Every session key seen is kept in a table.  A batch adds the keys that the
batches before it lack, and how many of them each date has; the day totals are
the sums of these counts.  So late records count for their own date and copies
count once, however late they come, and the keys never have to fit in memory.
Keys and counts are written once per batch id, which makes a replayed batch
harmless.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from visitlake.entities import SESSION_KEY, SESSION_SCHEMA
from visitlake.operators import flatten as fl
from visitlake.operators import stage as st
from visitlake.operators.merge import path_exists, prune_to_touched
from visitlake.streaming.common import batch_output

KEY_SCHEMA = StructType([SESSION_SCHEMA[c] for c in SESSION_KEY])
SEEN_SCHEMA = StructType([*KEY_SCHEMA.fields, StructField("batch_id", LongType())])
COUNT_SCHEMA = "date date, sessions bigint"


def _apply_batch(spark: SparkSession, raw_batch: DataFrame, batch_id: int, root: str) -> None:
    keys_path = f"{root}/keys"
    keys = st.session_keys_present(fl.flatten_sessions(raw_batch)).select(*SESSION_KEY).distinct().persist(StorageLevel.MEMORY_AND_DISK)

    def new_keys() -> DataFrame:
        new = keys
        if path_exists(spark, keys_path):
            before = spark.read.schema(SEEN_SCHEMA).parquet(keys_path).where(F.col("batch_id") < batch_id)
            new = keys.join(prune_to_touched(before, keys, "date"), list(SESSION_KEY), "left_anti")
        # In order of date, so that later batches can pass over the dates that they do not bring.
        return new.sortWithinPartitions("date")

    added = spark.read.schema(KEY_SCHEMA).parquet(batch_output(spark, keys_path, batch_id, new_keys))
    batch_output(spark, f"{root}/counts", batch_id, lambda: added.groupBy("date").agg(F.count("*").alias("sessions")))
    keys.unpersist()


def start_daily_session_counts(spark: SparkSession, raw_stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start counting distinct session keys per date into ``{root}/keys`` and ``{root}/counts``.

    The checkpoint lives in ``{root}/_checkpoint``; restarting with the same
    root resumes after the last committed batch.
    """
    writer = raw_stream.writeStream.foreachBatch(lambda df, bid: _apply_batch(spark, df, bid, root)).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """The maintained totals: date, sessions."""
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts").groupBy("date").agg(F.sum("sessions").alias("sessions"))
