"""Hits and sessions together: the wide hit table, what leads to a sale, and how long visits last."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.entities import HIT_COLUMNS, HIT_PARENT_KEY, LINEAGE
from visitlake.operators.dedup import with_global_position
from visitlake.operators.materialize import materialize
from visitlake.operators.merge import file_system, replace_table
from visitlake.operators.ordered import running_sum
from visitlake.session import new_run_folder
from visitlake.sources.tables import read_table

SESSION_DETAILS = ("date", "channelGrouping", "medium", "source", "country", "city", "browser", "operatingSystem", "isMobile")
TRANSACTION = "TRANSACTION"


def first_sessions(sessions: DataFrame, *details: str) -> DataFrame:
    """One row per visitor and visit id with ``details`` of the session of the earliest date, ``date`` first."""
    earliest = F.min(F.struct(*details)).alias("_s")
    return sessions.groupBy(*HIT_PARENT_KEY).agg(earliest).select(*HIT_PARENT_KEY, "_s.*")


class Buckets:
    """Tables stored in files by visitor and visit, so that they join on these without a shuffle.

    Each is shuffled once, when it is written.  All must have the same number
    of buckets; a bucket should fit in a task's memory.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.folder = f"{folder}-{uuid.uuid4().hex[:12]}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.names: list[str] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` in buckets and return the stored table."""
        self.names.append(f"{name}_{uuid.uuid4().hex[:12]}")
        rows = df.repartition(self.buckets, *HIT_PARENT_KEY)  # one file for each bucket
        rows.write.bucketBy(self.buckets, *HIT_PARENT_KEY).sortBy(*HIT_PARENT_KEY).option("path", f"{self.folder}/{name}").saveAsTable(self.names[-1])
        return self.spark.table(self.names[-1])

    def drop(self) -> None:
        """Remove the tables that this object stored."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")
        fs, folder = file_system(self.spark, self.folder)
        fs.delete(folder, True)


def widen_hits(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every hit with the details of its session; both tables come from one ``Buckets``."""
    # The hint keeps small tables from being broadcast instead, so that one plan serves all sizes.
    return hits.join(sessions.hint("merge"), list(HIT_PARENT_KEY), "left").select(*HIT_COLUMNS, *LINEAGE, *SESSION_DETAILS)


def hits_with_sessions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The hit mart with the date, channel, device and place of each hit's session, stored by date.

    The table is written to ``{out}/hits_with_sessions.parquet``.  Hits without a session have no date and keep a partition of their own.
    """
    out = out or new_run_folder(spark, "hits")
    marts = Buckets(spark, f"{out}/buckets")
    hits = marts.store(read_table(spark, base, "mart_ga_hits").select(*HIT_COLUMNS, *LINEAGE), "hits")
    sessions = marts.store(first_sessions(read_table(spark, base, "mart_ga_sessions"), *SESSION_DETAILS), "sessions")
    wide = widen_hits(hits, sessions)
    path = f"{out}/hits_with_sessions.parquet"
    replace_table(spark, wide, path, ["date"], cluster_by=HIT_PARENT_KEY)
    marts.drop()
    return spark.read.schema(wide.schema).parquet(path).select(wide.columns)


def conversion_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Conversions credited to channels: to the first visit, to the last, and in equal shares to all on the way.

    A visitor's visits are numbered in a distributed order, so that a crawler's
    are spread too.  Going back in time, the shares that later conversions give
    to a visit are a running sum.
    """
    sessions = read_table(spark, base, "mart_ga_sessions").select(*HIT_PARENT_KEY, "date", "channelGrouping")
    sales = read_table(spark, base, "mart_ga_hits").where(F.col("type") == TRANSACTION).select(*HIT_PARENT_KEY)
    sold = first_sessions(sessions.join(sales, list(HIT_PARENT_KEY), "left_semi"), "date").withColumn("_sold", F.lit(1))
    sold = materialize(sold)
    visits = sessions.join(sold.select("fullVisitorId").distinct(), "fullVisitorId", "left_semi")
    visits = visits.join(sold, [*HIT_PARENT_KEY, "date"], "left").withColumn("_sold", F.coalesce("_sold", F.lit(0)))

    back = with_global_position(visits, ["fullVisitorId", F.desc("date"), F.desc("visitId")])
    totals = back.groupBy("fullVisitorId").agg(F.max("_pos").alias("_oldest"), F.sum("_sold").alias("_sales"))
    path = back.join(totals, "fullVisitorId")
    path = path.withColumn("_length", F.col("_oldest") - F.col("_pos") + 1).withColumn("_share", F.col("_sold") / F.col("_length"))
    credited = running_sum(path, ["fullVisitorId"], "_share", "_credit").where("_credit > 0")
    return credited.groupBy("channelGrouping").agg(
        F.sum(F.when(F.col("_length") == 1, F.col("_sales")).otherwise(0)).alias("first_touch"),
        F.sum("_sold").cast("bigint").alias("last_touch"),
        F.sum("_credit").alias("shared"),
    )


def session_duration(spark: SparkSession, base: str) -> DataFrame:
    """How long sessions last, per day and channel, by the time of their last hit.

    Medians and 90th percentiles are exact.  Equal lengths are counted first,
    and running sums of the counts show where each share is reached, so the
    sessions of a busy day and channel are never sorted in one task.
    """
    # Within a struct, a missing channel equals a missing channel.
    group = F.struct("date", "channelGrouping").alias("group")
    sessions = read_table(spark, base, "mart_ga_sessions").select(*HIT_PARENT_KEY, "date", "channelGrouping")
    last = read_table(spark, base, "mart_ga_hits").where("time >= 0").groupBy(*HIT_PARENT_KEY).agg(F.max("time").alias("length"))
    timed = first_sessions(sessions, "date", "channelGrouping").join(last, list(HIT_PARENT_KEY)).groupBy(group, "length").agg(F.count("*").alias("n"))
    counted = with_global_position(timed, ["group", "length"])
    mean = F.sum(F.col("length").cast("double") * F.col("n")) / F.sum("n")
    totals = materialize(counted.groupBy("group").agg(F.sum("n").alias("timed"), mean.alias("mean_ms"), F.max("length").alias("max_ms")))
    reached = running_sum(counted, ["group"], "n", "upto").join(totals.select("group", "timed"), "group")
    shares = reached.groupBy("group").agg(
        *(F.min(F.when(100 * F.col("upto") >= p * F.col("timed"), F.col("length"))).alias(c) for p, c in ((50, "median_ms"), (90, "p90_ms")))
    )
    every = sessions.groupBy(group).agg(F.count("*").alias("sessions"))
    return every.join(totals, "group", "left").join(shares, "group", "left").select(
        "group.*", "sessions", F.coalesce("timed", F.lit(0)).cast("bigint").alias("timed"), "mean_ms", "median_ms", "p90_ms", "max_ms"
    )
