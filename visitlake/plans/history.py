"""What changed over time: the versions of each session, and the days that the marts lack."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.entities import HIT_PARENT_KEY, NEWEST_FIRST, SESSION_COLUMNS, SESSION_KEY
from visitlake.functions.dates import date_spine
from visitlake.operators.dedup import with_global_position
from visitlake.operators.ordered import with_neighbour
from visitlake.operators.stage import session_keys_present
from visitlake.plans.batch import flatten_sessions
from visitlake.sources.tables import read_table


def session_versions(flat: DataFrame) -> DataFrame:
    """The states that each session went through, from its flattened loads.

    Loads are put in one order by key and load order over all tasks.  A load
    that differs from the one before it begins a version, which lasts until the
    next beginning, so a session with very many loads is spread like any other.
    """
    loads = session_keys_present(flat).select(*SESSION_COLUMNS, *NEWEST_FIRST)
    ordered = with_global_position(loads, [*SESSION_KEY, *NEWEST_FIRST])
    compared = with_neighbour(ordered, -1, SESSION_COLUMNS, "_before")
    begins = ~F.struct(*SESSION_COLUMNS).eqNullSafe(F.col("_before"))
    starts = compared.where(begins).select(*SESSION_COLUMNS, F.col("load_timestamp").alias("valid_from"), F.col("_pos").alias("_at"))
    starts = with_global_position(starts, ["_at"])
    first = starts.groupBy(*SESSION_KEY).agg(F.min("_pos").alias("_first"))
    follows = reduce(lambda a, b: a & b, (F.col(f"_next.{k}") == F.col(k) for k in SESSION_KEY))
    end = F.coalesce(F.col("_next._at"), F.lit(ordered.count()))
    return with_neighbour(starts, 1, [*SESSION_KEY, "valid_from", "_at"], "_next").join(first, list(SESSION_KEY)).select(
        *SESSION_COLUMNS,
        (F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("version"),
        "valid_from",
        F.when(follows, F.col("_next.valid_from")).alias("valid_to"),
        (end - F.col("_at")).cast("bigint").alias("loads"),
    )


def session_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every past state of each session with the time that it was valid; the current one has no ``valid_to``."""
    return session_versions(flatten_sessions(spark, base))


def backfill_gaps(spark: SparkSession, base: str) -> DataFrame:
    """The date ranges that each mart lacks, between the first and the last day known to any of them.

    Marts are reduced to their days first, so what is ordered is a calendar.
    """
    daily = read_table(spark, base, "mart_daily_visits")
    sessions = read_table(spark, base, "mart_ga_sessions")
    hits = read_table(spark, base, "mart_ga_hits").select(*HIT_PARENT_KEY)
    visits = sessions.groupBy(*HIT_PARENT_KEY).agg(F.min("date").alias("day"))
    present = {
        "mart_daily_visits": daily.where(F.col("total_visits").isNotNull()).select(F.col("visit_date").alias("day")),
        "mart_ga_sessions": sessions.select(F.col("date").alias("day")),
        "mart_ga_hits": visits.join(hits, list(HIT_PARENT_KEY), "left_semi").select("day"),
    }
    days = [rows.distinct().select(F.lit(name).alias("table_name"), "day") for name, rows in present.items()]
    span = daily.select(F.col("visit_date").alias("day")).unionAll(present["mart_ga_sessions"]).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    names = F.explode(F.array(*map(F.lit, present))).alias("table_name")
    calendar = span.select(names, date_spine(F.col("lo"), F.col("hi")).alias("days")).select("table_name", F.explode("days").alias("day"))
    missing = calendar.join(days[0].unionAll(days[1]).unionAll(days[2]), ["table_name", "day"], "left_anti")
    # Days without a gap between them lie equally far from their own number.
    number = F.row_number().over(Window.partitionBy("table_name").orderBy("day"))
    return (
        missing.withColumn("run", F.date_sub("day", number))
        .groupBy("table_name", "run")
        .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count("*").alias("days"))
        .drop("run")
    )
