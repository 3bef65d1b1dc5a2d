"""Who visits the site: active visitors over time, and the report table for every combination of dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.functions.dates import date_spine
from visitlake.sources.tables import read_table

ACTIVE_DAYS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}
CUBE_DIMENSIONS = ("month", "channelGrouping", "country", "isMobile")


def active_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact numbers of visitors active in the last 1, 7 and 28 days, for every calendar day.

    A visit makes its visitor active until the window has passed or the next
    visit takes over, so each visitor's time is cut into spans that do not
    overlap.  What is shuffled by day are the beginnings and ends of spans,
    added up beforehand, and one running sum over the calendar counts them.
    """
    sessions = read_table(spark, base, "mart_ga_sessions").select("fullVisitorId", "date")
    # One row a day at most for each visitor, however many sessions there are.
    days = sessions.distinct()
    spans = days.withColumn("next", F.lead("date").over(Window.partitionBy("fullVisitorId").orderBy("date")))
    changes = []
    for name, length in ACTIVE_DAYS.items():
        changes.append(F.struct(F.lit(name).alias("name"), F.col("date"), F.lit(1).alias("step")))
        changes.append(F.struct(F.lit(name).alias("name"), F.least("next", F.date_add("date", length)).alias("date"), F.lit(-1).alias("step")))
    steps = spans.select(F.explode(F.array(*changes)).alias("c")).groupBy("c.date")
    steps = steps.agg(*(F.sum(F.when(F.col("c.name") == name, F.col("c.step")).otherwise(0)).alias(name) for name in ACTIVE_DAYS))
    calendar = sessions.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where("lo IS NOT NULL")
    calendar = calendar.select(F.explode(date_spine(F.col("lo"), F.col("hi"))).alias("date"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    counted = calendar.join(steps, "date", "left").select("date", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in ACTIVE_DAYS))
    return counted.withColumn("stickiness", F.when(F.col("active_28d") > 0, F.col("active_1d") / F.col("active_28d")))


def traffic_cube(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, visitors, pageviews and bounce rate for every combination of month, channel, country and device.

    ``level`` names the dimensions of a row, which tells a subtotal from a
    missing value.  Sessions are first reduced to one row for each visitor and
    combination.  Visitors are then counted by themselves at each level, in
    two steps, so that the grand total is spread over all tasks.
    """
    sessions = read_table(spark, base, "mart_ga_sessions").withColumn("month", F.trunc("date", "month"))
    each = sessions.groupBy(*CUBE_DIMENSIONS, "fullVisitorId").agg(
        F.count("*").alias("sessions"), F.sum("pageviews").alias("pageviews"), F.count_if(F.col("bounces") > 0).alias("bounced")
    )
    levels = [chosen for n in range(len(CUBE_DIMENSIONS) + 1) for chosen in combinations(CUBE_DIMENSIONS, n)]
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS)).alias("level")
    visitors = each.groupingSets([["fullVisitorId", *chosen] for chosen in levels], "fullVisitorId", *CUBE_DIMENSIONS)
    visitors = visitors.agg(level, *(F.sum(c).alias(c) for c in ("sessions", "pageviews", "bounced")))
    return (
        visitors.groupBy("level", *CUBE_DIMENSIONS)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("fullVisitorId").alias("visitors"),
            F.coalesce(F.sum("pageviews"), F.lit(0)).alias("pageviews"),
            (F.sum("bounced") / F.sum("sessions")).alias("bounce_rate"),
        )
    )
