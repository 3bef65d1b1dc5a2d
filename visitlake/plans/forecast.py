"""Forecasting which visitors come back."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.operators.materialize import materialize
from visitlake.sources.tables import read_table

AS_OF = dt.date(2024, 7, 31)
AHEAD = 28
ALMOST_CERTAIN = 1e-6


def visitor_history(sessions: DataFrame, day: dt.date) -> DataFrame:
    """What was known of each visitor at the end of ``day``: fullVisitorId, sessions and features."""
    ago = F.datediff(F.lit(day), "date")
    known = sessions.where(ago >= 0).groupBy("fullVisitorId").agg(
        F.count("*").alias("sessions"),
        F.min(ago).alias("last"),
        F.max(ago).alias("first"),
        F.count_if(ago < 7).alias("week"),
        F.count_if(ago < AHEAD).alias("month"),
        F.count_if(ago < 3 * AHEAD).alias("quarter"),
    )
    # How often a visitor comes matters by its order of magnitude.
    measures = [F.log1p(c) for c in ("sessions", "last", "first", "week", "month", "quarter")]
    rate = F.log(F.col("sessions") / (F.col("first") + AHEAD))
    once = (F.col("sessions") == 1).cast("double")
    return known.select("fullVisitorId", "sessions", array_to_vector(F.array(*measures, rate, once)).alias("features"))


def forecast_returns(sessions: DataFrame, as_of: dt.date) -> DataFrame:
    """The probability that each visitor known on ``as_of`` has a session in the 28 days after it.

    The model learns from the same question asked 28 days earlier, whose answer
    is known by now; nothing after ``as_of`` is read.  Without any visitor at
    that time, every forecast is one half.
    """
    known = sessions.where(F.col("date") <= F.lit(as_of)).select("fullVisitorId", "date")
    before = as_of - dt.timedelta(AHEAD)
    came = known.where(F.col("date") > F.lit(before)).select("fullVisitorId").distinct().withColumn("label", F.lit(1.0))
    lessons = materialize(visitor_history(known, before).join(came, "fullVisitorId", "left").fillna(0.0, ["label"]).select("features", "label"))
    now = visitor_history(known, as_of)
    if lessons.isEmpty():
        return now.select("fullVisitorId", "sessions", F.lit(0.5).alias("return_probability"))
    model = LogisticRegression(regParam=1e-4).fit(lessons)
    likely = vector_to_array("probability")[1] if model.numClasses > 1 else F.lit(0.0)
    within = F.greatest(F.lit(ALMOST_CERTAIN), F.least(F.lit(1 - ALMOST_CERTAIN), likely))
    return model.transform(now).select("fullVisitorId", "sessions", within.alias("return_probability"))


def return_propensity(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How likely each visitor is to come back within four weeks of ``as_of``."""
    return forecast_returns(read_table(spark, base, "mart_ga_sessions"), as_of)
