"""Traffic metrics over the marts: channels, pages, devices, geography, trends, cohorts.

Metrics that group by a visitor rely on partial aggregation, so a crawler
holding a large share of sessions is reduced on the map side before any
shuffle.  Windows only run over already-aggregated, calendar-bounded series
(one row per day), over the k rows of a top-k, or over one row per date;
ordering within a session uses a distributed global order instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.functions.dates import epoch_hour_utc, monday_of
from visitlake.operators.dedup import with_global_position
from visitlake.sources.tables import read_table

HIT_VALUE_COLUMNS = ("fullVisitorId", "visitId", "hitNumber", "time", "type", "isInteraction", "pagePath", "pageTitle", "hostname")
PAGE = "PAGE"


def _sessions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mart_ga_sessions")


def distinct_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hit-mart rows counted once per equal nine hit columns (lineage ignored, NULL equals NULL)."""
    return read_table(spark, base, "mart_ga_hits").select(*HIT_VALUE_COLUMNS).dropDuplicates()


def first_session(sessions: DataFrame, *cols: str) -> DataFrame:
    """Per (fullVisitorId, visitId): ``cols`` of its earliest-date session row."""
    best = sessions.groupBy("fullVisitorId", "visitId").agg(F.min(F.struct("date", *cols)).alias("_s"))
    return best.select("fullVisitorId", "visitId", F.col("_s.date").alias("date"), *[F.col(f"_s.{c}").alias(c) for c in cols])


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den)).cast("double")


def _bounce_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("pageviews"), F.lit(0)).cast("bigint").alias("pageviews"),
        F.count_if(F.col("bounces") > 0).alias("bounced"),
    ]


def web_metrics_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, pageviews, bounces and hit interactions per marketing channel."""
    sessions = _sessions(spark, base)
    per_channel = sessions.groupBy("channelGrouping").agg(*_bounce_aggs())
    owner = first_session(sessions, "channelGrouping")
    hits = distinct_hits(spark, base).join(owner, ["fullVisitorId", "visitId"])
    per_hit = hits.groupBy("channelGrouping").agg(
        F.count_if(F.col("isInteraction")).alias("interactions"), F.count(F.lit(1)).alias("hits_joined")
    )
    j = per_channel.alias("s").join(per_hit.alias("h"), F.col("s.channelGrouping").eqNullSafe(F.col("h.channelGrouping")), "left")
    return j.select(
        F.col("s.channelGrouping").alias("channelGrouping"),
        "sessions",
        "pageviews",
        "bounced",
        (F.col("bounced") / F.col("sessions")).cast("double").alias("bounce_rate"),
        F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"),
        F.coalesce("hits_joined", F.lit(0)).cast("bigint").alias("hits_joined"),
    )


def _by_day(col: str) -> Window:
    # One row per calendar day: the frame is a range of days, so absent days
    # are simply not in it.  The series is bounded by the calendar.
    return Window.orderBy(F.unix_date(F.col(col)))


def visit_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily visits with day-over-day change and a trailing seven-day mean."""
    d = read_table(spark, base, "mart_daily_visits").select("visit_date", "total_visits")
    w = _by_day("visit_date")
    prev = F.max("total_visits").over(w.rangeBetween(-1, -1))
    return d.select(
        "visit_date",
        "total_visits",
        (F.col("total_visits") - prev).alias("change"),
        F.avg("total_visits").over(w.rangeBetween(-6, 0)).alias("avg_7d"),
        F.count("total_visits").over(w.rangeBetween(-6, 0)).cast("int").alias("days_7d"),
    )


def session_trend(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per day with change against the previous calendar day and a 7-day mean."""
    daily = _sessions(spark, base).groupBy("date").agg(F.count(F.lit(1)).alias("sessions"))
    w = _by_day("date")
    prev = F.coalesce(F.sum("sessions").over(w.rangeBetween(-1, -1)), F.lit(0))
    return daily.select(
        "date",
        "sessions",
        (F.col("sessions") - prev).cast("bigint").alias("change"),
        (F.sum("sessions").over(w.rangeBetween(-6, 0)) / F.lit(7.0)).alias("avg_7d"),
    )


def daily_visits_vs_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Daily-visits feed against sessions counted in the session mart, per day."""
    visits = read_table(spark, base, "mart_daily_visits").select(F.col("visit_date").alias("date"), "total_visits")
    sessions = _sessions(spark, base).groupBy("date").agg(F.count(F.lit(1)).alias("sessions"))
    j = visits.join(sessions, "date", "full_outer")
    return j.select(
        "date",
        "total_visits",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.when(F.col("total_visits") != 0, F.coalesce("sessions", F.lit(0)) / F.col("total_visits")).cast("double").alias("ratio"),
    )


def visitor_summary(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per visitor id (compared exactly)."""
    return _sessions(spark, base).groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("date").alias("active_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.sum("pageviews"), F.lit(0)).cast("bigint").alias("pageviews"),
        F.max("visitNumber").alias("max_visit_number"),
    )


def _page_hits(spark: SparkSession, base: str) -> DataFrame:
    return distinct_hits(spark, base).where(F.col("type") == PAGE)


def top_pages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` page paths with most page hits; ties by path in code-point order.

    The top k is taken with a distributed ordered limit; only those k rows
    are ranked.
    """
    per_path = (
        _page_hits(spark, base)
        .where(F.col("pagePath").isNotNull())
        .groupBy("pagePath")
        .agg(F.count(F.lit(1)).alias("pageviews"), F.count_distinct("fullVisitorId", "visitId").alias("sessions"))
    )
    top = per_path.orderBy(F.col("pageviews").desc(), F.col("pagePath").asc()).limit(k)
    w = Window.orderBy(F.col("pageviews").desc(), F.col("pagePath").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pagePath", "pageviews", "sessions")


def hit_order() -> Column:
    """Hit order with NULL above every value: (time, hitNumber, pagePath)."""
    c = F.col
    return F.struct(
        c("time").isNull(), c("time"), c("hitNumber").isNull(), c("hitNumber"), c("pagePath").isNull(), c("pagePath")
    )


def landing_pages(spark: SparkSession, base: str) -> DataFrame:
    """Entrance pages with entrances, bounced sessions and bounce rate."""
    owner = first_session(_sessions(spark, base), "bounces")
    entrance = _page_hits(spark, base).groupBy("fullVisitorId", "visitId").agg(F.min(hit_order()).alias("_e"))
    per_session = entrance.join(owner, ["fullVisitorId", "visitId"]).select(F.col("_e.pagePath").alias("pagePath"), "bounces")
    g = per_session.where(F.col("pagePath").isNotNull()).groupBy("pagePath").agg(
        F.count(F.lit(1)).alias("entrances"), F.count_if(F.col("bounces") > 0).alias("bounced")
    )
    return g.select("pagePath", "entrances", "bounced", _ratio("bounced", "entrances").alias("bounce_rate"))


def exit_pages(spark: SparkSession, base: str) -> DataFrame:
    """Last pages viewed in sessions, with exits, page views and exit rate."""
    hits = _page_hits(spark, base)
    exits = (
        hits.groupBy("fullVisitorId", "visitId")
        .agg(F.max(hit_order()).alias("_x"))
        .select(F.col("_x.pagePath").alias("pagePath"))
        .where(F.col("pagePath").isNotNull())
        .groupBy("pagePath")
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    views = hits.where(F.col("pagePath").isNotNull()).groupBy("pagePath").agg(F.count(F.lit(1)).alias("pageviews"))
    return exits.join(views, "pagePath").select("pagePath", "exits", "pageviews", _ratio("exits", "pageviews").alias("exit_rate"))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of moves from one page to the next within sessions.

    Page hits get their position in a global order (session, time, hit
    number, path); a hit's successor is the row at the next position when it
    belongs to the same session.  The join is on the unique position, so a
    session with a huge number of hits does not land in one task.
    """
    hits = _page_hits(spark, base).where(F.col("hitNumber").isNotNull() & F.col("pagePath").isNotNull())
    order = [F.col("fullVisitorId"), F.col("visitId"), F.col("time").asc_nulls_last(), F.col("hitNumber"), F.col("pagePath")]
    pos = with_global_position(hits.select("fullVisitorId", "visitId", "time", "hitNumber", "pagePath"), order)
    cur = pos.select("fullVisitorId", "visitId", F.col("pagePath").alias("from_path"), (F.col("_pos") + 1).alias("_next"))
    nxt = pos.select(
        F.col("fullVisitorId").alias("_fv"), F.col("visitId").alias("_vid"), F.col("pagePath").alias("to_path"), F.col("_pos").alias("_next")
    )
    pairs = cur.join(nxt, "_next").where((F.col("fullVisitorId") == F.col("_fv")) & (F.col("visitId") == F.col("_vid")))
    return pairs.groupBy("from_path", "to_path").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("fullVisitorId", "visitId").alias("sessions")
    )


def channel_mix_daily(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's share of the day's sessions."""
    g = _sessions(spark, base).groupBy("date", "channelGrouping").agg(F.count(F.lit(1)).alias("sessions"))
    day_total = F.sum("sessions").over(Window.partitionBy("date"))
    return g.select("date", "channelGrouping", "sessions", (F.col("sessions") / day_total).cast("double").alias("share"))


def device_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, pageviews and bounce rate by browser, operating system and mobile flag."""
    g = _sessions(spark, base).groupBy("browser", "operatingSystem", "isMobile").agg(*_bounce_aggs())
    return g.withColumn("bounce_rate", (F.col("bounced") / F.col("sessions")).cast("double"))


def geo_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and distinct visitors by continent, country and city."""
    return _sessions(spark, base).groupBy("continent", "country", "city").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("fullVisitorId").alias("visitors")
    )


def hit_type_daily(spark: SparkSession, base: str) -> DataFrame:
    """Hits per day and type, with interactive hits; a hit's day is its earliest session's."""
    owner = first_session(_sessions(spark, base))
    hits = distinct_hits(spark, base).join(owner, ["fullVisitorId", "visitId"])
    return hits.groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("isInteraction")).alias("interactive")
    )


def _with_share(g: DataFrame) -> DataFrame:
    # g has one row per group value; the total is a window over those rows.
    return g.withColumn("share", (F.col("sessions") / F.sum("sessions").over(Window.partitionBy())).cast("double"))


def hits_per_session_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Sessions by their reported number of hits."""
    return _with_share(_sessions(spark, base).groupBy("hits").agg(F.count(F.lit(1)).alias("sessions")))


def new_vs_returning_daily(spark: SparkSession, base: str) -> DataFrame:
    """New (newVisits = 1) and returning sessions per day."""
    g = _sessions(spark, base).groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("newVisits") == 1).alias("new_sessions")
    )
    return g.select(
        "date",
        "sessions",
        "new_sessions",
        (F.col("sessions") - F.col("new_sessions")).alias("returning_sessions"),
        (F.col("new_sessions") / F.col("sessions")).cast("double").alias("new_share"),
    )


def heavy_visitors(spark: SparkSession, base: str, min_sessions: int = 20) -> DataFrame:
    """Visitor-days with at least ``min_sessions`` sessions (crawlers, monitors)."""
    g = _sessions(spark, base).groupBy("fullVisitorId", "date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(epoch_hour_utc(F.col("visitStartTime"))).alias("distinct_hours"),
        F.count_if(F.col("hits") == 1).alias("single_hit"),
    )
    return g.where(F.col("sessions") >= min_sessions)


def hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and visitors by UTC hour of the session start."""
    s = _sessions(spark, base).withColumn("hour", epoch_hour_utc(F.col("visitStartTime")))
    g = s.groupBy("hour").agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("fullVisitorId").alias("visitors"))
    return _with_share(g).select("hour", "sessions", "visitors", "share")


def referral_sources(spark: SparkSession, base: str) -> DataFrame:
    """Referral sessions and pageviews by source and referral path."""
    s = _sessions(spark, base).where(F.col("medium") == "referral")
    return s.groupBy("source", "referralPath").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("pageviews"), F.lit(0)).cast("bigint").alias("pageviews")
    )


def visit_number_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and visitors reaching each visit number."""
    return _sessions(spark, base).groupBy("visitNumber").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("fullVisitorId").alias("visitors")
    )


def visitor_return_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cohorts by first week seen, and how many return in each later week.

    Sessions are first reduced to distinct (visitor, week) pairs, so a visitor
    with a huge number of sessions contributes one row per active week to the
    join that follows.
    """
    weeks = _sessions(spark, base).select("fullVisitorId", monday_of(F.col("date")).alias("week")).where(
        F.col("week").isNotNull()
    ).distinct()
    first = weeks.groupBy("fullVisitorId").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(first, "fullVisitorId").select(
        "fullVisitorId", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    per_cell = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("visitors"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per_cell.join(sizes, "cohort_week").select("cohort_week", "week_offset", "visitors", "cohort_size")


# ------------------------------------------------------------ approximate
def approx_distinct_visitors_daily(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Sessions per day and a HyperLogLog++ estimate of distinct visitors.

    With ``rsd`` = 1 % the allowed 5 % error is five standard errors; the
    estimate is capped by the exact session count.
    """
    g = _sessions(spark, base).groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"), F.approx_count_distinct("fullVisitorId", rsd).alias("_v")
    )
    return g.select("date", "sessions", F.least("_v", "sessions").cast("bigint").alias("visitors"))


def approx_pageview_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of pageviews per channel.

    ``percentile_approx`` returns values of the group, with a rank error of
    at most n / ``accuracy``.
    """
    q = F.percentile_approx("pageviews", [0.5, 0.9, 0.99], accuracy)
    g = _sessions(spark, base).groupBy("channelGrouping").agg(F.count("pageviews").alias("n"), q.alias("_q"))
    return g.select(
        "channelGrouping",
        F.col("n").cast("bigint").alias("n"),
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_top_pages(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Page paths holding at least ``support`` of all page hits, with their counts.

    Counts are combined per path on the map side, so only one partial count
    per path and task is shuffled; the counts are exact, which is within any
    error bound.
    """
    hits = read_table(spark, base, "mart_ga_hits").where((F.col("type") == PAGE) & F.col("pagePath").isNotNull())
    per_path = hits.groupBy("pagePath").agg(F.count(F.lit(1)).alias("pageviews"))
    total = per_path.agg(F.sum("pageviews").alias("_n"))
    return per_path.crossJoin(F.broadcast(total)).where(F.col("pageviews") >= F.lit(support) * F.col("_n")).select(
        "pagePath", "pageviews"
    )
