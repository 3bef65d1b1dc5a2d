"""Data-quality checks: nulls, duplicate keys, conversion losses, value rules,
orphans, freshness, lineage and stage/reject balance.

Each check is one distributed aggregation (or an anti-join) producing a small
report; counts are ``count_if`` aggregates so each table is read once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.entities import (
    DAILY_FIELDS,
    HIT_COLUMNS,
    HIT_KEY,
    KNOWN_ENDPOINTS,
    LINEAGE,
    NEWEST_FIRST,
    REASON_DAILY,
    SESSION_FIELDS,
    SESSION_KEY,
)
from visitlake.functions.casts import NOT_SET, PLACEHOLDER, to_compact_date
from visitlake.functions.dates import utc_date
from visitlake.functions.json import json_array, json_text
from visitlake.operators import flatten as fl
from visitlake.operators import stage as st
from visitlake.operators.flatten import typed, with_parsed
from visitlake.operators.materialize import materialize
from visitlake.plans import batch
from visitlake.sources.tables import read_table


def _rows_of(pairs: Sequence[tuple[str, Column]], names: tuple[str, str]) -> Column:
    """Explode (label, value) pairs of one aggregated row into rows."""
    return F.explode(F.array(*[F.struct(F.lit(k).alias(names[0]), v.alias(names[1])) for k, v in pairs]))


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, violations, total) for NULLs in ``cols``."""
    agg = df.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(
        F.lit(table).alias("table_name"),
        _rows_of([(c, F.col(c)) for c in cols], ("column_name", "violations")).alias("_r"),
        "total",
    ).select("table_name", "_r.column_name", F.col("_r.violations").cast("bigint").alias("violations"), F.col("total").cast("bigint").alias("total"))


def dq_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULLs in the columns the marts and the daily stage require."""
    return (
        null_counts(read_table(spark, base, "mart_ga_sessions"), "mart_ga_sessions", ["fullVisitorId", "date", "visitId"])
        .unionByName(null_counts(read_table(spark, base, "mart_ga_hits"), "mart_ga_hits", list(HIT_KEY)))
        .unionByName(null_counts(read_table(spark, base, "mart_daily_visits"), "mart_daily_visits", ["visit_date", "total_visits"]))
        .unionByName(null_counts(batch.stage_daily_visits(spark, base), "stg_daily_visits", ["visit_date", "total_visits"]))
    )


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Key values held by more than one row, with how many (``n``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def dq_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """(fullVisitorId, visitId) pairs held by two or more staged sessions."""
    keys = st.staged_session_keys(batch.flatten_sessions(spark, base))
    g = keys.groupBy("fullVisitorId", "visitId").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return g.where(F.col("n") >= 2)


_TYPE_LOSS_SESSION = ("date", "visitId", "visitNumber", "visitStartTime", "isMobile", "pageviews", "hits", "bounces", "newVisits")


def _loss_rows(raw: DataFrame, table: str, fields) -> DataFrame:
    parsed = with_parsed(raw, [])
    cols = []
    for f in fields:
        cols += [json_text("_v", f.path).alias(f"t_{f.name}"), typed(f).alias(f"v_{f.name}")]
    p = parsed.select(*cols)
    agg = p.agg(
        *[F.count_if(F.col(f"t_{f.name}").isNotNull()).alias(f"p_{f.name}") for f in fields],
        *[F.count_if(F.col(f"t_{f.name}").isNotNull() & F.col(f"v_{f.name}").isNull()).alias(f"l_{f.name}") for f in fields],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f"p_{f.name}").alias("present"), F.col(f"l_{f.name}").alias("lost"))
                for f in fields
            ]
        )
    )
    return agg.select(F.lit(table).alias("table_name"), rows.alias("_r")).select(
        "table_name", "_r.column_name", F.col("_r.present").cast("bigint").alias("present"), F.col("_r.lost").cast("bigint").alias("lost")
    )


def dq_type_losses(spark: SparkSession, base: str) -> DataFrame:
    """Values present in the raw JSON that turn NULL on typing, per typed column.

    The geo placeholder is not a loss: only non-geo typed columns are checked.
    """
    sess = [f for f in SESSION_FIELDS if f.name in _TYPE_LOSS_SESSION]
    return _loss_rows(read_table(spark, base, "raw_ga_sessions"), "raw_ga_sessions", sess).unionByName(
        _loss_rows(read_table(spark, base, "raw_daily_visits"), "raw_daily_visits", DAILY_FIELDS)
    )


def _rule_rows(df: DataFrame, table: str, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """rules: (name, value, passes).  NULL values pass and are not checked."""
    agg = df.agg(
        *[F.count_if(v.isNotNull() & ~ok).alias(f"v{i}") for i, (_, v, ok) in enumerate(rules)],
        *[F.count_if(v.isNotNull()).alias(f"c{i}") for i, (_, v, _) in enumerate(rules)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("rule"), F.col(f"v{i}").alias("violations"), F.col(f"c{i}").alias("checked"))
                for i, (n, _, _) in enumerate(rules)
            ]
        )
    )
    return agg.select(F.lit(table).alias("table_name"), rows.alias("_r")).select(
        "table_name", "_r.rule", F.col("_r.violations").cast("bigint").alias("violations"), F.col("_r.checked").cast("bigint").alias("checked")
    )


def dq_value_rules(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows breaking the value rules: non-negative counts, positive ids, known endpoints."""
    c = F.col
    known = c("source_endpoint").isin(*KNOWN_ENDPOINTS)
    session_rules = [
        *[(f"{n}_non_negative", c(n), c(n) >= 0) for n in ("pageviews", "hits", "bounces", "newVisits", "visitNumber")],
        ("visitId_positive", c("visitId"), c("visitId") > 0),
        ("fullVisitorId_not_empty", c("fullVisitorId"), c("fullVisitorId") != ""),
        ("source_endpoint_known", c("source_endpoint"), known),
    ]
    daily_rules = [
        ("total_visits_non_negative", c("total_visits"), c("total_visits") >= 0),
        ("source_endpoint_known", c("source_endpoint"), known),
    ]
    return _rule_rows(batch.stage_sessions(spark, base), "stg_ga_sessions", session_rules).unionByName(
        _rule_rows(batch.stage_daily_visits(spark, base), "stg_daily_visits", daily_rules)
    )


def orphan_hits(spark: SparkSession, base: str) -> DataFrame:
    """Staged hits whose (fullVisitorId, visitId) has no staged session."""
    flat_sessions, flat_hits = fl.flatten_sessions_and_hits(read_table(spark, base, "raw_ga_sessions"))
    parents = st.staged_session_keys(flat_sessions).select("fullVisitorId", "visitId")
    return st.stage_hits_from_flat(flat_hits).join(parents, ["fullVisitorId", "visitId"], "left_anti")


def mart_orphan_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hit-mart rows whose (fullVisitorId, visitId) has no session-mart row."""
    parents = read_table(spark, base, "mart_ga_sessions").select("fullVisitorId", "visitId")
    hits = read_table(spark, base, "mart_ga_hits")
    return hits.join(parents, ["fullVisitorId", "visitId"], "left_anti").select(*HIT_COLUMNS, *LINEAGE)


def freshness_by_endpoint(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Latest load of each feed and its age in whole seconds at ``as_of`` (default: now, UTC)."""
    raw = read_table(spark, base, "raw_ga_sessions").select("source_endpoint", "load_timestamp").unionByName(
        read_table(spark, base, "raw_daily_visits").select("source_endpoint", "load_timestamp")
    )
    if as_of is None:
        ref = F.current_timestamp()
    else:
        instant = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
        if instant.tzinfo is None:
            instant = instant.replace(tzinfo=dt.timezone.utc)
        ref = F.lit(instant)
    g = raw.groupBy("source_endpoint").agg(F.count(F.lit(1)).alias("rows"), F.max("load_timestamp").alias("latest_load"))
    age = F.floor((F.unix_micros(ref) - F.unix_micros("latest_load")) / F.lit(1_000_000))
    return g.select("source_endpoint", "rows", "latest_load", age.cast("bigint").alias("age_seconds"))


def _session_tags(flat: DataFrame) -> DataFrame:
    """record_id, lineage and outcome ('staged' or the reject reason) of raw sessions."""
    kept = st.newest_record_ids(flat).withColumn("_kept", F.lit(True))
    tagged = flat.join(kept, "record_id", "left")
    outcome = F.when(F.col("_kept"), F.lit("staged")).otherwise(
        F.when(~st.all_not_null(SESSION_KEY), F.lit("Missing PK field")).otherwise(F.lit("Duplicate PK"))
    )
    return tagged.select("record_id", "source_endpoint", "load_timestamp", outcome.alias("outcome"))


def _parent_ok() -> Column:
    return F.col("fullVisitorId").isNotNull() & F.col("visitId").isNotNull()


def lineage_trace(spark: SparkSession, base: str) -> DataFrame:
    """Where every raw record went: staged, or rejected and why; with its hit counts."""
    flat_s, flat_h = fl.flatten_sessions_and_hits(read_table(spark, base, "raw_ga_sessions"))
    sessions = _session_tags(flat_s)
    hits = flat_h.groupBy("record_id").agg(
        F.count_if(_parent_ok()).alias("hits_staged"),
        F.count_if(~_parent_ok()).alias("hits_rejected"),
    )
    s = sessions.join(hits, "record_id", "left").select(
        "record_id",
        "source_endpoint",
        "load_timestamp",
        "outcome",
        F.coalesce("hits_staged", F.lit(0)).cast("bigint").alias("hits_staged"),
        F.coalesce("hits_rejected", F.lit(0)).cast("bigint").alias("hits_rejected"),
    )
    daily = fl.flatten_daily_visits(read_table(spark, base, "raw_daily_visits")).select(
        "record_id",
        "source_endpoint",
        "load_timestamp",
        F.when(F.col("visit_date").isNotNull(), F.lit("staged")).otherwise(F.lit(REASON_DAILY)).alias("outcome"),
        F.lit(0).cast("bigint").alias("hits_staged"),
        F.lit(0).cast("bigint").alias("hits_rejected"),
    )
    return s.unionByName(daily)


def _balance(entity: str, inputs: DataFrame, staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """Counts of the inputs and of both sides, and whether each input is on exactly one side.

    Both sides are read once: their rows are counted by record, and a record with rows on both is out of balance.
    """
    sides = staged.select("record_id", F.lit(True).alias("_staged")).unionAll(rejected.select("record_id", F.lit(False)))
    records = sides.groupBy("record_id").agg(F.count_if("_staged").alias("_s"), F.count_if(~F.col("_staged")).alias("_r"))
    on_both = F.col("record_id").isNotNull() & (F.col("_s") > 0) & (F.col("_r") > 0)
    totals = records.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).alias("staged"),
        F.coalesce(F.sum("_r"), F.lit(0)).alias("rejected"),
        F.count_if(on_both).alias("both"),
    )
    return inputs.agg(F.count(F.lit(1)).alias("input")).crossJoin(totals).select(
        F.lit(entity).alias("entity"),
        "input",
        "staged",
        "rejected",
        ((F.col("input") == F.col("staged") + F.col("rejected")) & (F.col("both") == 0)).alias("balanced"),
    )


def raw_stage_reject_balance(spark: SparkSession, base: str) -> DataFrame:
    """Every raw record and unnested hit lands in exactly one of stage or reject.

    The cross joins combine single-row aggregates only.  The hits of every
    record are numbered from 0, so records that share an id and have hits on
    both sides have the same hit on both.
    """
    raw_d = read_table(spark, base, "raw_daily_visits")
    raw_s = read_table(spark, base, "raw_ga_sessions")
    flat_d = materialize(fl.flatten_daily_visits(raw_d))
    flat_s, flat_h = fl.flatten_sessions_and_hits(raw_s)
    staged_s = st.stage_sessions_from_flat(flat_s, ["record_id"])
    return (
        _balance("daily_visits", raw_d, st.stage_daily_from_flat(flat_d), st.reject_daily_from_flat(flat_d))
        .unionByName(_balance("sessions", raw_s, staged_s, st.reject_sessions_from_flat(flat_s)))
        .unionByName(
            _balance("hits", flat_h, flat_h.where(st.hit_parent_present(flat_h)), flat_h.where(~st.hit_parent_present(flat_h)))
        )
    )


_COMPARED = [f.name for f in SESSION_FIELDS if f.name not in SESSION_KEY]


def duplicate_session_report(spark: SparkSession, base: str) -> DataFrame:
    """Session keys fetched more than once: copies, loads, disagreement, survivor."""
    keyed = st.session_keys_present(batch.flatten_sessions(spark, base))
    values = F.struct(*[F.col(c) for c in _COMPARED])
    g = keyed.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("load_timestamp").alias("loads"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
        F.max(F.struct(*[F.col(c) for c in NEWEST_FIRST])).alias("_newest"),
    )
    return g.where(F.col("copies") >= 2).select(
        *SESSION_KEY,
        "copies",
        "loads",
        "first_load",
        "last_load",
        (~(F.col("_lo") == F.col("_hi"))).alias("values_differ"),
        F.col("_newest.record_id").alias("kept_record_id"),
    )


_AUDITED = ("continent", "country", "region", "city", "channelGrouping", "browser", "operatingSystem", "medium", "source", "referralPath")


def _near(c: Column) -> Column:
    """Text with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def placeholder_audit(spark: SparkSession, base: str) -> DataFrame:
    """Placeholder and not-set texts per session text column, before nulling."""
    fields = [f for f in SESSION_FIELDS if f.name in _AUDITED]
    parsed = with_parsed(read_table(spark, base, "raw_ga_sessions"), [])
    texts = parsed.select(*[json_text("_v", f.path).alias(f.name) for f in fields])
    aggs = []
    for f in fields:
        c = F.col(f.name)
        aggs += [
            F.count_if(c == PLACEHOLDER).alias(f"e_{f.name}"),
            F.count_if((c != PLACEHOLDER) & (_near(c) == PLACEHOLDER)).alias(f"v_{f.name}"),
            F.count_if(c == NOT_SET).alias(f"n_{f.name}"),
            F.count_if(c.isNull()).alias(f"z_{f.name}"),
        ]
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"e_{f.name}").cast("bigint").alias("exact"),
                    F.col(f"v_{f.name}").cast("bigint").alias("variant"),
                    F.col(f"n_{f.name}").cast("bigint").alias("not_set"),
                    F.col(f"z_{f.name}").cast("bigint").alias("nulls"),
                )
                for f in fields
            ]
        )
    )
    return texts.agg(*aggs).select(rows.alias("_r")).select("_r.*")


def hit_count_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Staged sessions whose reported hit total is missing or below their sample size."""
    parsed = fl.session_fields_with_variant(read_table(spark, base, "raw_ga_sessions"))
    flat = parsed.withColumn("sampled", F.coalesce(F.size(json_array(F.col("_v"), "$.hits_sample")), F.lit(0)).cast("bigint")).drop("_v")
    kept = st.newest_sessions(flat.select(*SESSION_KEY, *NEWEST_FIRST, "hits", "sampled"))
    return kept.where(F.col("hits").isNull() | (F.col("sampled") > F.col("hits"))).select(*SESSION_KEY, "hits", "sampled")


def source_date_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Raw sessions whose requested day differs from their own date, or lack a date."""
    parsed = with_parsed(read_table(spark, base, "raw_ga_sessions"), ["record_id"])
    p = parsed.select(
        "record_id",
        typed(next(f for f in SESSION_FIELDS if f.name == "date")),
        to_compact_date(json_text("_v", "$._source_date")).alias("source_date"),
    )
    return p.where(F.col("source_date").isNotNull() & (F.col("date").isNull() | (F.col("date") != F.col("source_date")))).select(
        "record_id", "date", "source_date", F.datediff("source_date", "date").cast("int").alias("days_apart")
    )


def late_arrivals(spark: SparkSession, base: str, max_lag_days: int = 7) -> DataFrame:
    """Staged sessions loaded more than ``max_lag_days`` after their date (UTC days)."""
    staged = st.newest_sessions(batch.flatten_sessions(spark, base).select(*SESSION_KEY, *NEWEST_FIRST))
    lag = F.datediff(utc_date(F.col("load_timestamp")), F.col("date")).cast("int")
    return staged.select(*SESSION_KEY, "load_timestamp", lag.alias("lag_days")).where(F.col("lag_days") > max_lag_days)


_HIT_VALUE_COLS = ("fullVisitorId", "visitId", "time", "type", "isInteraction", "pagePath", "pageTitle", "hostname")


def null_hitnumber_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Hits without a hit number held several times by the hit mart."""
    hits = read_table(spark, base, "mart_ga_hits").where(F.col("hitNumber").isNull())
    g = hits.groupBy(*_HIT_VALUE_COLS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("load_timestamp").alias("first_load"), F.max("load_timestamp").alias("last_load")
    )
    return g.where(F.col("copies") >= 2)


def reject_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    """Reject history per reason: rows, distinct records, exact repeats, time span."""
    rej = read_table(spark, base, "reject_ga_sessions")
    per_row = rej.groupBy(*rej.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeats = per_row.groupBy("reject_reason").agg((F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"))
    main = rej.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
    )
    return main.join(repeats, "reject_reason").select(
        "reject_reason", "rows", "records", F.col("repeated_rows").cast("bigint").alias("repeated_rows"), "first_load", "last_load"
    )


def hit_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Staged hit keys whose hits come from parents of two or more dates."""
    flat = fl.flatten_hits(read_table(spark, base, "raw_ga_sessions"), parent_date=True)
    keyed = flat.where(st.hit_parent_present(flat) & F.col("hitNumber").isNotNull())
    g = keyed.groupBy(*HIT_KEY).agg(
        F.count_distinct("date").alias("dates"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_id").alias("records"),
    )
    return g.where(F.col("dates") >= 2)


def daily_visits_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How often each day's total was loaded and revised across runs."""
    flat = fl.flatten_daily_visits(read_table(spark, base, "raw_daily_visits"))
    staged = flat.where(F.col("visit_date").isNotNull())
    g = staged.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct("total_visits").alias("values"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.max(F.struct(*[F.col(c) for c in NEWEST_FIRST], F.col("total_visits"))).alias("_newest"),
    )
    return g.select(
        "visit_date",
        "loads",
        "values",
        "first_load",
        "last_load",
        F.col("_newest.total_visits").alias("latest_total"),
        (F.col("values") > 1).alias("revised"),
    )


def strict_stage_failures(spark: SparkSession, base: str) -> DataFrame:
    """Raw records that would stop a strict run of the daily, session or hit stage, with the offending value."""
    daily = batch.strict_failures(read_table(spark, base, "raw_daily_visits"), "stg_daily_visits")
    return daily.unionAll(batch.strict_failures(read_table(spark, base, "raw_ga_sessions"), "stg_ga_sessions", "stg_ga_hits"))


def mart_partition_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rows and sessions of each date of the session and hit marts, and how far a date is from the mean.

    Hits take the date of their session, or none.  Rows are counted by session
    before anything is joined, so a session with very many hits is one row.
    """
    sessions = read_table(spark, base, "mart_ga_sessions")
    keys = ["fullVisitorId", "visitId"]
    days = sessions.groupBy(*keys).agg(F.min("date").alias("date"))
    in_sessions = sessions.groupBy(*keys, "date").agg(F.count("*").alias("n"))
    in_hits = read_table(spark, base, "mart_ga_hits").groupBy(*keys).agg(F.count("*").alias("n")).join(days, keys, "left")
    counted = in_sessions.select(F.lit("mart_ga_sessions").alias("table_name"), "date", "n")
    counted = counted.unionAll(in_hits.select(F.lit("mart_ga_hits"), "date", "n"))
    stats = counted.groupBy("table_name", "date").agg(F.sum("n").alias("rows"), F.count("*").alias("sessions"))
    # One row for each date.
    mean = F.avg("rows").over(Window.partitionBy("table_name"))
    return stats.withColumn("skew", F.col("rows") / mean)
