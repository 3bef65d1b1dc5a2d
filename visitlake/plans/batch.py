"""Raw to stage, rejects and marts: the batch jobs of the three entities.

Every function here takes a SparkSession and the folder holding the layer
tables and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.entities import (
    DAILY_KEY,
    HIT_COLUMNS,
    HIT_KEY,
    HITS_ARRAY,
    LINEAGE,
    NEWEST_FIRST,
    SESSION_COLUMNS,
    SESSION_KEY,
    SESSIONS_ENDPOINT,
)
from visitlake.functions.casts import to_compact_date, to_int_rule, to_iso_date
from visitlake.functions.json import json_array, json_text, parse_json
from visitlake.operators import flatten as fl
from visitlake.operators import stage as st
from visitlake.operators.dedup import copies_and_rank_spread, latest_per_key
from visitlake.operators.materialize import materialize
from visitlake.operators.merge import upsert
from visitlake.sources.tables import read_table

SESSION_MART_COLUMNS = [*SESSION_COLUMNS, *LINEAGE]
HIT_MART_COLUMNS = [*HIT_COLUMNS, *LINEAGE]

# Visit ids may name any day, so the days of a batch are counted before they are broadcast.
BROADCAST_DAYS = 1_000_000


# ---------------------------------------------------------------- sessions
def flatten_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every raw session record typed into the 20 session columns plus lineage."""
    return fl.flatten_sessions(read_table(spark, base, "raw_ga_sessions"))


class StrictModeError(ValueError):
    """A value present in the feed could not be typed and strict mode is on."""


# The column whose text must type before a strict run goes on, by stage.
STRICT_COLUMNS = {"stg_daily_visits": "visit_date", "stg_ga_sessions": "date", "stg_ga_hits": "visitId"}


def strict_failures(raw: DataFrame, *stages: str) -> DataFrame:
    """Raw records that stop a strict run of ``stages``: stage, record_id, column_name and the offending value.

    Each record is parsed once.  A visit id stops the hits only where the record has hits and names a visitor.
    """
    fields = {f.name: f for f in (*fl.SESSION_FIELDS, *fl.DAILY_FIELDS)}
    cases = []
    for stage in stages:
        field = fields[STRICT_COLUMNS[stage]]
        value = json_text("_v", field.path)
        stops = value.isNotNull() & fl.typed(field).isNull()
        if stage == "stg_ga_hits":
            stops &= json_text("_v", fields["fullVisitorId"].path).isNotNull() & (F.size(json_array("_v", HITS_ARRAY)) > 0)
        case = F.struct(F.lit(stage).alias("stage"), F.lit(field.name).alias("column_name"), value.alias("value"))
        cases.append(F.when(stops, case))
    found = fl.with_parsed(raw, ["record_id"]).select("record_id", F.explode(F.array_compact(F.array(*cases))).alias("f"))
    return found.select("f.stage", "record_id", "f.column_name", "f.value")


def require_strict(raw: DataFrame, stage: str) -> None:
    """Stop a strict run before anything is written, where a value that is present does not type.

    By default such records are quarantined instead.
    """
    found = strict_failures(raw, stage).first()
    if found:
        raise StrictModeError(f"{stage}: record {found.record_id} has {found.column_name} {found.value!r}")


def stage_sessions(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Validated, deduplicated sessions: one row per key, newest load wins.

    With ``strict`` a malformed date raises instead of sending the row to the
    rejects.
    """
    if strict:
        require_strict(read_table(spark, base, "raw_ga_sessions"), "stg_ga_sessions")
    return st.stage_sessions_from_flat(flatten_sessions(spark, base))


def reject_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Raw session rows refused by the stage, with the first rule they break.

    The flattened batch feeds both the newest-copy aggregation and the
    tagging join, so it is computed once.
    """
    return st.reject_sessions_from_flat(materialize(flatten_sessions(spark, base)))


def rank_session_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Copies of each session key ranked newest first (rank 1 survives).

    Ranks come from a global order rather than a window per key, so a key
    with a huge number of copies is still ranked by many tasks.
    """
    keyed = st.session_keys_present(flatten_sessions(spark, base)).select(
        "record_id", *SESSION_KEY, "load_timestamp", "ingest_seq"
    )
    ranked = copies_and_rank_spread(keyed, SESSION_KEY, NEWEST_FIRST)
    return ranked.select(
        "record_id", *SESSION_KEY, "load_timestamp", "ingest_seq", F.col("copies").cast("bigint"), F.col("rank").cast("int")
    )


def session_custom_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Custom dimension (index, value) rows of each staged session.

    The dimension array rides along, as JSON text, through the choice of the
    newest copy of each session, so the raw batch is parsed once.
    """
    parsed = fl.session_fields_with_variant(read_table(spark, base, "raw_ga_sessions"))
    flat = parsed.withColumn("_dims", F.to_json(json_array(F.col("_v"), "$.customDimensions"))).drop("_v")
    kept = st.newest_sessions(flat.select(*SESSION_KEY, *NEWEST_FIRST, "_dims"))
    dims = kept.select(
        *SESSION_KEY,
        F.posexplode(json_array(parse_json(F.col("_dims")), "$")).alias("position", "_d"),
    )
    return dims.select(
        *SESSION_KEY,
        F.col("position").cast("bigint").alias("position"),
        to_int_rule(json_text("_d", "$.index")).alias("index"),
        json_text("_d", "$.value").alias("value"),
    )


# -------------------------------------------------------------------- hits
def _flat_hits(spark: SparkSession, base: str) -> DataFrame:
    return fl.flatten_hits(read_table(spark, base, "raw_ga_sessions"))


def flatten_hits(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per hits_sample element with the parent's keys and lineage."""
    return _flat_hits(spark, base).select(*HIT_COLUMNS, "position", *LINEAGE)


def stage_hits(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Hits of sessions with a visitor id and a valid visit id; not deduplicated.

    With ``strict`` a malformed visit id raises instead of sending the
    session's hits to the rejects.
    """
    if strict:
        require_strict(read_table(spark, base, "raw_ga_sessions"), "stg_ga_hits")
    return st.stage_hits_from_flat(_flat_hits(spark, base))


def reject_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hits whose parent session lacks a visitor id or a valid visit id."""
    return st.reject_hits_from_flat(_flat_hits(spark, base))


# ------------------------------------------------------------ daily visits
def _flat_daily(spark: SparkSession, base: str) -> DataFrame:
    return fl.flatten_daily_visits(read_table(spark, base, "raw_daily_visits"))


def stage_daily_visits(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Daily-visits rows whose visit_date parses, typed; every load is kept.

    With ``strict`` a visit_date that is present but malformed raises.
    """
    if strict:
        require_strict(read_table(spark, base, "raw_daily_visits"), "stg_daily_visits")
    return st.stage_daily_from_flat(_flat_daily(spark, base))


def reject_daily_visits(spark: SparkSession, base: str) -> DataFrame:
    """Daily-visits rows with a missing or malformed visit_date."""
    return st.reject_daily_from_flat(_flat_daily(spark, base))


# ------------------------------------------------------------------ merges
def session_merge_source(flat: DataFrame) -> DataFrame:
    return st.stage_sessions_from_flat(flat)


def hit_merge_source(flat_hits: DataFrame) -> DataFrame:
    """Staged hits as a merge source, as if each load were merged in load order.

    Keyed hits keep only the newest parent (load time, ingest_seq, record_id,
    then the later array position); hits with a NULL hitNumber never match
    and are all kept.
    """
    staged = flat_hits.where(st.hit_parent_present(flat_hits))
    keyed = staged.where(F.col("hitNumber").isNotNull())
    unkeyed = staged.where(F.col("hitNumber").isNull())
    newest = latest_per_key(keyed, HIT_KEY, (*NEWEST_FIRST, "position"))
    return newest.select(*HIT_MART_COLUMNS).unionByName(unkeyed.select(*HIT_MART_COLUMNS))


def daily_merge_source(flat_daily: DataFrame) -> DataFrame:
    """Newest staged row of each visit_date."""
    staged = flat_daily.where(F.col("visit_date").isNotNull())
    return latest_per_key(staged, DAILY_KEY, NEWEST_FIRST).select("visit_date", "total_visits", *LINEAGE)


def merge_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The session mart after upserting the staged sessions on the session key."""
    mart = read_table(spark, base, "mart_ga_sessions").select(*SESSION_MART_COLUMNS)
    source = materialize(session_merge_source(fl.flatten_sessions(read_table(spark, base, "raw_ga_sessions"))))
    return upsert(mart, source, SESSION_KEY, scope="date")


def merge_hits(spark: SparkSession, base: str) -> DataFrame:
    """The hit mart after upserting the staged hits on visitor, visit and hit number.

    Only hits in the day buckets of visitId (read as epoch seconds) that the
    batch touches take part in the join; the rest of the mart passes through
    without a shuffle.
    """
    day = F.floor(F.col("visitId") / 86400)
    mart = read_table(spark, base, "mart_ga_hits").select(*HIT_MART_COLUMNS).withColumn("_day", day)
    source = materialize(hit_merge_source(_flat_hits(spark, base)).withColumn("_day", day))
    few = source.select("_day").distinct().count() <= BROADCAST_DAYS
    return upsert(mart, source, HIT_KEY, scope="_day", broadcast_scope=few).drop("_day")


def merge_daily_visits(spark: SparkSession, base: str) -> DataFrame:
    """The daily mart after upserting the newest staged row of each day."""
    mart = read_table(spark, base, "mart_daily_visits").select("visit_date", "total_visits", *LINEAGE)
    return upsert(mart, materialize(daily_merge_source(_flat_daily(spark, base))), DAILY_KEY)


def merge_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per session date: mart sessions a merge inserts, updates and leaves untouched."""
    src = st.staged_session_keys(flatten_sessions(spark, base)).withColumn("_s", F.lit(True))
    mart = read_table(spark, base, "mart_ga_sessions").select(*SESSION_KEY, F.lit(True).alias("_t"))
    j = src.join(mart, list(SESSION_KEY), "full_outer")
    s, t = F.col("_s").isNotNull(), F.col("_t").isNotNull()
    out = j.groupBy("date").agg(
        F.count_if(s & ~t).alias("inserted"),
        F.count_if(s & t).alias("updated"),
        F.count_if(~s & t).alias("untouched"),
    )
    return out.withColumn("after", F.col("inserted") + F.col("updated") + F.col("untouched"))


# ------------------------------------------------------- reject history
def append_rejects_once(spark: SparkSession, base: str) -> DataFrame:
    """Reject history plus this batch's rejects not already recorded by record_id."""
    history = read_table(spark, base, "reject_ga_sessions")
    cols = history.columns
    new = reject_sessions(spark, base).join(history.select("record_id"), "record_id", "left_anti")
    return history.unionByName(new.select(*cols))


def replay_raw(spark: SparkSession, base: str) -> DataFrame:
    """Corrected payloads of recorded rejects, shaped as raw session rows."""
    payloads = read_table(spark, base, "replay_payloads")
    rejects = read_table(spark, base, "reject_ga_sessions").select("record_id")
    chosen = payloads.join(rejects, "record_id", "left_semi")
    # ingest_seq follows corrected_at; record_id breaks remaining ties.
    return chosen.select(
        "record_id",
        F.col("corrected_at").alias("load_timestamp"),
        F.lit(SESSIONS_ENDPOINT).alias("source_endpoint"),
        "raw_json",
        F.unix_micros("corrected_at").alias("ingest_seq"),
    )


def replay_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Session mart after upserting corrected payloads of rejects that now pass."""
    flat = fl.flatten_sessions(replay_raw(spark, base))
    mart = read_table(spark, base, "mart_ga_sessions").select(*SESSION_MART_COLUMNS)
    return upsert(mart, materialize(session_merge_source(flat)), SESSION_KEY, scope="date")


def replay_rejects_failing(spark: SparkSession, base: str) -> DataFrame:
    """Replayed payloads that still fail, with their reason, for the reject history."""
    return st.reject_sessions_from_flat(fl.flatten_sessions(replay_raw(spark, base)))


# ---------------------------------------------------------------- backfill
def backfill_batch(raw_sessions: DataFrame, raw_daily: DataFrame, start_date, end_date) -> tuple[DataFrame, DataFrame]:
    """Raw rows of a date range: sessions by requested day, daily rows by visit date."""
    sess_day = to_compact_date(F.try_variant_get(parse_json("raw_json"), "$._source_date", "string"))
    day = to_iso_date(F.try_variant_get(parse_json("raw_json"), "$.visit_date", "string"))

    def in_range(c):
        cond = c.isNotNull()
        if start_date is not None:
            cond = cond & (c >= F.to_date(F.lit(str(start_date))))
        if end_date is not None:
            cond = cond & (c <= F.to_date(F.lit(str(end_date))))
        return cond

    return raw_sessions.where(in_range(sess_day)), raw_daily.where(in_range(day))


def backfill_date_range(spark: SparkSession, base: str, start_date=None, end_date=None) -> DataFrame:
    """Session mart after reprocessing the raw sessions requested for a date range.

    ``start_date``/``end_date`` are inclusive ISO dates; ``None`` leaves that
    end open.  Sessions outside the batch keep their mart rows exactly.
    """
    sessions, _ = backfill_batch(
        read_table(spark, base, "raw_ga_sessions"), read_table(spark, base, "raw_daily_visits"), start_date, end_date
    )
    mart = read_table(spark, base, "mart_ga_sessions").select(*SESSION_MART_COLUMNS)
    return upsert(mart, materialize(session_merge_source(fl.flatten_sessions(sessions))), SESSION_KEY, scope="date")
