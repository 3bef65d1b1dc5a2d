"""Erasing visitors from every layer, archived landing files included."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.entities import SESSIONS_ENDPOINT
from visitlake.functions.json import array_field, is_json, json_text, mark_numbers, numbers_as_written, once, parse_json, top_level, unmark_numbers
from visitlake.operators.materialize import broadcast_if_small, materialize
from visitlake.operators.merge import Run, replace_table
from visitlake.plans.batch import stage_sessions
from visitlake.session import new_run_folder
from visitlake.sources.landing import read_envelopes
from visitlake.sources.tables import read_table, table_path

SEEN_SINCE = dt.date(2024, 12, 1)
TYPED_TABLES = ("mart_ga_sessions", "mart_ga_hits", "reject_ga_sessions")
PAYLOAD_TABLES = ("raw_ga_sessions", "replay_payloads")
UNREADABLE = "erasure_unreadable"


def visitors_unseen_since(spark: SparkSession, base: str, day: dt.date) -> DataFrame:
    """Visitors whose latest session, in the mart or about to enter it, was before ``day``."""
    mart = read_table(spark, base, "mart_ga_sessions").select("fullVisitorId", "date")
    seen = mart.unionAll(stage_sessions(spark, base).select("fullVisitorId", "date"))
    return seen.groupBy("fullVisitorId").agg(F.max("date").alias("last")).where(F.col("last") < F.lit(day)).select("fullVisitorId")


def visitor_of(text: Column) -> Column:
    """The visitor id in a session record's JSON text, spelled as in the record."""
    large = json_text(top_level(numbers_as_written(text), "fullVisitorId variant")["fullVisitorId"])
    return once(parse_json(numbers_as_written(text)), lambda parsed: F.when(parsed.isNotNull(), json_text(parsed, "$.fullVisitorId")).otherwise(large))


def without_visitors(rows: DataFrame, visitor: Column, chosen: DataFrame) -> DataFrame:
    """``rows`` but for those of a chosen visitor; rows without a visitor stay."""
    gone = broadcast_if_small(chosen.select(F.col("fullVisitorId").alias("_visitor")))
    return rows.withColumn("_visitor", visitor).join(gone, "_visitor", "left_anti").select(rows.columns)


def cut_records(body: Column, positions: Column) -> Column:
    """A landing file's body without the records at ``positions``; all else in it keeps its values."""

    def cut(marked: Column) -> Column:
        records = once(parse_json(marked), lambda parsed: array_field(marked, parsed, "records"))
        kept = F.transform(F.filter(records, lambda _, i: ~F.array_contains(positions, i)), lambda r: F.to_json(r))
        others = F.to_json(F.map_filter(top_level(marked, "map<string, variant>"), lambda k, _: k != "records"))
        others = once(others, lambda o: F.when(o != "{}", F.concat(F.substring(o, F.lit(2), F.length(o) - 2), F.lit(", "))).otherwise(""))
        return F.concat(F.lit("{"), others, F.lit('"records": ['), F.array_join(kept, ",\n  "), F.lit("]}"))

    return once(once(mark_numbers(body), cut), unmark_numbers)


def erase_from_landing(files: DataFrame, chosen: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Landing files without the chosen visitors' session records.

    Returns the files, the session files that cannot be searched, and the
    numbers of erased and of all readable records.  Files that hold none of
    the visitors stay as they are, byte for byte.
    """
    # Many bodies may lie in one small Parquet file, and each takes long to take apart.
    files = files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism)
    sessions = files.where(F.col("endpoint") == SESSIONS_ENDPOINT)
    found = read_envelopes(sessions)[0].select("path", "position", visitor_of(F.col("record_json")).alias("fullVisitorId"))
    found = materialize(found)
    gone = materialize(found.join(broadcast_if_small(chosen), "fullVisitorId", "left_semi").select("path", "position"))
    # A file is read as one text, so its positions fit in a row too.
    cuts = gone.groupBy("path").agg(F.collect_set(F.col("position").cast("int")).alias("_cut"))
    rest = files.join(cuts, "path", "left")
    body = F.when(F.col("_cut").isNotNull(), cut_records(F.col("body"), F.col("_cut"))).otherwise(F.col("body"))
    records = once(parse_json(F.col("body")), lambda parsed: array_field(F.col("body"), parsed, "records"))
    unreadable = sessions.where(records.isNull()).select(F.col("path").alias("item"))
    return rest.withColumn("body", body).select(files.columns), unreadable, gone.count(), found.count()


def erase_visitors(
    spark: SparkSession,
    base: str,
    visitor_ids: Sequence[str] | None = None,
    out: str | None = None,
    unseen_since: dt.date = SEEN_SINCE,
    layout: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Write all tables that hold visitors without the chosen ones, and report what went.

    Without ``visitor_ids``, those not seen since ``unseen_since`` go.  The
    tables are written below ``out``, by default a fresh folder; given as
    ``base`` it replaces the tables in place, all together once every one is
    written, so that a failure leaves them as they were.  The versions before
    stay beside them as ``*.__replaced-...``: they still hold the visitors and
    are the owner's to remove.  ``layout`` names partition columns by table.

    Items that cannot be read stay and are listed in ``{out}/erasure_unreadable.parquet``.
    """
    out = out or new_run_folder(spark, "erasure")
    if visitor_ids is None:
        chosen = visitors_unseen_since(spark, base, unseen_since)
    else:
        chosen = spark.createDataFrame([(v,) for v in visitor_ids], "fullVisitorId string").distinct()
    chosen = materialize(chosen.where("fullVisitorId IS NOT NULL"))
    run = Run(spark, f"{out}/{UNREADABLE}.__runs")
    write = lambda name, rows: replace_table(spark, rows, table_path(out, name), (layout or {}).get(name, ()), run=run)

    removed, total, unreadable = {}, {}, []
    for name in (*PAYLOAD_TABLES, *TYPED_TABLES):
        rows = read_table(spark, base, name)
        total[name] = rows.count()
        visitor = F.col("fullVisitorId")
        if name in PAYLOAD_TABLES:
            text = F.col("raw_json")
            visitor = visitor_of(text)
            unreadable.append(rows.where(~is_json(text, parse_json(text))).select(F.lit(name).alias("table_name"), F.col("record_id").alias("item")))
        removed[name] = total[name] - write(name, without_visitors(rows, visitor, chosen))

    files, broken, removed["landing_files"], total["landing_files"] = erase_from_landing(read_table(spark, base, "landing_files"), chosen)
    write("landing_files", files)
    unreadable.append(broken.select(F.lit("landing_files").alias("table_name"), "item"))
    listed = materialize(unreadable[0].unionAll(unreadable[1]).unionAll(unreadable[2]))
    write(UNREADABLE, listed)
    by_table = {r["table_name"]: r["count"] for r in listed.groupBy("table_name").count().collect()}
    total["landing_files"] += by_table.get("landing_files", 0)
    run.finish()
    report = [(name, removed[name], total[name] - removed[name] - by_table.get(name, 0), by_table.get(name, 0)) for name in total]
    return spark.createDataFrame(report, "table_name string, removed bigint, kept bigint, unreadable bigint")
