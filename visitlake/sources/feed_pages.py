"""Captured paginated feed responses turned into records.

A request sequence is every page sharing a ``request_id``.  The walk requests
pages 1, 2, ... and stops after the first page whose ``pagination.has_next`` is
not JSON ``true`` (or after ``max_pages``).  A sequence fails, and yields no
records, when a page reached before that stop is missing, has a status other
than 200 or an unparsable body.  Pages after the stop are ignored.

The stop is found with a window over each sequence's pages, so sequences are
walked in parallel and nothing is collected.  Bodies are reduced to what the
walk asks of them first and do not pass through the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.json import array_field, is_json, mark_numbers, parse_json, top_level, unmark_numbers

OK_STATUS = 200

# Kinds of the page that ends a walk, in the order a page is checked.
STOP_MISSING = "missing page"
STOP_STATUS = "bad status"
STOP_UNPARSABLE = "unparsable body"
STOP_LAST = "last page"
STOP_MAX_PAGES = "max pages"
FAILING_KINDS = (STOP_MISSING, STOP_STATUS, STOP_UNPARSABLE)


def _has_next(body: F.Column, v: F.Column) -> F.Column:
    large = top_level(body, "pagination struct<has_next: variant>")["pagination"]["has_next"]
    x = F.when(v.isNotNull(), F.try_variant_get(v, "$.pagination.has_next", "variant")).otherwise(large)
    return F.coalesce(
        (F.schema_of_variant(x) == "BOOLEAN") & F.try_variant_get(x, "$", "boolean"),
        F.lit(False),
    )


def sequence_stops(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """One row per request_id: where its walk stops, why, and the outcome.

    Columns: request_id, run_id, endpoint, params, stop_page, stop_kind,
    bad_status, outcome ('ok' or 'failed'), ignored_pages.
    """
    p = pages.select(
        "request_id",
        "run_id",
        "endpoint",
        "params",
        "page",
        "status",
        "body",
        parse_json(F.col("body")).alias("_v"),
    )
    body, v = F.col("body"), F.col("_v")
    p = p.withColumns({"_parses": is_json(body, v), "_next": _has_next(body, v)}).drop("body", "_v")
    w = Window.partitionBy("request_id").orderBy("page")
    p = p.withColumn("_rn", F.row_number().over(w).cast("bigint")).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("request_id"))
    )
    # The first page at which the walk cannot continue.  When page numbers
    # skip, the first skipped number is missing.
    kind = (
        F.when(F.col("page") != F.col("_rn"), F.lit(STOP_MISSING))
        .when(F.col("status") != OK_STATUS, F.lit(STOP_STATUS))
        .when(~F.col("_parses"), F.lit(STOP_UNPARSABLE))
        .when(~F.col("_next"), F.lit(STOP_LAST))
    )
    at = F.when(F.col("page") != F.col("_rn"), F.col("_rn")).otherwise(F.col("page"))
    cand = p.select(
        "request_id",
        "run_id",
        "endpoint",
        "params",
        "page",
        "_n",
        F.when(kind.isNotNull(), F.struct(at.alias("at"), kind.alias("kind"), F.col("status").alias("status"))).alias(
            "_c"
        ),
    )
    per_seq = cand.groupBy("request_id").agg(
        F.first("run_id").alias("run_id"),
        F.first("endpoint").alias("endpoint"),
        F.first("params").alias("params"),
        F.max("_n").alias("_n"),
        F.min("_c").alias("_c"),
    )
    # Every page continued: the walk asks for the page after the last one.
    first = F.coalesce(F.col("_c.at"), F.col("_n") + 1)
    first_kind = F.coalesce(F.col("_c.kind"), F.lit(STOP_MISSING))
    if max_pages is not None:
        capped = first > F.lit(max_pages)
        stop_page = F.when(capped, F.lit(max_pages).cast("bigint")).otherwise(first)
        stop_kind = F.when(capped, F.lit(STOP_MAX_PAGES)).otherwise(first_kind)
    else:
        stop_page, stop_kind = first, first_kind
    out = per_seq.select(
        "request_id",
        "run_id",
        "endpoint",
        "params",
        stop_page.cast("bigint").alias("stop_page"),
        stop_kind.alias("stop_kind"),
        F.col("_c.status").alias("_status"),
    )
    out = out.withColumn(
        "outcome", F.when(F.col("stop_kind").isin(*FAILING_KINDS), F.lit("failed")).otherwise(F.lit("ok"))
    ).withColumn("bad_status", F.when(F.col("stop_kind") == STOP_STATUS, F.col("_status")))
    ignored = (
        pages.select("request_id", "page")
        .join(out.select("request_id", "stop_page"), "request_id")
        .groupBy("request_id")
        .agg(F.count_if(F.col("page") > F.col("stop_page")).alias("ignored_pages"))
    )
    return out.drop("_status").join(ignored, "request_id")


def pages_to_read(pages: DataFrame, stops: DataFrame) -> DataFrame:
    """The keys of the pages up to the stop of every sequence that did not fail: request_id, page, fetched_at."""
    ok = stops.where(F.col("outcome") == "ok").select("request_id", "stop_page")
    keys = pages.select("request_id", "page", "fetched_at").join(ok, "request_id")
    return keys.where(F.col("page") <= F.col("stop_page")).drop("stop_page")


def walk_records(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """The records of the ``chosen`` pages (``pages_to_read``).

    Columns: request_id, endpoint, params, page, position, record_json, then
    those of ``chosen``.  ``record_json`` is the element as compact JSON, its
    numbers spelled as served.
    """
    own = [c for c in chosen.columns if c not in ("request_id", "page")]
    kept = pages.select("request_id", "endpoint", "params", "page", mark_numbers(F.col("body")).alias("_body"))
    parsed = kept.join(chosen, ["request_id", "page"]).withColumn("_v", parse_json(F.col("_body")))
    records = parsed.select(
        "request_id",
        "endpoint",
        "params",
        "page",
        *own,
        F.posexplode(array_field(F.col("_body"), F.col("_v"), "records")).alias("position", "_r"),
    )
    return records.select(
        "request_id",
        "endpoint",
        "params",
        "page",
        F.col("position").cast("bigint").alias("position"),
        unmark_numbers(F.to_json(F.col("_r"))).alias("record_json"),
        *own,
    )


def read_feed_records(pages: DataFrame, max_pages: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(records, per-sequence stops) of captured feed pages."""
    stops = sequence_stops(pages, max_pages)
    return walk_records(pages, pages_to_read(pages, stops)), stops
