"""Flatten raw JSON records into typed rows.

Each raw row is parsed exactly once.  The parse sits under a one-element
``explode`` so that filters on the typed columns are not pushed below it,
which would copy the parse into every predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.entities import (
    DAILY_FIELDS,
    HIT_FIELDS,
    HITS_ARRAY,
    SESSION_FIELDS,
    Field,
)
from visitlake.functions.casts import (
    RULE_SQL,
    null_placeholder,
    to_bool_rule,
    to_compact_date,
    to_int_rule,
    to_iso_date,
)
from visitlake.functions.json import json_array, json_text, numbers_as_written, parse_json, raw_text_sql, scalar_only_sql
from visitlake.operators.materialize import materialize

_V = "_v"

PARSE_PARTITIONS = "spark.visitlake.parse.partitions"

_RULES = {
    "text": lambda t: t,
    "geo": null_placeholder,
    "int": to_int_rule,
    "bool": to_bool_rule,
    "compact_date": to_compact_date,
    "iso_date": to_iso_date,
}


def typed(field: Field, v: Column | str = _V) -> Column:
    """The field's typed value read from variant ``v``."""
    return _RULES[field.rule](json_text(v, field.path)).cast(field.spark_type).alias(field.name)


def typed_columns(df: DataFrame, fields, keep: list[str], v: str = _V) -> DataFrame:
    """``fields`` typed from variant column ``v``, plus ``keep``.

    The text of every field is read in one projection and typed in the next,
    so a rule that looks at its text twice (a pattern test, then a cast) does
    not read the variant twice.
    """
    kept = [f"`{c}`" for c in keep]
    raw_texts = df.selectExpr(*kept, f"`{v}`", *[f"{raw_text_sql(v, f.path)} AS `_r_{f.name}`" for f in fields])
    texts = raw_texts.selectExpr(
        *kept, *[f"{scalar_only_sql(f'`_r_{f.name}`', v, f.path)} AS `_t_{f.name}`" for f in fields]
    )
    return texts.selectExpr(
        *[f"CAST({RULE_SQL[f.rule](f'`_t_{f.name}`')} AS {f.spark_type.simpleString()}) AS `{f.name}`" for f in fields],
        *kept,
    )


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows to ``spark.visitlake.parse.partitions`` partitions, where that setting is given.

    A scan yields at most one task per Parquet row group, so a table stored
    as a few large files can leave most of the cluster idle while JSON is
    parsed.  A job over such a table sets the number of partitions; without
    it every record is parsed where it is read, and nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df


def with_parsed(raw: DataFrame, keep: list[str], text_col: str = "raw_json") -> DataFrame:
    """``keep`` columns plus ``_v``, the record parsed once into a variant, numbers spelled as written."""
    return spread(raw).select(*keep, F.explode(F.array(parse_json(numbers_as_written(F.col(text_col))))).alias(_V))


def flatten_sessions(raw: DataFrame) -> DataFrame:
    """One typed row per raw session record: the 20 session columns, lineage, ingest_seq."""
    lineage = ["record_id", "load_timestamp", "source_endpoint", "ingest_seq"]
    return typed_columns(with_parsed(raw, lineage), SESSION_FIELDS, lineage)


def session_fields_with_variant(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flattened session columns plus the parsed record ``_v`` for further paths."""
    lineage = ["record_id", "load_timestamp", "source_endpoint", "ingest_seq"] + list(extra or [])
    return typed_columns(with_parsed(raw, lineage), SESSION_FIELDS, [*lineage, _V])


def _session_field(name: str) -> Field:
    return next(f for f in SESSION_FIELDS if f.name == name)


def flatten_hits(raw: DataFrame, parent_date: bool = False) -> DataFrame:
    """One typed row per element of each record's ``hits_sample`` array.

    Records whose hits_sample is absent, null, not an array or empty give no
    rows (an inner unnest).  Non-object elements give a row of NULL hit fields.
    Carries ``position`` and the parent's ``ingest_seq`` for ordering, and the
    parent's typed ``date`` when ``parent_date`` is set.
    """
    lineage = ["record_id", "load_timestamp", "source_endpoint", "ingest_seq"]
    parsed = with_parsed(raw, lineage)
    parent = [typed(_session_field("fullVisitorId")), typed(_session_field("visitId"))]
    if parent_date:
        parent.append(typed(_session_field("date")))
    exploded = parsed.select(
        *parent,
        *lineage,
        F.posexplode(json_array(F.col(_V), HITS_ARRAY)).alias("position", "_h"),
    )
    keep = ["fullVisitorId", "visitId", "position", *lineage, *(["date"] if parent_date else [])]
    hits = typed_columns(exploded, HIT_FIELDS, keep, "_h")
    return hits.select(
        "fullVisitorId",
        "visitId",
        *[f.name for f in HIT_FIELDS],
        F.col("position").cast("bigint").alias("position"),
        *lineage,
        *(["date"] if parent_date else []),
    )


def flatten_daily_visits(raw: DataFrame) -> DataFrame:
    """Typed ``visit_date`` and ``total_visits`` per raw daily record, with lineage."""
    lineage = ["record_id", "load_timestamp", "source_endpoint", "ingest_seq"]
    return typed_columns(with_parsed(raw, lineage), DAILY_FIELDS, lineage)


def flatten_sessions_and_hits(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flattened sessions and flattened hits of one raw batch from a single parse.

    The typed session columns and the hit array are computed from one parse
    and materialized once; the session frame and the unnested hits both read
    that copy, so a batch feeding both branches is not parsed twice.  The
    results equal :func:`flatten_sessions` and :func:`flatten_hits`.
    """
    lineage = ["record_id", "load_timestamp", "source_endpoint", "ingest_seq"]
    flat = typed_columns(with_parsed(raw, lineage), SESSION_FIELDS, [*lineage, _V])
    both = materialize(flat.withColumn("_hits", json_array(F.col(_V), HITS_ARRAY)).drop(_V))
    sessions = both.drop("_hits")
    exploded = both.select(
        "fullVisitorId", "visitId", *lineage, F.posexplode("_hits").alias("position", "_h")
    )
    hits = typed_columns(exploded, HIT_FIELDS, ["fullVisitorId", "visitId", "position", *lineage], "_h")
    hits = hits.select(
        "fullVisitorId",
        "visitId",
        *[f.name for f in HIT_FIELDS],
        F.col("position").cast("bigint").alias("position"),
        *lineage,
    )
    return sessions, hits
