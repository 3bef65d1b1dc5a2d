"""Lineage columns for the raw layer: record ids, load order and day stamps."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.functions.json import mark_numbers, parse_json, unmark_numbers
from visitlake.operators.dedup import with_global_position

# A JSON array has fewer than 2^31 elements, which leaves room for 2^32 units.
POSITION_BITS = 31


def new_nonce() -> str:
    """A per-run secret mixed into record ids, so two runs give different ids."""
    return uuid.uuid4().hex


def record_uuid(nonce: str, *parts: Column | str) -> Column:
    """A UUID-formatted id derived from a run nonce and the record's position.

    Unlike ``uuid()``, it is the same when a lost task is recomputed, so ids
    stay consistent between the layers written from one batch.
    """
    h = F.sha2(F.concat_ws("\u0001", F.lit(nonce), *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def number_units(units: DataFrame, order: Sequence[str], name: str = "unit") -> DataFrame:
    """The distinct rows of ``units`` numbered from 0 in ``order``.

    A unit is what records arrive in: a page of a feed or a landing file.
    There are far fewer units than records, and only their keys are sorted, so
    numbering a load never moves its payloads.
    """
    return with_global_position(units.distinct(), order).withColumnRenamed("_pos", name)


def ingest_seq(unit: Column, position: Column) -> Column:
    """A record's place in the load order, from its unit's number and its 0-based position within it."""
    return (unit * F.lit(1 << POSITION_BITS).cast("bigint") + position).cast("bigint")


def stamp_source_date(record_json: Column, day_text: Column) -> Column:
    """The record with key ``_source_date`` set to ``day_text``; other keys and nulls kept.

    A record that is not a JSON object is returned unchanged.
    """
    fields = F.try_variant_get(parse_json(mark_numbers(record_json)), "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: k != F.lit("_source_date"))
    # day_text is yyyyMMdd digits, so quoting it gives a JSON string.
    day = parse_json(F.concat(F.lit('"'), day_text, F.lit('"')))
    stamped = F.map_concat(kept, F.create_map(F.lit("_source_date"), day))
    return F.coalesce(unmark_numbers(F.to_json(stamped)), record_json)
