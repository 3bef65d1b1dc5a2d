"""Validation into stage and reject rows for the three entities.

Stage and reject of one entity come from the same flattened frame and
together hold every input row exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.entities import (
    DAILY_COLUMNS,
    HIT_COLUMNS,
    LINEAGE,
    NEWEST_FIRST,
    REASON_DAILY,
    REASON_DUPLICATE_PK,
    REASON_HIT,
    REASON_MISSING_PK,
    SESSION_COLUMNS,
    SESSION_KEY,
)
from visitlake.operators.dedup import latest_per_key


def all_not_null(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def session_keys_present(df: DataFrame) -> DataFrame:
    """Rows whose three session key columns are all present."""
    return df.where(all_not_null(SESSION_KEY))


def newest_sessions(flat: DataFrame) -> DataFrame:
    """One row per session key: the newest load (load time, ingest_seq, record_id)."""
    return latest_per_key(session_keys_present(flat), SESSION_KEY, NEWEST_FIRST)


def newest_record_ids(flat: DataFrame) -> DataFrame:
    """The record_id of the newest load of each session key."""
    return newest_sessions(flat.select(*SESSION_KEY, *NEWEST_FIRST)).select("record_id")


def staged_session_keys(flat: DataFrame) -> DataFrame:
    """The session keys that the stage holds, each once."""
    return session_keys_present(flat).select(*SESSION_KEY).distinct()


def stage_sessions_from_flat(flat: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Stage rows: the 20 typed columns and lineage of the newest copy of each key, or only ``columns`` of them.

    Spark cannot tell which columns of the newest copy are used later, so it
    shuffles all of them unless ``columns`` names those.
    """
    if columns is not None:
        ordering = [*SESSION_KEY, *NEWEST_FIRST]
        flat = flat.select(*ordering, *[c for c in columns if c not in ordering])
    return newest_sessions(flat).select(*(columns or [*SESSION_COLUMNS, *LINEAGE]))


def reject_sessions_from_flat(flat: DataFrame) -> DataFrame:
    """Reject rows with the first rule broken.

    ``Missing PK field`` for a null key outranks ``Duplicate PK``; duplicates
    are the keyed rows whose record_id is not the surviving one.  The anti-join
    is on the unique record_id, so a key with many copies cannot skew it.
    """
    cols = [*SESSION_COLUMNS, *LINEAGE]
    kept = newest_record_ids(flat).withColumn("_kept", F.lit(True))
    tagged = flat.join(kept, "record_id", "left")
    reason = F.when(~all_not_null(SESSION_KEY), F.lit(REASON_MISSING_PK)).when(
        F.col("_kept").isNull(), F.lit(REASON_DUPLICATE_PK)
    )
    return tagged.select(*cols, reason.alias("reject_reason")).where(F.col("reject_reason").isNotNull())


def hit_parent_present(df: DataFrame) -> Column:
    return F.col("fullVisitorId").isNotNull() & F.col("visitId").isNotNull()


def stage_hits_from_flat(flat_hits: DataFrame) -> DataFrame:
    """Hits whose parent session has a visitor id and a typed visit id; no dedup."""
    return flat_hits.where(hit_parent_present(flat_hits)).select(*HIT_COLUMNS, *LINEAGE)


def reject_hits_from_flat(flat_hits: DataFrame) -> DataFrame:
    """The complement of :func:`stage_hits_from_flat`, with the hit reject reason."""
    return flat_hits.where(~hit_parent_present(flat_hits)).select(
        *HIT_COLUMNS, *LINEAGE, F.lit(REASON_HIT).alias("reject_reason")
    )


def stage_daily_from_flat(flat_daily: DataFrame) -> DataFrame:
    """Daily rows whose visit_date parses; every load of a day is kept."""
    return flat_daily.where(F.col("visit_date").isNotNull()).select(*DAILY_COLUMNS, *LINEAGE)


def reject_daily_from_flat(flat_daily: DataFrame) -> DataFrame:
    """Daily rows whose visit_date is missing or malformed."""
    return flat_daily.where(F.col("visit_date").isNull()).select(
        *DAILY_COLUMNS, *LINEAGE, F.lit(REASON_DAILY).alias("reject_reason")
    )
