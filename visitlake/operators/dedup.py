"""Newest-row-per-key selection and copy ranking.

``latest_per_key`` is an aggregation, not a window: the maximum of a struct
whose leading fields are the ordering columns.  The partial aggregate runs
before the shuffle, so a key held by millions of copies is reduced to one row
per map task instead of landing whole in a single reducer.  Ranks within a
key come from a distributed global order (``copies_and_rank_spread``) for
the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.operators.materialize import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple for each key; columns keep their order.

    Ties on the whole ``order`` tuple are broken arbitrarily, so ``order``
    should end in a unique column.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col("_best")[c].alias(c) for c in df.columns])


def copies_and_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``copies`` (rows sharing the key) and ``rank`` (1 = newest, no ties).

    A rank inside a key needs the key's rows in one ordered partition; the
    exchange is hash-partitioned on the key and adaptive execution coalesces
    the rest.
    """
    w = Window.partitionBy(*keys)
    ordered = w.orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("copies", F.count(F.lit(1)).over(w)).withColumn("rank", F.row_number().over(ordered))


_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: Sequence) -> DataFrame:
    """Adds ``_pos``, each row's 0-based position in the total ``order``.

    The sort is range-partitioned, so a key holding a large share of the rows
    is spread over several tasks.  Each task numbers its rows; the offset of
    each partition (the rows before it) comes from a per-partition count,
    one row per partition, which is the only thing broadcast.  The sorted
    rows are materialized so both uses see the same numbering.
    """
    mid = F.monotonically_increasing_id()
    tagged = materialize(
        df.orderBy(*order).select("*", F.shiftright(mid, 33).alias("_part"), mid.bitwiseAND(F.lit(_LOW_BITS)).alias("_idx"))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_off") + F.col("_idx")).alias("_pos")
    )


def copies_and_rank_spread(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Like :func:`copies_and_rank`, without putting any key's rows in one task.

    Rows are globally ordered by key, then newest first; a row's rank is its
    position minus the first position of its key.  The per-key first
    position and count come from a partially aggregated group-by, joined
    back on the key (adaptive execution splits a skewed join partition).
    """
    ordered = with_global_position(df, [*[F.col(k) for k in keys], *[F.col(c).desc() for c in order]])
    firsts = ordered.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("copies"))
    out = ordered.alias("o").join(firsts.alias("f"), [F.col(f"o.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys])
    return out.select(
        *[F.col(f"o.{c}").alias(c) for c in df.columns],
        F.col("f.copies").alias("copies"),
        (F.col("o._pos") - F.col("f._first") + 1).alias("rank"),
    )
