"""Looking at neighbours and running totals in one order over all rows, without putting any key's rows in one task.

Both take rows with ``_pos``, their place in that order
(``dedup.with_global_position``).  The order is cut into blocks of ``BLOCK``
places, and windows run within blocks only.  What has to pass from one block to
the next is a single row for each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.operators.materialize import broadcast_if_small, materialize

BLOCK = 100_000


def _block(pos: Column | str = "_pos") -> Column:
    return F.floor(F.col(pos) / BLOCK if isinstance(pos, str) else pos / BLOCK)


def with_neighbour(ordered: DataFrame, offset: int, cols: Sequence[str], name: str) -> DataFrame:
    """Adds the struct ``name`` with ``cols`` of the row before (``offset`` -1) or after (1); NULL at the end of the order."""
    place = F.col("_pos")
    # The row at a block's edge is also the neighbour of one in the next block.
    beyond = _block(place - offset)
    blocks = F.array_distinct(F.array(_block(), beyond))
    copies = ordered.withColumn("_block", F.explode(blocks))
    w = Window.partitionBy("_block").orderBy("_pos")
    found = F.lag(F.struct(*cols), -offset).over(w)
    return copies.withColumn(name, found).where(F.col("_block") == _block()).drop("_block")


def running_sum(ordered: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over the rows with the same ``keys`` up to and including each row.

    ``_pos`` must follow ``keys`` first, so that rows with equal keys are neighbours.  NULL keys equal each other.
    """
    rows = materialize(ordered.withColumn("_block", _block()).withColumn("_key", F.struct(*keys)))
    edges = rows.groupBy("_block").agg(F.min_by("_key", "_pos").alias("_first"), F.max_by("_key", "_pos").alias("_last"))
    edges = broadcast_if_small(materialize(edges))
    # Only a block's last key can go on in the next block, as that one's first key.
    ends = rows.join(edges, "_block").where(F.col("_key").eqNullSafe(F.col("_last")))
    ends = ends.groupBy("_block", "_last").agg(F.sum(value).alias("_sum"))
    so_far = F.sum("_sum").over(Window.partitionBy("_last").orderBy("_block"))
    ends = ends.select((F.col("_block") + 1).alias("_block"), F.col("_last").alias("_from"), so_far.alias("_carried"))
    carried = edges.join(ends, "_block").where(F.col("_first").eqNullSafe(F.col("_from"))).select("_block", "_first", "_carried")
    within = F.sum(value).over(Window.partitionBy("_block", "_key").orderBy("_pos"))
    joined = rows.withColumn("_within", within).join(broadcast_if_small(materialize(carried)), "_block", "left")
    before = F.when(F.col("_key").eqNullSafe(F.col("_first")), F.col("_carried"))
    return joined.withColumn(name, F.col("_within") + F.coalesce(before, F.lit(0))).select(*ordered.columns, name)
