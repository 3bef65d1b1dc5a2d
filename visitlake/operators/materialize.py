"""Computing a DataFrame once when a plan uses it several times."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables of a few plain columns are sent to every executor up to this many rows.
BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the result.

    A batch that feeds several branches of one plan (the touched dates, the
    join side and the NULL-key rows of an upsert; the kept and the rejected
    rows of a stage) would otherwise be re-read and re-parsed by every
    branch, since differently pruned subplans are not shared.  The result is
    checkpointed to the shared folder named by ``spark.checkpoint.dir``,
    which also cuts the lineage; where no folder is configured it is
    persisted to executor memory and disk instead.
    """
    sc = df.sparkSession.sparkContext
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if not sc.getCheckpointDir():
        kept.count()
        return kept
    # Writing checkpoint files re-runs the plan unless it is cached, so the
    # cache serves both the first pass and the checkpoint write.
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a materialized table of a few plain columns, marked for broadcast if it has few enough rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
