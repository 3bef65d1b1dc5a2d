"""Intermediate tables of one job, kept in the shared work folder."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.session import new_run_folder

BROADCAST_ROWS = 500_000

# A finished query's shuffle files are deleted at once, and Python workers get
# their rows in small portions, since a single text may be long.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PORTION = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_ROWS = 1000


class Scratch:
    """Writes tables below ``spark.checkpoint.dir`` so that later steps read results, not lineage.

    Every executor can read these files, so a lost executor costs only its
    running tasks.  ``drop`` removes tables that this object wrote and that no
    later step reads; what a returned DataFrame still needs stays for the
    cluster's own retention of checkpoint files.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_folder(spark, job)
        self.tables: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, name: str, rows: int = TEXT_ROWS) -> DataFrame:
        """Compute ``df`` once, and return a DataFrame that reads the result.

        Python functions in it get ``rows`` rows at a time.
        """
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        with settings(self.spark, {RELEASE: "true", PORTION: str(rows)}):
            df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((saved, path))
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables made by ``save``."""
        for saved, name in [x for x in self.tables if any(x[0] is table for table in tables)]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.tables = [x for x in self.tables if x[0] is not saved]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a table of a few plain columns, marked for broadcast if it has few enough rows.

    Beyond ``BROADCAST_ROWS`` the join shuffles instead.  Counting is cheap on a saved table.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Apply session settings within this block only."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not use in any letter case."""
    used = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in used:
            name = f"_{name}"
        used.add(name.lower())
        out.append(name)
    return out
