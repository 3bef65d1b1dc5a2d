"""Keyed upsert (SCD type 1) on plain DataFrames, and safe table replacement.

``upsert`` has the semantics of ``MERGE ... WHEN MATCHED UPDATE SET * WHEN
NOT MATCHED INSERT *`` with a plain-equality key: every matched target row
takes all source values (nulls included), unmatched source rows are added and
every other target row is kept as it is.  Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlake.operators.stage import all_not_null

_MATCH = "_from_source"
_TOUCHED = "_touched"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    scope: str | None = None,
    touched_only: bool = False,
    broadcast_scope: bool = True,
    null_safe: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; returns the whole target after it.

    Source keys must be unique (deduplicate first).  Rows with a NULL key
    component never match under plain equality, so they bypass the join: this
    keeps them out of the single reducer every NULL key would hash to.

    ``scope`` names a key column that is also how the target is laid out (the
    session date).  Target rows whose scope value does not occur in the source
    cannot match and skip the join entirely; on a table partitioned by that
    column the join side reads only the touched partitions.  The set of
    distinct scope values is bounded by the calendar span of the batch, not
    its size, which is what makes broadcasting it safe.  ``touched_only``
    returns only the rows of touched scopes (for a partition overwrite).
    With ``broadcast_scope`` off (a scope not bounded by the calendar),
    adaptive execution picks the join strategy from the measured size.
    ``null_safe`` makes NULL key components match each other (so a hit
    without a hit number is updated rather than added again); the source must
    then be unique under that comparison too.
    """
    cols = target.columns
    src = source.select(*cols)
    joinable = F.lit(True) if null_safe else all_not_null(keys)

    # The target is read once for the rows that can match and once for all others.
    tgt = target.where(joinable)
    if scope is None:
        others = target.where(~joinable)
    else:
        touched = src.where(F.col(scope).isNotNull()).select(scope).distinct().withColumn(_TOUCHED, F.lit(True))
        if broadcast_scope:
            touched = F.broadcast(touched)
        tgt = tgt.join(touched, scope, "left_semi")
        in_scope = F.col(_TOUCHED).isNotNull()
        marked = target.join(touched, scope, "left")
        others = marked.where(in_scope & ~joinable if touched_only else ~in_scope | ~joinable).select(*cols)

    if null_safe:
        s = src.withColumn(_MATCH, F.lit(True))
        cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
        joined = tgt.alias("t").join(s.alias("s"), on=cond, how="full_outer")
        merged = joined.select(
            *[
                F.when(F.col(f"s.{_MATCH}"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                for c in cols
            ]
        )
        return merged.unionByName(others)
    s = src.where(joinable).withColumn(_MATCH, F.lit(True))
    joined = tgt.alias("t").join(s.alias("s"), on=list(keys), how="full_outer")
    merged = joined.select(
        *[
            F.col(c) if c in keys else F.when(F.col(f"s.{_MATCH}"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            for c in cols
        ]
    )
    return merged.unionByName(others).unionByName(src.where(~joinable))


def upsert_table(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    partition_by: str | None = None,
    required: Sequence[str] = (),
    table: str = "mart",
    derived_partition: tuple[str, Column] | None = None,
    run: Run | None = None,
) -> int:
    """Upsert ``source`` into the Parquet table at ``path`` in place, at once or when ``run`` finishes.

    With ``partition_by`` (a key column, such as the session date) the table
    is stored partitioned by it and only the partitions the source touches
    are read for the join and rewritten; the rest of the table is not
    touched.  ``derived_partition`` (name, expression over key columns) does
    the same with a stored column computed from the key, for tables whose key
    holds no date.  A missing table is created from the source.  Returns the
    rows written.
    """
    bounded = derived_partition is None
    if derived_partition is not None:
        name, expr = derived_partition
        source = source.withColumn(name, expr)
        partition_by = name
    parts = [partition_by] if partition_by else []
    others = [k for k in keys if k != partition_by]
    restore_interrupted(spark, path)
    if not path_exists(spark, path):
        guarded = require_not_null(source, required, table)
        return replace_table(spark, guarded, path, parts, cluster_by=others, run=run)
    target = spark.read.schema(source.schema).parquet(path)  # an empty partitioned table has no file to tell its schema
    if partition_by:
        target = prune_to_touched(target, source, partition_by)
        merged = upsert(target, source, keys, scope=partition_by, touched_only=True, broadcast_scope=bounded)
        return replace_table(spark, require_not_null(merged, required, table), path, parts, dynamic=True, cluster_by=others, run=run)
    return replace_table(spark, require_not_null(upsert(target, source, keys), required, table), path, run=run)


def prune_to_touched(target: DataFrame, source: DataFrame, column: str) -> DataFrame:
    """Restrict ``target`` to the ``column`` values present in ``source``.

    The distinct values become a literal IN filter, which the Parquet scan
    turns into partition pruning, so untouched partitions are not read.  They
    are the partitions that the merge goes on to write, whose names the write
    holds in the driver as well.
    """
    values = [r[0] for r in source.where(F.col(column).isNotNull()).select(column).distinct().collect()]
    return target.where(F.col(column).isin(values))


def require_not_null(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Fail the write if a required column holds NULL (Parquet has no NOT NULL)."""

    def guard(c: str) -> Column:
        msg = F.lit(f"NULL in required column {c} of {table}")
        return F.coalesce(F.col(c), F.raise_error(msg)).alias(c)

    return df.select(*[guard(c) if c in cols else F.col(c) for c in df.columns])


def file_system(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` as it takes it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


_REPLACED = ".__replaced-"

# Tables whose present version this process has written.
_written: set[str] = set()


def switch_in(spark: SparkSession, new: str, path: str) -> None:
    """Make the finished table at ``new`` the table at ``path``, by renames alone.

    The version before it moves to ``{path}.__replaced-...`` and comes back if
    the switch fails.  It is removed afterwards if this process wrote it; one
    that was there before stays for its owner to remove.
    """
    fs, target = file_system(spark, path)
    _, staged = file_system(spark, new)
    _, old = file_system(spark, f"{path}{_REPLACED}{uuid.uuid4().hex[:12]}")
    fs.mkdirs(target.getParent())
    had = fs.exists(target)
    if had and not fs.rename(target, old):
        raise OSError(f"cannot move the present version of {path}")
    done = False
    try:
        done = fs.rename(staged, target)
    finally:
        if had and not done:
            fs.rename(old, target)
    if not done:
        raise OSError(f"cannot move the new version to {path}")
    if had and path in _written:
        fs.delete(old, True)
    _written.add(path)
    spark.catalog.refreshByPath(path)


class Run:
    """Tables that are written aside and then put in place together.

    New data is first written in full below ``folder``, which leaves every
    table as it is.  ``finish`` then notes all moves in one small file and
    makes them.  If the process ends before that note, nothing has changed; if
    it ends later, ``finish_runs`` makes the remaining moves.  Each move can
    be repeated without harm.
    """

    NOTE = "moves.json"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.runs = folder.rstrip("/")
        self.folder = f"{self.runs}/{uuid.uuid4().hex[:12]}"
        self.moves: list[dict] = []

    def add(self, how: str, staged: str, path: str, **details) -> None:
        """Plan a move: ``how`` is ``replace``, ``partitions`` (those present in the staged data) or ``append``."""
        self.moves.append({"how": how, "staged": staged, "path": path, **details})

    def write(self, df: DataFrame, how: str, path: str, parts: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> int:
        """Write ``df`` aside for the table at ``path``; returns its rows.

        Rows for single partitions are laid out when they move into the table, which writes them anew.
        """
        staged = f"{self.folder}/{len(self.moves)}-{uuid.uuid4().hex[:6]}"
        if parts and how == "replace":
            df.repartitionByRange(*parts, *cluster_by).write.partitionBy(*parts).parquet(staged)
        else:
            df.write.parquet(staged)
        self.add(how, staged, path, parts=list(parts), cluster_by=list(cluster_by), schema=df.schema.jsonValue())
        return self.spark.read.schema(df.schema).parquet(staged).count()

    def read(self, path: str) -> DataFrame:
        """The rows that this run has written for the table at ``path``."""
        return self.spark.read.parquet(next(m["staged"] for m in self.moves if m["path"] == path))

    def finish(self) -> None:
        """Put everything in place."""
        fs, note = file_system(self.spark, f"{self.folder}/{self.NOTE}")
        _, draft = file_system(self.spark, f"{self.folder}/draft")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(self.moves), "utf-8"))
        out.close()
        fs.rename(draft, note)
        _make_moves(self.spark, self.moves)
        _, folder = file_system(self.spark, self.folder)
        fs.delete(folder, True)
        _, runs = file_system(self.spark, self.runs)
        if not fs.listStatus(runs):
            fs.delete(runs, False)


def finish_runs(spark: SparkSession, folder: str) -> int:
    """Make the moves left over by runs below ``folder`` that ended early, oldest first; returns how many there were.

    Their folders stay, with the note renamed, for the owner to remove.
    """
    fs, pattern = file_system(spark, f"{folder.rstrip('/')}/*/{Run.NOTE}")
    notes = sorted(fs.globStatus(pattern) or [], key=lambda x: x.getModificationTime())
    for note in notes:
        path = note.getPath()
        _make_moves(spark, json.loads(spark.read.text(path.toString(), wholetext=True).first()[0]))
        _, done = file_system(spark, f"{path.getParent().toString()}/done.json")
        fs.rename(path, done)
    return len(notes)


def _make_moves(spark: SparkSession, moves: list[dict]) -> None:
    for move in moves:
        fs, staged = file_system(spark, move["staged"])
        if not fs.exists(staged):  # made before the run was interrupted
            continue
        if move["how"] == "replace":
            switch_in(spark, move["staged"], move["path"])
        elif move["how"] == "append":
            _, table = file_system(spark, move["path"])
            fs.mkdirs(table)
            for file in fs.listStatus(staged):
                if file.getPath().getName().startswith("part-"):
                    fs.rename(file.getPath(), table)
            spark.catalog.refreshByPath(move["path"])
        else:
            # Spark removes an old partition before it moves the new one in.  The staged copy outlasts both.
            rows = spark.read.schema(StructType.fromJson(move["schema"])).parquet(move["staged"]).repartitionByRange(*move["parts"], *move["cluster_by"])
            rows.write.mode("overwrite").partitionBy(*move["parts"]).option("partitionOverwriteMode", "dynamic").parquet(move["path"])
            _, placed = file_system(spark, f"{move['staged']}.placed")
            fs.rename(staged, placed)


def runs_of(path: str) -> str:
    """Where the runs of a single table are kept."""
    return f"{path.rstrip('/')}.__runs"


def restore_interrupted(spark: SparkSession, path: str) -> None:
    """Finish what an ended process left half done on the table at ``path``.

    A recorded run is completed.  Without one, a version that was moved away and never replaced comes back.
    """
    finish_runs(spark, runs_of(path))
    fs, target = file_system(spark, path)
    if not fs.exists(target):
        _, pattern = file_system(spark, f"{path}{_REPLACED}*")
        found = sorted(fs.globStatus(pattern) or [], key=lambda x: x.getModificationTime())
        if found:
            fs.rename(found[-1].getPath(), target)


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
    cluster_by: Sequence[str] = (),
    run: Run | None = None,
) -> int:
    """Replace the table at ``path`` with ``df``, which may read ``path`` itself.

    ``df`` is first written in full beside the table; any failure there (a
    NULL-key guard, a lost job) leaves the table untouched.  With ``dynamic``
    only the partitions present in ``df`` are replaced.  With ``run`` the
    table changes when that run finishes, otherwise at once.

    Partitioned writes are range-partitioned on the partition columns and
    ``cluster_by`` first: a small partition lands in one file, while a
    partition holding a large share of the rows is split over many tasks.
    Returns the number of rows written.
    """
    path = path.rstrip("/")
    own = run or Run(spark, runs_of(path))
    rows = own.write(df, "partitions" if dynamic else "replace", path, partition_by, cluster_by)
    if run is None:
        own.finish()
    return rows


def append_table(df: DataFrame, path: str, run: Run | None = None) -> None:
    """Append rows to an append-only table (the reject history), at once or when ``run`` finishes."""
    if run is None:
        df.write.mode("append").parquet(path)
    else:
        run.write(df, "append", path)
