"""Upsert semantics and safe table replacement."""

import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from visitlake.operators import merge
from visitlake.operators.merge import replace_table, require_not_null, switch_in, upsert, upsert_table

SCHEMA = "k string, d date, v string, lt timestamp"
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
OLD, NEW = dt.datetime(2024, 1, 5), dt.datetime(2023, 1, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_matched_rows_take_all_source_values_even_null(spark):
    target = spark.createDataFrame([("a", D1, "x", OLD), ("b", D1, "y", OLD), ("c", D2, "z", OLD)], SCHEMA)
    source = spark.createDataFrame([("a", D1, None, NEW), ("n", D2, "w", NEW)], SCHEMA)
    out = upsert(target, source, ["k", "d"])
    assert rows(out) == sorted([("a", D1, None, NEW), ("b", D1, "y", OLD), ("c", D2, "z", OLD), ("n", D2, "w", NEW)])
    again = upsert(out, source, ["k", "d"])
    assert rows(again) == rows(out)


def test_scope_split_gives_the_same_result(spark):
    target = spark.createDataFrame([("a", D1, "x", OLD), ("b", D2, "y", OLD), ("c", None, "z", OLD)], SCHEMA)
    source = spark.createDataFrame([("a", D1, "q", NEW), ("b", D1, "r", NEW)], SCHEMA)
    assert rows(upsert(target, source, ["k", "d"], scope="d")) == rows(upsert(target, source, ["k", "d"]))


def test_null_key_never_matches_and_duplicate_targets_are_all_updated(spark):
    schema = "k string, n bigint, v string"
    target = spark.createDataFrame([("a", 1, "old"), ("a", 1, "old2"), ("a", None, "t-null"), ("b", 2, "keep")], schema)
    source = spark.createDataFrame([("a", 1, "new"), ("a", None, "s-null"), ("c", 3, "ins")], schema)
    out = Counter(tuple(r) for r in upsert(target, source, ["k", "n"]).collect())
    assert out == Counter(
        [("a", 1, "new"), ("a", 1, "new"), ("a", None, "t-null"), ("a", None, "s-null"), ("b", 2, "keep"), ("c", 3, "ins")]
    )


def test_replace_table_can_rewrite_itself(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark, spark.createDataFrame([("a", D1, "x", OLD)], SCHEMA), path)
    current = spark.read.parquet(path)
    n = replace_table(spark, current.withColumn("v", F.lit("y")), path)
    assert n == 1 and spark.read.parquet(path).first().v == "y"
    assert sorted(os.listdir(scratch)) == ["t"]


def test_replaced_version_of_another_owner_stays(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([("a", D1, "x", OLD)], SCHEMA).write.parquet(path)
    replace_table(spark, spark.createDataFrame([("b", D1, "y", NEW)], SCHEMA), path)
    assert spark.read.parquet(path).first().k == "b"
    (old,) = [name for name in os.listdir(scratch) if name != "t"]
    assert spark.read.parquet(os.path.join(scratch, old)).first().k == "a"


def test_failed_switch_leaves_the_table_whole(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([("a", D1, "x", OLD)], SCHEMA).write.parquet(path)
    with pytest.raises(Exception):
        switch_in(spark, os.path.join(scratch, "no_such_table"), path)
    assert spark.read.parquet(path).first().k == "a"


def test_upsert_after_an_interrupted_switch_keeps_all_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([("a", D1, "x", OLD)], SCHEMA).write.parquet(f"{path}.__replaced-0")
    upsert_table(spark, path, spark.createDataFrame([("b", D1, "y", NEW)], SCHEMA), ["k", "d"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_a_partition_lost_during_a_merge_comes_back(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "mart")
    target = spark.createDataFrame([("a", D1, "x", OLD), ("b", D1, "y", OLD), ("c", D2, "z", OLD)], SCHEMA)
    upsert_table(spark, path, target, ["k", "d"], partition_by="d")

    def stop(spark, moves):
        shutil.rmtree(os.path.join(path, "d=2024-01-01"))  # as if the process ended while it replaced this partition
        raise KeyboardInterrupt

    monkeypatch.setattr(merge, "_make_moves", stop)
    with pytest.raises(KeyboardInterrupt):
        upsert_table(spark, path, spark.createDataFrame([("a", D1, "new", NEW)], SCHEMA), ["k", "d"], partition_by="d")
    monkeypatch.undo()
    upsert_table(spark, path, spark.createDataFrame([("d", D2, "w", NEW)], SCHEMA), ["k", "d"], partition_by="d")
    after = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert after == [("a", "new"), ("b", "y"), ("c", "z"), ("d", "w")]


def test_null_guard_fails_and_leaves_table_intact(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([("a", D1, "x", OLD)], SCHEMA).write.parquet(path)
    bad = spark.createDataFrame([(None, D1, "x", OLD)], SCHEMA)
    with pytest.raises(Exception):
        replace_table(spark, require_not_null(bad, ["k"], "t"), path)
    assert spark.read.parquet(path).first().k == "a"


def test_partitioned_upsert_rewrites_only_touched_days(spark, scratch):
    path = os.path.join(scratch, "mart")
    target = spark.createDataFrame([("a", D1, "x", OLD), ("b", D2, "y", OLD)], SCHEMA)
    upsert_table(spark, path, target, ["k", "d"], partition_by="d")
    day2 = [f for f in os.listdir(os.path.join(path, "d=2024-01-02")) if f.endswith(".parquet")]
    source = spark.createDataFrame([("a", D1, "x2", NEW), ("c", D1, "n", NEW)], SCHEMA)
    upsert_table(spark, path, source, ["k", "d"], partition_by="d")
    after = spark.read.parquet(path).select("k", "d", "v", "lt")
    assert rows(after) == rows(upsert(target, source, ["k", "d"]))
    assert [f for f in os.listdir(os.path.join(path, "d=2024-01-02")) if f.endswith(".parquet")] == day2


def test_rows_of_touched_days_are_laid_out_only_where_they_end_up(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "mart")
    target = spark.createDataFrame([("a", D1, "x", OLD), ("b", D2, "y", OLD)], SCHEMA)
    upsert_table(spark, path, target, ["k", "d"], partition_by="d")
    make, folders = merge._make_moves, []

    def look(spark, moves):
        folders.extend(name for move in moves for name in os.listdir(move["staged"]) if name.startswith("d="))
        make(spark, moves)

    monkeypatch.setattr(merge, "_make_moves", look)
    upsert_table(spark, path, spark.createDataFrame([("a", D1, "new", NEW)], SCHEMA), ["k", "d"], partition_by="d")
    assert not folders
    assert sorted((r.k, r.d, r.v) for r in spark.read.parquet(path).collect()) == [("a", D1, "new"), ("b", D2, "y")]


def test_null_safe_merge_updates_rows_without_a_hit_number(spark):
    schema = "k string, n bigint, v string"
    target = spark.createDataFrame([("a", None, "old"), ("b", 2, "keep")], schema)
    source = spark.createDataFrame([("a", None, "new")], schema)
    out = Counter(tuple(r) for r in upsert(target, source, ["k", "n"], null_safe=True).collect())
    assert out == Counter([("a", None, "new"), ("b", 2, "keep")])
