"""Operators built to spread a hot key give the same answers as the plain versions."""


import pytest
from pyspark.sql import functions as F

from visitlake.operators.dedup import copies_and_rank, copies_and_rank_spread, latest_per_key, with_global_position


@pytest.fixture()
def hot(spark):
    # One key holds most rows, as a crawler or a re-fetched session would.
    rows = [("hot", i % 7, f"r{i:05d}") for i in range(600)] + [(f"k{i}", i % 3, f"s{i:05d}") for i in range(200)]
    return spark.createDataFrame(rows, "k string, t int, rid string").repartition(16)


def test_spread_rank_equals_window_rank(spark, hot):
    a = copies_and_rank_spread(hot, ["k"], ["t", "rid"]).select("k", "rid", "copies", F.col("rank").cast("int"))
    b = copies_and_rank(hot, ["k"], ["t", "rid"]).select("k", "rid", "copies", F.col("rank").cast("int"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("k") == "hot").agg(F.max("rank")).first()[0] == 600


def test_global_positions_follow_the_order(spark, hot):
    pos = with_global_position(hot, [F.col("k"), F.col("t").desc(), F.col("rid")]).collect()
    assert sorted(r._pos for r in pos) == list(range(800))
    ordered = sorted(pos, key=lambda r: r._pos)
    keys = [(r.k, -r.t, r.rid) for r in ordered]
    assert keys == sorted(keys)


def test_latest_per_key_on_a_hot_key(spark, hot):
    got = {r.k: r.rid for r in latest_per_key(hot, ["k"], ["t", "rid"]).collect()}
    assert got["hot"] == "r00594"
    assert len(got) == 201
