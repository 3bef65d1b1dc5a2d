"""Fingerprints against the full shingle sets that they stand for."""

import random

from pyspark.sql import functions as F

from visitlake.llm import fingerprints as fp


def shingles(text):
    data = (text or "").encode()
    width = min(fp.SHINGLE, len(data))
    return {data[i : i + width] for i in range(len(data) - width + 1)} if width else set()


def pairs(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    prints = df.select("a", "b", *(fp.fingerprint(F.col(c)).alias(f"of_{c}") for c in "ab"))
    return prints.select("a", "b", "of_a", "of_b", fp.containment(F.col("of_a"), F.col("of_b")).alias("near"), fp.merged(F.col("of_a"), F.col("of_b")).alias("both"), fp.as_text(F.col("of_a")).alias("text")).collect()


def invented(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh é日") for _ in range(draw.randint(1, 9))) for _ in range(n))


def test_containment_follows_the_full_sets_however_unequal_the_texts(spark):
    long, other = invented(60_000, 1), invented(60_000, 2)
    middle = len(long) // 2
    rows = [(long[middle : middle + 9000], long), (long[:6000] + other[:6000], long), (other[:9000], long), (long, long)]
    for r in pairs(spark, rows):
        a, b = shingles(r["a"]), shingles(r["b"])
        truth = len(a & b) / min(len(a), len(b))
        assert abs(r["near"] - truth) < 0.12, (r["near"], truth)
        assert (r["near"] == 1) == (truth > 0.99)


def test_merging_gives_the_fingerprint_of_both_texts(spark):
    rows = [(invented(n, n), invented(m, m + 99)) for n, m in ((300, 5), (4, 3), (2000, 2000), (1, 0), (0, 0))]
    for r in pairs(spark, rows):
        hashes = sorted(set(r["of_a"]) | set(r["of_b"]))
        below = [x for x in hashes if x < fp.LIMIT >> 1]
        assert r["both"] == (below or hashes[:1])


def test_odd_texts(spark):
    rows = [(None, ""), ("", "a"), ("a", "a"), ("a", "b"), ("x" * 3_000_000, "x" * 50), ("é", None)]
    found = pairs(spark, rows)
    assert [r["near"] for r in found] == [1, 0, 1, 0, 1, 0]
    assert found[0]["text"] == "" and len(found[2]["text"]) == 16
    assert len(found[4]["of_a"]) == 1


def test_a_long_text_is_read_over_the_edges_of_its_pieces(spark, monkeypatch):
    text = invented(3000, 7)
    whole = fp.lowest_hashes(fp.np.frombuffer(text.encode(), fp.np.uint8))
    monkeypatch.setattr(fp, "CHUNK", 100)
    assert (fp.lowest_hashes(fp.np.frombuffer(text.encode(), fp.np.uint8)) == whole).all()
