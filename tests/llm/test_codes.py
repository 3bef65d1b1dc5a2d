"""Vector codes against Lloyd's method with every distance computed."""

import math

import numpy as np
import pytest

from visitlake.llm import codes
from visitlake.llm.scratch import Scratch

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def by_brute_force(vectors, parts, entries, rounds):
    """(codes, errors, codebooks) of integer vectors in the order of their ids."""
    points = vectors.reshape(len(vectors), parts, -1).swapaxes(0, 1)
    books = points[:, :entries].copy()
    for turn in range(rounds + 1):
        apart = ((points[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        found = apart.argmin(axis=2)
        if turn == rounds:
            return found.T, apart.min(axis=2).sum(axis=0), books
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = points[p][found[p] == e]
                if len(mine):
                    books[p, e] = [sum(x) // len(mine) for x in mine.T.tolist()]


@pytest.mark.parametrize(("n", "entries", "spread"), [(900, 64, 0.1), (40, 64, 0.02), (300, 5, 300.0), (1, 64, 1.0)])
def test_codes_equal_those_of_full_comparison(spark, n, entries, spread):
    draw = np.random.default_rng(n)
    vectors = (draw.normal(size=(n, 32)) * spread).astype(np.float32)
    vectors[::3] = vectors[0]  # a third of all rows is one vector
    rows = [(i, v.tolist(), i % 3 or None, "clash") for i, v in enumerate(vectors)]
    found, books = codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), Scratch(spark, "codes"), parts=8, entries=entries)
    want, errors, want_books = by_brute_force(np.floor(vectors.astype(float) * 256).astype(np.int64), 8, entries, codes.ROUNDS)
    assert (books == want_books).all()
    got = {r["vec_id"]: r for r in found.collect()}
    assert len(got) == n
    for i in range(n):
        assert list(got[i]["code"]) == want[i].tolist()
        assert (got[i]["error"], got[i]["label"]) == (errors[i], i % 3 or None)


def test_odd_vectors(spark):
    rows = [
        (1, [0.5] * 16, 1, ""),
        (2, None, 1, ""),
        (3, [0.1] * 15 + [None], 1, ""),
        (4, [math.nan] + [0.1] * 15, 1, ""),
        (5, [math.inf] + [0.1] * 15, 1, ""),
        (6, [], None, ""),
        (7, [3e38] * 16, None, ""),
        (None, [0.5] * 7, 2, ""),
        (1, [0.5] * 16, 1, ""),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    found, books = codes.compress(table, Scratch(spark, "codes"))
    assert sorted((r["vec_id"] or 0, r["error"]) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (6, 0), (7, 0)]
    assert books.max() == codes.LARGEST
    found, books = codes.compress(table.limit(0), Scratch(spark, "codes"))
    assert found.count() == 0 and books.size == 0


def test_labels_carry_the_sum_of_their_errors(spark, sf001):
    rows = codes.encode_embeddings(spark, sf001).collect()
    label = {r["vec_id"]: r["label"] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    total = {}
    for r in rows:
        total[label[r["vec_id"]]] = total.get(label[r["vec_id"]], 0) + r["error"]
    assert all(r["label_error"] == total[label[r["vec_id"]]] and len(r["code"]) == 32 for r in rows)
    assert len({r["codebooks_sha256"] for r in rows}) == 1
