"""Groups of near copies: crowded groups, repeated and missing ids, and which document stays."""

import random

import numpy as np
import pyarrow as pa
import pytest

from visitlake.llm import similarity
from visitlake.llm.scratch import Scratch


class CountingScratch(Scratch):
    """Keeps the number of rows of each saved table by its name."""

    def save(self, df, name, rows=1000):
        saved = super().save(df, name, rows)
        self.rows = getattr(self, "rows", {})
        self.rows[name] = max(self.rows.get(name, 0), saved.count())
        return saved


def edited_copies(count):
    """Made-up copies of one text of 195 words, each with two words replaced, so that two copies mostly stay just below the threshold."""
    draw = random.Random(count)
    base = [f"w{i}" for i in range(195)]
    for i in range(count):
        copy = base.copy()
        for at in draw.sample(range(4, 190), 2):
            copy[at] = f"n{draw.random()}"
        yield i, " ".join(copy)


def components_of_all_pairs(texts):
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in (t.split() for _, t in texts)]
    place = {s: i for i, s in enumerate(set().union(*sets))}
    held = np.zeros((len(sets), len(place)), np.float32)
    for i, s in enumerate(sets):
        held[i, [place[x] for x in s]] = 1
    both, size = held @ held.T, held.sum(1)
    linked = 100 * both >= 85 * (size[:, None] + size - both)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label, len(sets)).min(1)
        if (least == label).all():
            return dict(enumerate(label.tolist()))
        label = least


@pytest.mark.parametrize("count", [200, 800])
def test_crowded_copies_pass_on_few_candidates(spark, count):
    texts = list(edited_copies(count))
    work = CountingScratch(spark, "test")
    got = similarity.link_components(spark.createDataFrame(texts, "doc_id bigint, text string"), work).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == components_of_all_pairs(texts)
    assert work.rows["candidates"] <= count


def test_repeated_and_missing_ids_lose_no_link(spark):
    one, two = (" ".join(f"{k}{i}" for i in range(60)) for k in "ab")
    rows = [(1, one), (1, two), (2, f"{two} end"), (None, f"{one} end"), (None, "only here without an id at all"), (None, "only here without an id at all now"), (3, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, copy string")
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in similarity.link_components(docs, Scratch(spark, "test")).collect()}
    assert got == {(1, 57, 1), (2, 58, 1), (None, 58, 1), (None, 4, None), (None, 5, None), (3, 0, 3)}

    kept = similarity.drop_similar(docs.unionAll(docs.limit(1)), Scratch(spark, "test"))
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {rows[0], rows[1], *rows[4:]} and kept.count() == 5


def test_keys_that_the_same_texts_share_count_once(spark):
    base = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join([*base, "end"])), (3, "a text of its own")], "doc_id bigint, text string")
    work = CountingScratch(spark, "test")
    got = {r["doc_id"]: r["component_id"] for r in similarity.link_components(docs, work).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
    assert work.rows["shared"] == 2


@pytest.mark.parametrize("small", [3, 1000])
@pytest.mark.parametrize("portion", [1, 2, 7, 1000])
def test_shared_groups_lose_no_member_between_batches(monkeypatch, small, portion):
    monkeypatch.setattr(similarity, "SMALL_GROUP", small)
    members = {-5: [1], 0: [1, 2], 3: [1, 2], 4: [2, 2, 3], 6: list(range(20)), 7: [4, 4], 8: [1, 2, 3], 9: list(range(5, 12))}
    rows = [(key, node) for key, nodes in members.items() for node in nodes]
    batches = [pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows[i : i + portion], strict=True)], ["key", "node"]) for i in range(0, len(rows), portion)]
    groups = {}
    for batch in similarity.shared_groups(iter(batches)):
        for key, node in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            groups.setdefault(key, set()).add(node)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, [{1, 2}, {2, 3}, set(range(20)), {1, 2, 3}, set(range(5, 12))]))
