"""Moving the middle of a text to its end, against a plain restatement."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlake.llm import infilling as fim


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def invented(draw):
    return "".join(draw.choice(["ab", "é", "日本", "Z", " ", "\n", "1", "😀", "<", ">", "S", "M>"]) for _ in range(draw.randint(0, 80)))


def test_every_document_is_rearranged_and_restored(spark):
    draw = random.Random(3)
    texts = [invented(draw) for _ in range(400)] + [None, "", "a", "<P>", "x <M> y", "<<S", "word " * 300_000, "é" * 70_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(2, texts[2], "again")]
    out = fim.fill_in_middle(spark.createDataFrame(rows, "doc_id bigint, text string, output string"))
    found = out.withColumn("restored", fim.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:6] == expected(r["doc_id"], texts[r["doc_id"]])
        assert r["restored"] == (texts[r["doc_id"]] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some words"), (None, None)], "doc_id bigint, text string")
    assert fim.fill_in_middle(docs).count() == 2
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("block", "stretch", "fan"), [(1 << 20, 256, 16), (7, 2, 2), (50, 3, 3)])
def test_every_rank_is_found_through_lanes_of_any_size(monkeypatch, block, stretch, fan):
    for name, value in (("BLOCK", block), ("STRETCH", stretch), ("FAN_OUT", fan)):
        monkeypatch.setattr(fim, name, value)
    draw = random.Random(block)
    for _ in range(60):
        text = invented(draw)
        ends = [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text))]
        units = fim.UnitList(np.frombuffer(text.encode(), np.uint8))
        assert [units.find(k) for k in range(len(ends))] == [(e, len(text[:e].encode())) for e in ends]
