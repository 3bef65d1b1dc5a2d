"""Naming the language of texts from their characters.

Texts are cut into runs of one to three letters, hashed into a fixed number of
features and weighted by TF-IDF.  The document frequencies come from all
training documents.  A sparse multinomial logistic regression is fitted to a
bounded sample of them, one text at a time, by following the regularised
leader with L1 and L2 penalties, so most weights stay exactly zero.  Part of
the sample is held back to find the temperature at which the model's
probabilities agree best with its hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.scratch import fresh
from visitlake.llm.words import MULTIPLIER, U
from visitlake.sources.tables import read_table

FEATURE_BITS = 18
SAMPLE_DOCS = 8_000
UNKNOWN = "und"
LEAST_SCORE = 0.4

RATE, SMOOTH, L1, L2 = 0.5, 1.0, 0.02, 0.001
PASSES = 2
CALIBRATION_SHARE = 5


@cache
def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    lower = (chr(i).lower() if chr(i).isalpha() else "\0" for i in range(0x110000))
    return np.array([ord(x) if len(x) == 1 else i for i, x in enumerate(lower)], np.uint32)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and how often each occurs; none without a letter."""
    codes = letter_codes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = codes > 0
    if not keep.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keep[1:] |= keep[:-1].copy()
    one = np.zeros(int(keep.sum()) + 2, U)
    one[1:-1] = codes[keep]
    two = one[:-1] * U(0x110001) + one[1:]
    three = two[:-1] * U(0x110001) + one[2:]
    grams = np.concatenate([one[1:-1], two + U(1 << 50), three])
    hashed = (((grams ^ (grams >> U(29))) * MULTIPLIER) >> U(64 - FEATURE_BITS)).astype(np.int64)
    # Distinct values without sorting: the last writer of each cell stands for its value.
    cell, order = scratch_cells(), np.arange(len(hashed), dtype=np.int32)
    cell[hashed] = order
    distinct = hashed[cell[hashed] == order]
    cell[distinct] = np.arange(len(distinct), dtype=np.int32)
    return distinct, np.bincount(cell[hashed], minlength=len(distinct))


@cache
def scratch_cells() -> np.ndarray:
    """One cell for each feature, reused from text to text."""
    return np.zeros(1 << FEATURE_BITS, np.int32)


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of text to each feature's number of texts, one row for each feature a partition has."""
    seen = np.zeros(1 << FEATURE_BITS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            seen[features(text.as_py() or "")[0]] += 1
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["feature", "n"])


@dataclass
class LanguageModel:
    """Feature weights by language; ``row`` leads from a feature to its weights, 0 being the row of zeros."""

    languages: list[str]
    idf: np.ndarray
    row: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray | None:
        """A number for each language, or None for a text without letters."""
        found, counts = features(text)
        if not len(found):
            return None
        return weigh(found, counts, self.idf) @ self.weights[self.row[found]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        logits = self.logits(text) if text and self.languages else None
        if logits is None:
            return UNKNOWN, 0.0
        p = softmax(logits / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def weigh(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of a text's features, scaled to length 1."""
    x = (1 + np.log(counts)) * idf[found]
    return x / max(float(np.sqrt(x @ x)), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities from logits, along the last axis."""
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], langs: list[str], idf: np.ndarray) -> LanguageModel:
    """Fit weights and temperature to labelled texts; every fifth text only serves the temperature."""
    languages = sorted(set(langs))
    seen, known = np.zeros(1 << FEATURE_BITS, bool), []
    for text, lang in zip(texts, langs, strict=True):
        found, counts = features(text)
        if len(found):
            seen[found] = True
            known.append((found.astype(np.int32), weigh(found, counts, idf).astype(np.float32), languages.index(lang)))
    used = np.flatnonzero(seen)
    row = np.zeros(1 << FEATURE_BITS, np.int32)
    row[used] = np.arange(1, len(used) + 1)
    for k, (found, x, y) in enumerate(known):
        known[k] = row[found], x, y
    train = [x for i, x in enumerate(known) if i % CALIBRATION_SHARE or len(known) < 50]
    z, n = np.zeros((2, len(used) + 1, len(languages)))

    def weights(i) -> np.ndarray:
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - L1, 0) / ((SMOOTH + np.sqrt(n[i])) / RATE + L2)

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for k in order.permutation(len(train)):
            i, x, y = train[k]
            w = weights(i)
            slope = softmax(x @ w)
            slope[y] -= 1
            g = np.outer(x, slope)
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / RATE * w
            n[i] += g * g
    model = LanguageModel(languages, idf, row, weights(slice(None)).astype(np.float32))
    held = known[::CALIBRATION_SHARE]
    if held:
        logits, truth = np.array([x @ model.weights[i] for i, x, _ in held]), np.array([y for _, _, y in held])
        temperatures = np.geomspace(0.05, 20, 121)
        loss = [-np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in temperatures]
        model.temperature = float(temperatures[int(np.argmin(loss))])
    return model


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from a table of doc_id, text and lang; rows with a null text or lang are ignored.

    Document frequencies count every text.  The weights are fitted to about
    ``sample_docs`` texts, as many of each language where there are enough.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    found = labelled.select("text").mapInArrow(document_frequencies, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(1 << FEATURE_BITS)
    seen[found["feature"].to_numpy()] = found["n"].to_numpy()
    idf = np.log((1 + sum(counts.values())) / (1 + seen)) + 1

    each = sample_docs / max(len(counts), 1)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(1.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, each / n))).otherwise(share)
    sample = labelled.where(draw < share).select("text", "lang").limit(2 * sample_docs).toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist(), idf.astype(np.float32))


def predicted(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score``; ``und`` and 0 for a null text or one without a letter."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return predict(text)


def held_out(folds: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.where(~held_out(5)))
    named = docs.select("doc_id", held_out(5).alias("held_out"), predicted(model, F.col("text")).alias("p"))
    return named.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def keep_known_languages(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the texts whose language cannot be told: no letters, or no language likely enough."""
    (p,) = fresh(docs, "predicted")
    named = docs.withColumn(p, predicted(train(docs), F.col("text")))
    return named.where((F.col(f"{p}.lang") != UNKNOWN) & (F.col(f"{p}.score") >= least_score)).select(docs.columns)
