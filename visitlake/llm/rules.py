"""Quality rules over documents, kept as a ledger of failure bits.

Each text is measured once and each rule is evaluated once.  The ledger keeps
the measurements and one bit for every rule a document fails.  A policy is a
named, versioned choice of rules; applying one, or asking what would change
without a rule, is bit arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.words import BYTE_VALUE, IN_WORD, U, mix, run_hashes, sequence_hashes, text_blocks, word_spans
from visitlake.sources.tables import read_table

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
NEWLINE = 10

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_words")

# A rule's bit is its place in this list: add rules at the end, and keep the place of one no longer used.
# Each condition says when a document fails.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
}
BASE_RULES = ("too_few_words", "repeated_phrases")
POLICIES = {
    "base-1": BASE_RULES,
    "web-1": (*BASE_RULES, "symbol_heavy", "repeated_lines", "word_length", "few_letters"),
}

IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
IS_CHAR = IN_WORD & (np.arange(256) & 0xC0 != 0x80)  # each code point once, by its first byte
IS_LETTER = np.array([chr(b).isalpha() or b >= 0x80 for b in range(128)] + [True] * 128)


def row_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set within each row's bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: does its row hold it twice or more, and is this one not the first in the row?"""
    own = mix(hashes + mix(row.astype(U)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, twice = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later


def measure_block(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The measures of each row of a block of texts."""
    rows = np.arange(len(bounds) - 1)
    starts, ends, words = word_spans(data, bounds)
    n_words = np.diff(words)

    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(IS_LETTER[data], out=letters[1:])
    letter_words = row_sums(letters[ends] > letters[starts], words)

    # Windows that run past their row's last word belong to no row.
    grams = sequence_hashes(run_hashes(data, starts, ends, BYTE_VALUE), WINDOW)
    row = np.repeat(rows, n_words)
    valid = np.flatnonzero(row[: len(grams)] == row[len(row) - len(grams) :])
    twice, _ = repeats(grams[valid], row[valid])
    step = np.zeros(len(starts) + WINDOW, np.int64)
    step[valid[twice]] += 1
    step[valid[twice] + WINDOW] -= 1
    covered = np.cumsum(step)[: len(starts)] > 0

    # Lines end at a newline or with their text; only those with a word count.
    breaks = np.unique(np.concatenate([np.flatnonzero(data == NEWLINE), bounds[1:] - 1, np.array([-1])]))
    after = np.searchsorted(starts, breaks + 1)
    full = np.flatnonzero(np.diff(after))
    lo, hi = breaks[full] + 1, breaks[full + 1] + 1
    hi -= data[hi - 1] == NEWLINE
    line_row = np.searchsorted(bounds, lo, "right") - 1
    _, later = repeats(run_hashes(data, lo, hi, BYTE_VALUE), line_row)
    n_lines = np.bincount(line_row, minlength=len(rows))
    dup_lines = np.bincount(line_row[later], minlength=len(rows))
    return [n_words, row_sums(IS_CHAR[data], bounds), row_sums(IS_SYMBOL[data], bounds), dup_lines, row_sums(covered, words), n_lines, letter_words]


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of doc_id and text to doc_id and the measures."""
    for batch in batches:
        parts = [measure_block(data, bounds) for _, _, data, bounds in text_blocks(batch.column(1))]
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *MEASURES])


def keep_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measures and ``failed``, the bits of the rules each document fails.

    Null and empty texts measure 0 throughout and fail for want of words.  One
    row comes out for every row of ``docs``; only doc_id and text are read.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    measures = docs.mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    failed = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return measures.withColumn("failed", failed)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def fails(policy: str, failed: str = "failed") -> Column:
    """Whether a document fails any rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those it alone rejects (rule, n_failed, n_only).

    Documents are first counted by their bits, of which there are few kinds.
    """
    bits = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    kinds = ledger.groupBy(bits.alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy])))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return kinds.select("bits", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document under the current web policy."""
    ledger = keep_ledger(read_table(spark, sf_dir, "documents"))
    return ledger.select("doc_id", *MEASURES[:5], fails("base-1").alias("base_failed"), (~fails("web-1")).alias("kept"), "failed")
