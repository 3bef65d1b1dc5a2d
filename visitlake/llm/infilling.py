"""Rearranging texts so that a model learns to fill in their middle.

A text is cut twice, at random places between its units (words, and single
characters outside words), and its three parts are written in an order that
puts the middle last, each behind its mark.

The cuts are drawn as ranks, numbers of units.  An indexable skip list finds
them in the text: the units themselves are its lowest lane, and each express
lane above bundles stretches of the lane below, with their widths in units,
in code points and in bytes.  A search runs along the highest lane while the
rank lies further on, then goes down a lane, and only the last stretch is
read unit by unit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"

SEED = "1"
PLAIN_FROM = 90
SUFFIX_FIRST_BELOW = 20

STRETCH = 256
FAN_OUT = 16
BLOCK = 1 << 20

# Kinds of bytes in UTF-8: the letters A to Z and a to z, and all that begin a character.
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
BEGINS = np.ones(256, bool)
BEGINS[128:192] = False


class UnitList:
    """The units of a UTF-8 text, found by their rank."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.units, points = 0, 0
        marks = []
        for at in range(0, len(data), BLOCK):
            starts, begins = self._starts(at, min(at + BLOCK, len(data)))
            first = starts[::STRETCH]
            marks.append(np.stack([self.units + np.arange(0, len(starts), STRETCH), points + np.append(0, np.cumsum(begins))[first], at + first], axis=1))
            self.units += len(starts)
            points += int(begins.sum())
        # Widths lie between the beginnings of stretches; the last one ends with the text.
        marks.append(np.array([[self.units, points, len(data)]]))
        self.lanes = [np.diff(np.concatenate(marks), axis=0)]
        while len(self.lanes[-1]) > FAN_OUT:
            below = self.lanes[-1]
            self.lanes.append(np.add.reduceat(below, np.arange(0, len(below), FAN_OUT)))

    def _starts(self, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
        """Where units start from byte ``lo`` to ``hi``, and which bytes there begin a character."""
        part = self.data[lo:hi]
        letter = LETTER[part]
        after_letter = np.append(lo > 0 and LETTER[self.data[lo - 1]], letter[:-1])
        begins = BEGINS[part]
        return np.flatnonzero(begins & ~(letter & after_letter)), begins

    def find(self, rank: int) -> tuple[int, int]:
        """The code points and the bytes before the unit with ``rank`` others before it."""
        at, points, place = 0, 0, 0
        for lane in reversed(self.lanes):
            at *= FAN_OUT
            while at < len(lane) and lane[at, 0] <= rank:
                units, wide, long = lane[at].tolist()
                rank, points, place, at = rank - units, points + wide, place + long, at + 1
            if at == len(lane):
                return points, place
        starts, begins = self._starts(place, place + int(self.lanes[0][at, 2]))
        return points + int(begins[: starts[rank]].sum()), place + int(starts[rank])


def draws(doc_id: object, seed: str) -> list[int]:
    """Four random numbers below 2^32 that belong to a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(seed: str):
    """Arrow batches of doc_id and text to what ``fill_in_middle`` returns."""
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0), batch.column(1), strict=True):
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                units = UnitList(np.frombuffer(text, np.uint8))
                one, two, plain, order = draws(doc_id.as_py(), seed)
                if not text or any(m in text for m in marks) or plain % 100 >= PLAIN_FROM:
                    rows.append((units.units, "plain", None, None, text))
                    continue
                ends = sorted(h % (units.units + 1) for h in (one, two))
                (first, a), (second, b) = map(units.find, ends)
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                if order % 100 < SUFFIX_FIRST_BELOW:
                    form, parts = "spm", (marks[1], suffix, marks[0], prefix, marks[2], middle)
                else:
                    form, parts = "psm", (marks[0], prefix, marks[1], suffix, marks[2], middle)
                rows.append((units.units, form, first, second - first, b"".join(parts)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            )

    return run


def fill_in_middle(docs: DataFrame, seed: str = SEED) -> DataFrame:
    """Every text with its middle moved to the end: doc_id, n, form, prefix_chars, middle_chars, output.

    n is the number of units.  In the form ``psm`` the suffix follows the
    prefix, in ``spm`` it comes first.  Texts that are null, empty or hold a
    mark stay ``plain``, as does a share of all others; their output is the text
    itself and their widths are null.  The same doc_id and text always give the
    same row, so repeated rows do too, and an empty table gives none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(rearrange(seed), f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return rows.withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    parts = F.split(output, MARKS)
    psm, spm = (F.concat(*(F.get(parts, F.lit(i)) for i in order)) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infill_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's rearranged text and of the text restored from it."""
    out = fill_in_middle(read_table(spark, sf_dir, "documents"))
    restored = restore(F.col("output"), F.col("form"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )
