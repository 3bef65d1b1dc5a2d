"""Document fingerprints that tell how much of one text lies within another.

A text is cut into all its shingles, strings of ``SHINGLE`` bytes, and every
shingle whose hash lies in the lowest 1/``SCALE`` of all hash values is kept.
The same hashes are kept wherever a shingle occurs, so the fingerprint of a
short text is contained in that of a long one to the same share as the text
itself, and two fingerprints merge into that of both texts together.  The
size of a fingerprint grows with its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from visitlake.llm.repeats import CHUNK, Rolling
from visitlake.llm.words import U

SHINGLE = 20
SCALE = 32
LIMIT = (1 << 64) // SCALE


def lowest_hashes(data: np.ndarray) -> np.ndarray:
    """The sorted distinct shingle hashes of ``data`` below the limit; without any, the smallest hash of all.

    Data shorter than a shingle is one shingle, empty data has none.
    """
    width = min(SHINGLE, len(data))
    kept, least = [np.zeros(0, U)], []
    for at in range(0, len(data) - width + 1 if width else 0, CHUNK):
        piece = data[at : at + CHUNK + width - 1]
        starts = np.arange(len(piece) - width + 1)
        hashes = Rolling(piece).between(starts, starts + width) >> U(1)
        kept.append(hashes[hashes < U(LIMIT >> 1)])
        least.append(hashes.min())
    found = np.unique(np.concatenate(kept))
    return found if len(found) or not least else np.array([min(least)], U)


@F.arrow_udf(ArrayType(LongType()))
def _fingerprint(texts: pa.Array) -> pa.Array:
    found = [lowest_hashes(np.frombuffer(text.as_buffer() or b"", np.uint8)) for text in texts]
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, U), *found]).astype(np.int64)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, an ascending array of hashes; a null text counts as empty and has none."""
    return _fingerprint(F.coalesce(text, F.lit("")))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of all shingles that two fingerprints stand for."""
    both = F.array_sort(F.array_union(a, b))
    below = F.filter(both, lambda x: x < F.lit(LIMIT >> 1))
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that the larger one has, from 0 to 1.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(fingerprint: Column) -> Column:
    """The hashes as lower-case hexadecimal digits, 16 each."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
