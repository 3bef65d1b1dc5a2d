"""Vectorised word splitting and hashing over Arrow text columns.

A word is a run of bytes other than the space and the control characters 9 to
13.  Words and sequences of words are compared by 64-bit hashes, so that two
different ones are taken for equal about once in 10^19 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BLOCK_BYTES = 1 << 20
MULTIPLIER = U(0x9E3779B97F4A7C15)

SPACES = (9, 10, 11, 12, 13, 32)
IN_WORD = np.ones(256, bool)
IN_WORD[list(SPACES)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=U))
BYTE_VALUE_FOLDED = BYTE_VALUE.copy()
BYTE_VALUE_FOLDED[65:91] = BYTE_VALUE[97:123]


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the multiplier, from its first."""
    return np.multiply.accumulate(np.full(n, MULTIPLIER, U))


_POWERS = powers(1 << 12)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of the bytes ``starts[i]:ends[i]`` for every i; the runs are in order and not empty."""
    global _POWERS
    out = np.empty(len(starts), U)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + BLOCK_BYTES, "right")))
        first, lengths = starts[lo], ends[lo:hi] - starts[lo:hi]
        if (longest := int(lengths.max())) > len(_POWERS):
            _POWERS = powers(2 * longest)
        at = np.cumsum(lengths) - lengths
        offset = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
        where = offset + np.repeat(starts[lo:hi] - first, lengths)
        terms = values[data[first : ends[hi - 1]][where]] * _POWERS[offset]
        out[lo:hi] = np.add.reduceat(terms, at)
        lo = hi
    if len(_POWERS) > 1 << 20:
        _POWERS = _POWERS[: 1 << 12].copy()
    return mix(out)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, row bounds within the bytes); a null text is empty.

    A block holds up to ``block_bytes``, or one longer text.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + block_bytes, "right")) - 1)
        yield lo, hi, data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each row's words begin and end in that list."""
    inside = IN_WORD[data]
    change = np.empty(len(data) + 1, bool)
    if len(data):
        change[0], change[-1] = inside[0], inside[-1]
        np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    else:
        change[0] = False
    # Where one row's last word touches the next row's first word, a boundary lies between them.
    cuts = np.unique(bounds[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    edges = np.flatnonzero(change)
    starts, ends = edges[0::2], edges[1::2]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (``fold``: A to Z count as a to z), and each row's bounds in that list."""
    starts, ends, rows = word_spans(data, bounds)
    return run_hashes(data, starts, ends, BYTE_VALUE_FOLDED if fold else BYTE_VALUE), rows


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words; entry i begins at word i."""
    n = max(len(words) - length + 1, 0)
    out = words[:n].copy()
    for k in range(1, length):
        out *= MULTIPLIER
        out += words[k : n + k]
    return mix(out + U(length))


def shingle_sets(column: pa.Array, length: int, whole_if_short: bool) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, lower-cased in A to Z.

    A text of fewer words has its whole sequence as its one shingle where
    ``whole_if_short``, else none.  A null text, or one without words, has none.
    """
    for lo, hi, data, bounds in text_blocks(column):
        words, rows = word_hashes(data, bounds, fold=True)
        grams = sequence_hashes(words, length)
        for i in range(hi - lo):
            a, b = rows[i], rows[i + 1]
            if b - a >= length:
                yield np.unique(grams[a : b - length + 1])
            else:
                yield sequence_hashes(words[a:b], b - a) if whole_if_short and b > a else np.zeros(0, U)
