"""Exact token counts of every prefix of a text, for byte-pair tokenizers.

In a byte-pair encoding the last token of a prefix follows from the last
tokens of shorter prefixes: it is the one token that ends there and that the
merge rules would not join or break against the token before it.  One pass
over a text therefore gives the token count at each of its prefixes.  These
counts are stored, as the steps from one character to the next.  How many tokens
a whole or truncated text has, and how much of it fits a budget, are then
lookups, for any length and budget.

Encoding never crosses the start of a white-space run that follows other text,
so each such piece is solved once and remembered by the worker.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlake.llm.scratch import Scratch
from visitlake.sources.tables import read_table

LIMIT = 512
MEMORY = 1_000_000
LONG = 64
STEM = 4
NEVER = 1 << 60
STEP = np.int16

# How the tokenizer cuts text before it applies merges.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PARTS = regex.compile("|".join(CONTRACTIONS) + rf"| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD = regex.compile(r"\p{L}+")
PIECES = regex.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACES = "".join(c for c in map(chr, range(0x3001)) if regex.match(f"[{SPACE}]", c))


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable bytes for themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def as_steps(counts: list[int]) -> bytes:
    """Counts after each character as steps from one to the next, the first from 0."""
    return array("h", map(sub, counts, [0, *counts])).tobytes()


class PrefixCounter:
    """Token counts of prefixes under one vocabulary."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in reversed(self.rank)}
        self.tokens = {*self.parts, *(bytes([b]) for b in range(256))}
        self.longest = max(map(len, self.tokens))
        special = [t["content"] for t in spec.get("added_tokens") or []]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.followers: dict[bytes, dict[bytes, bool]] = {}
        self.pairs = 0  # in all of ``followers``
        # What may follow, and counts, at each byte of the beginnings that many parts share.
        self.stems: dict[bytes, tuple[list, list]] = {}
        # Counts by part; steps by piece, and by piece without the space that it begins with.
        self.parts_known: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.known_after_space: dict[str, bytes] = {}
        self.same: dict[bytes, bytes] = {}  # most values are equal to others, and are held once

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (1) end of a token while it is merged, and until which merge."""
        if (token, side) not in self.edges:
            if token in self.parts:
                inner = self.edge(self.parts[token][side], side)
                self.edges[token, side] = [*inner[:-1], (inner[-1][0], self.rank[self.parts[token]]), (token, NEVER)]
            else:
                self.edges[token, side] = [(token, NEVER)]
        return self.edges[token, side]

    def side_by_side(self, a: bytes, b: bytes) -> bool:
        """Whether token ``b`` can follow token ``a``: no merge joins their ends before each is complete."""
        left, right, i, j = self.edge(a, 1), self.edge(b, 0), 0, 0
        while True:
            (x, until_x), (y, until_y) = left[i], right[j]
            # Of equal merges the one further left comes first.
            joined = self.rank.get((x, y), NEVER)
            if joined < until_x and joined <= until_y:
                return False
            if until_x == until_y == NEVER:
                return True
            if until_x <= until_y:
                i += 1
            else:
                j += 1

    def fits(self, after: dict, token: bytes) -> bool:
        """Whether ``token`` can follow the token that ``after`` belongs to, which it holds under the empty key."""
        answer = after.get(token)
        if answer is None:
            answer = after[token] = self.side_by_side(after[b""], token)
            self.pairs += 1
        return answer

    def extend(self, data: bytes, after: list, count: list) -> tuple[list, list]:
        """Go on to the end of ``data`` with what may follow the last token of each prefix, and the prefix's tokens."""
        tokens, followers = self.tokens, self.followers
        for end in range(len(count), len(data) + 1):
            # Exactly one token fits; short ones are the likeliest.
            for begin in range(end - 1, max(-1, end - 1 - self.longest), -1):
                token = data[begin:end]
                if token not in tokens:
                    continue
                fits = not begin or after[begin].get(token)
                if fits or fits is None and self.fits(after[begin], token):
                    after.append(followers.setdefault(token, {b"": token}))
                    count.append(count[begin] + 1)
                    break
        return after, count

    def merged(self, part: str) -> list[int]:
        """Counts after each character of a part within which merges are free."""
        data = part.encode("utf-8", "surrogatepass")
        stem = data[:STEM]
        if stem not in self.stems:
            self.stems[stem] = self.extend(stem, [None], [0])
        after, count = self.stems[stem]
        _, count = self.extend(data, after[:], count[:])
        return [c for c, b in zip(count[1:], data[1:] + b" ", strict=True) if b & 0xC0 != 0x80]

    def piece(self, text: str) -> list[int]:
        """Counts after each character of a piece."""
        out, done = [], 0
        for found in self.special.finditer(text) if self.special else ():
            # Until its last character a special token is ordinary text.
            inside = self.plain(text[done : found.end()])
            before = inside[found.start() - done - 1] if found.start() > done else 0
            base = out[-1] if out else 0
            out += [base + c for c in inside[:-1]] + [base + before + 1]
            done = found.end()
        base = out[-1] if out else 0
        return out + [base + c for c in self.plain(text[done:])]

    def plain(self, text: str) -> list[int]:
        """Counts after each character of a piece taken as ordinary text throughout."""
        out: list[int] = []
        base = 0
        for part in PARTS.findall(text):
            inside = self.part(part)
            base, before = base + inside[-1], base
            out += [before + c for c in inside]
        # The last space before a word is apart from the others only once the word begins.
        spaces = len(text) - len(text.lstrip(SPACES))
        return self.merged(text[:spaces]) + out[spaces:] if spaces > 1 else out

    def part(self, part: str) -> list[int] | bytes:
        """Counts after each character of a part."""
        found = self.parts_known.get(part)
        if found is None:
            # A word that has been a piece by itself is not held twice.
            steps = self.known_after_space.get(part[1:]) if part[0] == " " else None
            if steps is not None and not (self.special and self.special.search(part)):
                return list(accumulate(array("h", steps)))
            found = self.merged(part)
            if part in CONTRACTIONS and len(part) > 2:
                found[1] = 2  # cut short, it is an apostrophe and a letter
            if len(part) < LONG:
                found = self.hold(self.parts_known, part, bytes(found))
        return found

    def hold(self, memory: dict[str, bytes], text: str, value: bytes) -> bytes:
        """Remember a value for a text."""
        memory[text] = value = self.same.setdefault(value, value)
        return value

    def forget(self) -> None:
        """Make room where too much is remembered.  Common texts come early, so the first half of each memory stays."""
        if len(self.known) + len(self.known_after_space) + len(self.parts_known) > MEMORY:
            for memory in (self.known, self.known_after_space, self.parts_known):
                for _ in range(len(memory) - len(memory) // 2):
                    memory.popitem()
            self.same.clear()
        if self.pairs + len(self.stems) > MEMORY // 2:
            self.followers.clear()
            self.stems.clear()
            self.pairs = 0

    def pieces(self, pieces: list[str], known: dict[str, bytes], lead: str) -> list[bytes] | None:
        """The steps of pieces that each follow ``lead``; None if a run of spaces joins two of them."""
        found = list(map(known.get, pieces))
        if None in found:
            for i, steps in enumerate(found):
                if steps is None:
                    x = pieces[i]
                    if lead and (not x or x[0] in SPACES or x[-1] in SPACES):
                        return None
                    if lead and WORD.fullmatch(x) and not (self.special and self.special.search(x)):
                        # One part, which is not held a second time.
                        found[i] = as_steps(self.parts_known.get(lead + x) or self.merged(lead + x))
                    else:
                        found[i] = as_steps(self.prefixes(lead + x))
                    if len(x) < LONG:
                        found[i] = self.hold(known, x, found[i])
            self.forget()
        return found

    def steps(self, text: str) -> bytes:
        """By how much each character of a text changes the count, as ``STEP`` integers.

        The text is cut where no token ever crosses, mostly at single spaces.
        """
        first, *rest = text.split(" ")
        if not first or first[-1] not in SPACES:
            found = self.pieces(rest, self.known_after_space, " ")
            if found is not None:
                return b"".join([as_steps(self.prefixes(first)), *found])
        return b"".join(self.pieces(PIECES.findall(text), self.known, ""))

    def prefixes(self, text: str) -> list[int]:
        """Counts after each character of a text."""
        out: list[int] = []
        base = 0
        for piece in PIECES.findall(text):
            out += [base + c for c in self.piece(piece)]
            base = out[-1]
        return out


@cache
def counter(spec: str) -> PrefixCounter:
    """The worker's counter for a tokenizer file's content, kept from task to task."""
    return PrefixCounter(json.loads(spec))


def load(path: str) -> str:
    """The content of a tokenizer file on the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def store_prefixes(docs: DataFrame, spec: str) -> DataFrame:
    """doc_id, n_bytes, n_chars and ``steps``, which hold the exact token count at every prefix.

    A null text counts as empty.  Special tokens that occur in a text count as
    one token each; none are added.  Every row gives a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = counter(shared.value).steps
        for batch in batches:
            found = pa.array([steps(t.as_py() or "") for t in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], ["doc_id", "n_bytes", "n_chars", "steps"])

    size = lambda measure: F.coalesce(measure("text"), F.lit(0)).cast("long")
    docs = docs.select("doc_id", size(F.octet_length).alias("n_bytes"), size(F.char_length).alias("n_chars"), "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_chars bigint, steps binary")


def count_within(steps: bytes, chars: int) -> int:
    """The tokens of a text cut after ``chars`` characters."""
    return int(np.frombuffer(steps, STEP)[:chars].sum(dtype=np.int64))


def longest_within(steps: bytes, budget: int) -> int:
    """The length of the longest prefix with ``budget`` tokens at most."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, STEP), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


@F.pandas_udf(T.LongType())
def tokens_within(steps: pd.Series, chars: pd.Series) -> pd.Series:
    """``count_within`` for columns of stored steps and numbers of characters."""
    return pd.Series(map(count_within, steps, chars), dtype="int64")


@F.pandas_udf(T.LongType())
def chars_within(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """``longest_within`` for columns of stored steps and budgets."""
    return pd.Series(map(longest_within, steps, budget), dtype="int64")


def count_tokens(stored: DataFrame, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit and fits_chars, the longest prefix with ``limit`` tokens at most.

    All counts are looked up in what ``store_prefixes`` has stored.
    """
    found = stored.select("doc_id", "n_bytes", tokens_within("steps", "n_chars").alias("n_tokens"), chars_within("steps", F.lit(limit)).alias("fits_chars"))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fits_chars")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document under a byte-level vocabulary of 50,000 merges."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = Scratch(spark, "tokens").save(store_prefixes(read_table(spark, sf_dir, "documents"), load(path)), "prefixes")
    return count_tokens(stored)
