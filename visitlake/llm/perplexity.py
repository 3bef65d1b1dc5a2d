"""Scoring texts with a class-based bigram model.

Words are sorted into classes by exchange clustering: each word moves to the
class that makes the observed word sequence likeliest.  The probability of a
word is that of its class after the class before, times that of the word
within its class.  The commonest words are clustered first, one after another;
from then on all words of the training texts choose their classes side by
side, by the classes they stand next to.

Words are counted over all training texts.  The counts and classes of frequent
words travel to every task, in a table of bounded size; those of all others
reach the texts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.language import held_out
from visitlake.llm.scratch import Scratch
from visitlake.llm.words import BYTE_VALUE_FOLDED, run_hashes, text_blocks, word_spans
from visitlake.sources.tables import read_table

FREQUENT = 400_000
FIRST = 500
CLASSES = 24
EXCHANGES = 8
PASSES = 4
ADDED = 0.1
ROWS = 1 << 16
UNKNOWN = 255

# The end of a text is a token like a word, and has class 0 to itself.
END = 0

# What a word stands next to: a class after it, a class before it, or itself.  The last cell holds its count and class.
BEFORE = CLASSES
ITSELF = 2 * CLASSES
OWN_ROW = ITSELF + 1
CELLS = OWN_ROW + 1


def block_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block of texts as hashes, with an end after each text; and each text's bounds."""
    starts, ends, rows = word_spans(data, bounds)
    words = run_hashes(data, starts, ends, BYTE_VALUE_FOLDED).astype(np.int64)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of text to word and n; a word may come several times."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        words, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([n for _, n in held])).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

    for batch in batches:
        for _, _, data, bounds in text_blocks(batch.column(0)):
            held.append(np.unique(block_tokens(data, bounds)[0], return_counts=True))
            size += len(held[-1][0])
            if size > 1 << 20:
                yield flush()
                size = 0
    if held:
        yield flush()


@dataclass
class ClassModel:
    """What every task knows: the frequent words with their counts and classes, and how classes follow each other."""

    words: np.ndarray  # sorted hashes, with the end of a text
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    unseen: int  # the class of words met for the first time
    steps: np.ndarray  # log10 probability of a class after another, less the class's word total


def finder(words: np.ndarray):
    """A function that tells where each token is in the sorted ``words``; -1 if it is not.

    Hashes are spread evenly, so the first bits of one lead to within a few
    places of it.
    """
    bits = max(len(words).bit_length(), 1)
    heads = np.arange(-(1 << (bits - 1)), 1 << (bits - 1))
    first = np.searchsorted(words, heads << (64 - bits))
    last = len(words) - 1

    def places(tokens: np.ndarray) -> np.ndarray:
        if last < 0:
            return np.full(len(tokens), -1, np.int32)
        at = np.minimum(first[(tokens >> (64 - bits)) + (1 << (bits - 1))], last)
        short = np.flatnonzero((words[at] < tokens) & (at < last))
        while len(short):
            at[short] += 1
            now = at[short]
            short = short[(words[now] < tokens[short]) & (now < last)]
        return np.where(words[at] == tokens, at, -1).astype(np.int32)

    return places


def encode(words: np.ndarray):
    """Arrow batches of text to blocks of tokens: their places in ``words``, and the hashes of those that it lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = finder(words)
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                tokens, _ = block_tokens(data, bounds)
                at = places(tokens)
                others = pa.array([tokens[at < 0]], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([at.tobytes()], pa.binary()), others], ["at", "others"])

    return run


def decode(words: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and the hashes of each block's tokens, after the end that comes before its first text."""
    end = finder(words)(np.array([END]))
    for batch in batches:
        for at, others in zip(batch.column(0), batch.column(1), strict=True):
            at = np.concatenate([end, np.frombuffer(at.as_buffer(), np.int32)])
            tokens = words[at]
            tokens[at < 0] = others.values.to_numpy()
            yield at, tokens


def count_steps(words: np.ndarray, unit: np.ndarray, size: int):
    """Blocks of tokens to counts of one unit after another: cell, n.  The last of ``unit`` is that of words not in ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for at, _ in decode(words, batches):
            total += np.bincount(unit[at[:-1]] * size + unit[at[1:]], minlength=size * size)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    return run


def square(counts: DataFrame, size: int) -> np.ndarray:
    """The sums of cell and n as a table of ``size`` rows and columns."""
    found = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def weight(x: np.ndarray) -> np.ndarray:
    """What a count adds to the log likelihood."""
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """The log likelihood of the classes' sequence, up to a constant for given words."""
    return float(weight(table).sum() - weight(table.sum(0)).sum() - weight(table.sum(1)).sum())


def fits(word: np.ndarray, cell: np.ndarray, n: np.ndarray, words: int, table: np.ndarray) -> np.ndarray:
    """The log likelihood, for each word in each class, of the classes it stands next to.

    Word ``word[i]`` stands ``n[i]`` times next to ``cell[i]``; ``table``
    counts one class after another.
    """
    near = np.zeros((words, CELLS))
    near[word, cell] = n
    table = table + ADDED
    after, before = np.log(table / table.sum(1, keepdims=True)), np.log(table / table.sum(0))
    out = near[:, :BEFORE] @ after.T + near[:, BEFORE:ITSELF] @ before + near[:, ITSELF, None] * np.diag(after)
    out[:, 0] = -np.inf
    return out


def exchange(steps: np.ndarray, classes: int = CLASSES, passes: int = EXCHANGES) -> np.ndarray:
    """The class of each unit; the last unit, the end of a text, has class 0 to itself.

    ``steps[i, j]`` counts unit j after unit i.  A unit moves to the class
    with the highest likelihood of all steps, given the other units' classes.
    """
    f = lambda x: x * np.log(np.maximum(x, 1))
    n = len(steps)
    order = np.argsort(-steps.sum(0)[: n - 1], kind="stable")
    of = np.zeros(n, np.int64)
    of[order] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.eye(classes)[of]
    between = member.T @ steps @ member
    for _ in range(passes):
        moved = 0
        for u in order:
            out, into, own = steps[u] @ member, steps[:, u] @ member, steps[u, u]
            a = of[u]
            out[a], into[a] = out[a] - own, into[a] - own
            between[a] -= out
            between[:, a] -= into
            between[a, a] -= own
            row, column = f(between + out) - f(between), f(between.T + into) - f(between.T)
            corner = np.diag(between)
            gain = row.sum(1) - np.diag(row) + column.sum(1) - np.diag(column) + f(corner + out + into + own) - f(corner)
            left, right = between.sum(1) + into, between.sum(0) + out
            gain -= f(left + out.sum() + own) - f(left) + f(right + into.sum() + own) - f(right)
            gain[0] = -np.inf
            b = int(np.argmax(gain))
            moved += a != b
            of[u] = b
            member[u] = np.eye(classes)[b]
            between[b] += out
            between[:, b] += into
            between[b, b] += own
        if not moved:
            break
    return of


def pack(word: np.ndarray, cell: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row for each word, with all it stands next to in one value: word, no ``near``, ``many``."""
    # Two plain sorts take less time than one by both columns.
    order = np.argsort(word)
    key = np.cumsum(np.diff(word[order], prepend=0) != 0) * CELLS + cell[order]
    order = order[again := np.argsort(key)]
    starts = np.flatnonzero(np.diff(key[again], prepend=-1))
    sums = np.add.reduceat(n[order], starts).astype(np.int64) * CELLS + cell[order[starts]] if len(starts) else starts
    word = word[order[starts]]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    bounds = pa.py_buffer((8 * np.append(first, len(word))).astype(np.int32))
    many = pa.Array.from_buffers(pa.binary(), len(first), [None, bounds, pa.py_buffer(sums)])
    return pa.RecordBatch.from_arrays([pa.array(word[first]), pa.nulls(len(first), pa.int64()), many], ["word", "near", "many"])


def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words and numbers of rows that hold one in ``near`` or several in ``many``."""
    many = batch.column(2)
    one = many.is_null().to_numpy(zero_copy_only=False)
    bounds = np.frombuffer(many.buffers()[1], np.int32)[many.offset : many.offset + len(many) + 1]
    sizes = np.where(one, 1, np.diff(bounds) // 8)
    out, single = np.empty(sizes.sum(), np.int64), np.zeros(sizes.sum(), bool)
    single[(np.cumsum(sizes) - sizes)[one]] = True
    out[single] = batch.column(1).drop_null().to_numpy()
    data = many.buffers()[2]
    out[~single] = np.frombuffer(data[bounds[0] : bounds[-1]] if data else b"", np.int64)
    return np.repeat(batch.column(0).to_numpy(), sizes), out


def meet(words: np.ndarray, classes: np.ndarray):
    """Blocks of tokens to how often each word stands next to each class, as ``pack`` returns it.

    Neighbours that are not in ``words``, or have no class yet, are left out.
    """
    of = np.append(classes, -1)  # a place of -1 has no class

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) * CELLS, np.int32)
        one = total.dtype.type(1)  # of another type, adding takes ten times as long
        held, size = [], 0  # of words that are not in ``words``

        def flush() -> pa.RecordBatch:
            word, cell = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            return pack(word, cell, np.ones(len(word), np.int64))

        for at, tokens in decode(words, batches):
            same = tokens[1:] == tokens[:-1]
            near = of[at]
            after = np.where(same, ITSELF, near[1:])
            before = np.where(same | (near[:-1] < 0), -1, BEFORE + near[:-1])
            for place, token, cell in ((at[:-1], tokens[:-1], after), (at[1:], tokens[1:], before)):
                known = (place >= 0) & (cell >= 0)
                np.add.at(total, place[known].astype(np.int64) * CELLS + cell[known], one)
                rare = (place < 0) & (cell >= 0)
                held.append((token[rare], cell[rare]))
                size += len(held[-1][0])
            if size > 1 << 20:
                yield flush()
                size = 0
        if held:
            yield flush()
        for lo in range(0, len(total), CELLS << 14):
            found = lo + np.flatnonzero(total[lo : lo + (CELLS << 14)])
            yield pack(words[found // CELLS], found % CELLS, total[found])

    return run


def beside_others(words: np.ndarray):
    """Blocks of tokens to the pairs whose neighbour is not in ``words``: word, side (the first cell for it), other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, tokens in decode(words, batches):
            apart = tokens[1:] != tokens[:-1]
            after, before = np.flatnonzero(apart & (at[1:] < 0)), np.flatnonzero(apart & (at[:-1] < 0))
            word, other = np.concatenate([tokens[after], tokens[before + 1]]), np.concatenate([tokens[after + 1], tokens[before]])
            side = np.repeat(np.array([0, BEFORE], np.int32), [len(after), len(before)])
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(side), pa.array(other)], ["word", "side", "other"])

    return run


def hold_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``beside_others`` sorted by other to one row for each other: other, words, sides.

    An other that goes on in the next batch has a row in each.
    """
    for batch in batches:
        other = batch.column(2).to_numpy()
        first = np.flatnonzero(np.append(True, other[1:] != other[:-1])[: len(other)])
        bounds = pa.array(np.append(first, len(other)), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, batch.column(i)) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(other[first]), *lists], ["other", "words", "sides"])


def meet_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``hold_neighbours`` with the other's class to how often each word stands next to each class, as in ``meet``."""
    for batch in batches:
        word, side = (batch.column(i).flatten().to_numpy() for i in (0, 1))
        cell = side + np.repeat(batch.column(2).to_numpy(), batch.column(0).value_lengths().to_numpy())
        yield pack(word, cell, np.ones(len(word), np.int64))


def count_beside(words: np.ndarray, classes: np.ndarray):
    """Rows of ``hold_neighbours`` with the other's class to counts of one class after another: word, cell, n.

    A word that is not in ``words`` comes with the class after it, for its own
    class has yet to be joined.  All other counts have no word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = finder(words)
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            word, side = (batch.column(i).flatten().to_numpy() for i in (0, 1))
            other = np.repeat(batch.column(2).to_numpy().astype(np.int64), batch.column(0).value_lengths().to_numpy())
            at = places(word)
            mine = classes[at]
            cell = np.where(side == BEFORE, other * CLASSES + mine, mine * CLASSES + other)
            total += np.bincount(cell[at >= 0], minlength=len(total))
            # Two words that both lack a class here stand in each other's rows; one of these counts.
            rare = (at < 0) & (side != BEFORE)
            yield pa.RecordBatch.from_arrays([pa.array(word[rare]), pa.array(other[rare]), pa.array(np.ones(rare.sum(), np.int64))], ["word", "cell", "n"])
        yield pa.RecordBatch.from_arrays([pa.nulls(len(total), pa.int64()), pa.array(np.arange(len(total))), pa.array(total)], ["word", "cell", "n"])

    return run


def count_between(stream: DataFrame, words: np.ndarray, classes: np.ndarray, beside: DataFrame, placed: DataFrame) -> np.ndarray:
    """The counts of one class after another, once every word has a class.

    ``beside`` has rows of ``hold_neighbours`` with the other's class.  Only
    pairs of two words that are not in ``words`` are shuffled.
    """
    size = CLASSES + 1  # the last stands for words that are not in ``words``
    table = square(stream.mapInArrow(count_steps(words, np.append(classes, CLASSES), size), "cell bigint, n bigint"), size)[:CLASSES, :CLASSES]
    pairs = beside.mapInArrow(count_beside(words, classes), "word bigint, cell bigint, n bigint").join(placed.select("word", "class"), "word", "left")
    table = table + square(pairs.select((F.coalesce("class", F.lit(0)) * CLASSES + F.col("cell")).alias("cell"), "n"), CLASSES)
    # One token comes after each.  What a class still lacks are words that are not in ``words`` and follow themselves.
    for r in placed.groupBy("class").agg(F.sum("n").alias("n")).collect():
        table[r["class"], r["class"]] += r["n"] - table[r["class"]].sum()
    return table


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by word to one row for each word: word, n, class, and the numbers for all it stands next to.

    The last word of a batch waits for the next, where it may go on.
    """
    word, near = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in chain(batches, [None]):
        end = len(word)
        if batch is not None:
            word, near = (np.concatenate([x, y]) for x, y in zip((word, near), unpack(batch), strict=True))
            end = int(np.searchsorted(word, word[-1])) if len(word) else 0
        if not end:
            continue
        new = np.diff(word[:end], prepend=word[0]) != 0
        n, cell = np.divmod(near[:end], CELLS)
        key = np.cumsum(new) * CELLS + cell
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        sums, cells = np.add.reduceat(n[order], starts), cell[order][starts]
        own = np.flatnonzero(cells == OWN_ROW)  # the last of each word
        bounds = np.concatenate([[0], own - np.arange(len(own))])
        count, of = np.divmod(sums[own], CLASSES + 1)
        packed = (sums * CELLS + cells)[cells != OWN_ROW]
        packed = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer((8 * bounds).astype(np.int32)), pa.py_buffer(packed)])
        owners = word[:end][order][starts][own]
        yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(count), pa.array((of - 1).astype(np.int32)), packed], ["word", "n", "class", "near"])
        word, near = word[end:], near[end:]


def neighbours(batch: pa.RecordBatch, size: int = 2000) -> Iterator[tuple[np.ndarray, ...]]:
    """For a few words at a time: their hashes, classes, and the word, cell and n of all they stand next to."""
    for lo in range(0, len(batch), size):
        part = batch.slice(lo, size)
        near = part.column(3)
        bounds = np.frombuffer(near.buffers()[1], np.int32)[near.offset : near.offset + len(near) + 1]
        data = near.buffers()[2]
        n, cell = np.divmod(np.frombuffer(data[bounds[0] : bounds[-1]] if data else b"", np.int64), CELLS)
        yield part.column(0).to_numpy(), part.column(2).to_numpy(), np.repeat(np.arange(len(part)), np.diff(bounds) // 8), cell, n


def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathered words to counts of one class after another: cell, n."""
    total = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in batches:
        for _, old, word, cell, n in neighbours(batch):
            mine = old[word]
            follows = (mine >= 0) & ((cell < BEFORE) | (cell == ITSELF))
            after = np.where(cell == ITSELF, mine, cell)
            np.add.at(total, (mine * CLASSES + after)[follows], n[follows])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])


def choose(table: np.ndarray):
    """Gathered words to word, n and the class that fits best between the classes each stands next to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for words, old, word, cell, n in neighbours(batch):
                best = np.argmax(fits(word, cell, n, len(old), table), 1)
                # Words that only stand next to words without a class are dealt out until those have one.
                lone = np.bincount(word, minlength=len(old)) == 0
                best[lone] = 1 + words[lone] % (CLASSES - 1)
                found.append(np.where(words == END, 0, best))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(found).astype(np.int32))], ["word", "n", "class"])

    return run


def cluster(stream: DataFrame, words: np.ndarray, frequent: Column, placed: DataFrame, work: Scratch) -> tuple[DataFrame, np.ndarray]:
    """Let every word choose its class, several times over: word, n and class; and the counts of one class after another.

    ``placed`` has all words with their first classes, -1 for none yet;
    ``frequent`` is the condition for those in ``words``.  In a pass all words
    choose at once, against the classes of the pass before.  That can overshoot,
    so the likeliest state is returned.
    """
    loose = stream.mapInArrow(beside_others(words), "word bigint, side int, other bigint")
    loose = loose.repartition("other").sortWithinPartitions("other")
    loose = work.save(loose.mapInArrow(hold_neighbours, "other bigint, words array<bigint>, sides array<int>"), "loose", ROWS)
    best, reached = None, -np.inf
    for turn in range(PASSES + 1):
        carried = placed.where(frequent).select("word", "class").toArrow()
        classes = carried["class"].to_numpy()[np.argsort(carried["word"].to_numpy())]
        beside = loose.join(placed.where(~frequent & (F.col("class") >= 0)).select(F.col("word").alias("other"), "class"), "other")
        beside = beside.select("words", "sides", "class")
        if turn == PASSES:  # no word chooses again, so their neighbours need not come together
            table = count_between(stream, words, classes, beside, placed)
        else:
            near = stream.mapInArrow(meet(words, classes), "word bigint, near bigint, many binary")
            others = beside.mapInArrow(meet_others, "word bigint, near bigint, many binary")
            own = placed.select("word", (F.col("n") * (CLASSES + 1) + F.col("class") + 1) * CELLS + OWN_ROW, F.lit(None))
            near = near.unionAll(others).unionAll(own).repartition("word").sortWithinPartitions("word")
            near = work.save(near.mapInArrow(gather, "word bigint, n bigint, class int, near binary"), "near", ROWS)
            table = square(near.mapInArrow(count_classes, "cell bigint, n bigint"), CLASSES)
        # Before the first pass most words have no class, so its likelihood says nothing.
        if turn:
            if likelihood(table) <= reached:
                break
            best, reached = (placed, table), likelihood(table)
        if turn < PASSES:
            placed = work.save(near.mapInArrow(choose(table), "word bigint, n bigint, class int"), "classes", ROWS)
            work.drop(near)
    work.drop(loose)
    return best


def learn(texts: DataFrame, work: Scratch) -> tuple[ClassModel, DataFrame]:
    """Fit a model to a column of texts.  Also returns word, n and class of all words that the model does not carry."""
    counts = work.save(texts.mapInArrow(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    # Words are frequent from the lowest count on that few enough of them reach.
    levels = sorted(((r["n"], r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    least, room = levels[0][0] + 1 if levels else 1, FREQUENT
    for n, words in levels:
        if words > room:
            break
        least, room = n, room - words
    frequent = (F.col("n") >= least) | (F.col("word") == END)
    carried = counts.where(frequent).toPandas().sort_values("word")
    word, count = carried["word"].to_numpy(np.int64), carried["n"].to_numpy(np.int64)

    table = np.zeros((CLASSES, CLASSES))
    placed = counts.withColumn("class", F.lit(0))
    if levels:
        stream = work.save(texts.mapInArrow(encode(word), "at binary, others array<bigint>"), "stream")
        # The commonest words get their first classes among themselves, all others standing as one.
        top = np.lexsort((word, -count))
        top = top[word[top] != END][:FIRST]
        unit = np.full(len(word) + 1, len(top))
        unit[top], unit[np.searchsorted(word, END)] = np.arange(len(top)), len(top) + 1
        size = len(top) + 2
        of = exchange(square(stream.mapInArrow(count_steps(word, unit, size), "cell bigint, n bigint"), size))
        first = work.spark.createDataFrame([(END, 0), *zip(word[top].tolist(), of.tolist())], "word bigint, class int")
        placed = counts.join(F.broadcast(first), "word", "left").select("word", "n", F.coalesce("class", F.lit(-1)).alias("class"))
        placed, table = cluster(stream, word, frequent, placed, work)
        work.drop(stream)

    # Words within a class share its total, and leave room for one word never seen.
    held, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in placed.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        held[r["class"]], kinds[r["class"]] = r["n"], r["k"]
    step = np.log10((table + ADDED) / (table + ADDED).sum(1, keepdims=True))
    within = np.log10(held + ADDED * (kinds + 1))
    within[0] = np.log10(held[0] + ADDED)  # an end is always the same token
    carried = placed.where(frequent).select("word", "class").toPandas().sort_values("word")
    classes = carried["class"].to_numpy(np.int32)
    # A new word is most likely of the class that has the most different words.
    unseen = 1 + int(np.argmax(kinds[1:]))
    model = ClassModel(word, count, classes, sum(n * k for n, k in levels), sum(k for _, k in levels), unseen, step - within)
    return model, placed.where(~frequent)


def look_up(model: ClassModel):
    """Arrow batches of doc_id and text to what the carried words tell, each token's class, and the words they lack."""
    logs, classes = np.append(np.log10(model.counts + ADDED), 0.0), np.append(model.classes, UNKNOWN).astype(np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done = TaskContext.get().partitionId() << 40, 0
        places = finder(model.words)
        for batch in batches:
            for lo, hi, data, bounds in text_blocks(batch.column(1)):
                tokens, rows = block_tokens(data, bounds)
                at = places(tokens)
                of, new = np.where(tokens == END, 0, classes[at]).astype(np.uint8), at < 0
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[rows])
                offsets = pa.py_buffer(rows.astype(np.int32))
                missing = np.concatenate([[0], np.cumsum(new)])[rows]
                columns = [
                    pa.array(task + done + np.arange(hi - lo)),
                    batch.column(0).slice(lo, hi - lo),
                    pa.array(np.diff(rows)),
                    pa.array(sums(~new).astype(np.int64)),
                    pa.array(sums(logs[at])),
                    pa.Array.from_buffers(pa.binary(), hi - lo, [None, offsets, pa.py_buffer(of)]),
                    pa.ListArray.from_arrays(pa.array(missing, pa.int32()), pa.array(tokens[new])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "known", "counted", "classes", "others"])
                done += hi - lo

    return run


def add_steps(model: ClassModel):
    """Add up the steps between the classes of each text's tokens.

    The last two columns are the classes and, for tokens whose class was
    joined, their number among those that lacked one with the class.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 200):
                batch = whole.slice(lo, 200)
                of = [np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column(batch.num_columns - 2)]
                bounds = np.cumsum([0, *map(len, of)])
                of = np.concatenate(of)
                lacking = np.flatnonzero(of == UNKNOWN)
                of = np.where(of == UNKNOWN, model.unseen, of)
                joined = batch.column(batch.num_columns - 1)
                number, found = np.divmod(joined.flatten().to_numpy(), CLASSES)
                sizes = joined.value_lengths().fill_null(0).to_numpy()
                of[lacking[np.repeat(np.searchsorted(lacking, bounds[:-1]), sizes) + number]] = found
                steps = model.steps[np.concatenate([[0], of[:-1]]), of]  # a text begins as if after an end
                columns = [*batch.columns[:-2], pa.array(np.add.reduceat(steps, bounds[:-1]))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], "steps"])

    return run


def score_texts(docs: DataFrame, model: ClassModel, others: DataFrame, work: Scratch) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs``.

    A text's tokens are its words and one end; a null text has only the end.
    ``base_score`` is the log10 probability under single-word frequencies,
    ``score`` that under the class model.  With nothing learned, words are
    unknown and equally likely.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {kind}, n_tokens bigint, known bigint, counted double, classes binary, others array<bigint>"
    part = work.save(docs.select("doc_id", "text").mapInArrow(look_up(model), schema), "known")
    rare = part.select("row", F.posexplode("others").alias("number", "word")).join(others, "word").groupBy("row")
    joined = F.collect_list(F.col("number").cast("bigint") * CLASSES + F.col("class")).alias("joined")
    rare = rare.agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + ADDED)).alias("more"), joined)
    # Words met for the first time count as 0.
    known = F.col("known") + F.coalesce("more_known", F.lit(0))
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0)) + (F.col("n_tokens") - known) * float(np.log10(ADDED))
    full = part.join(rare, "row", "left").select("doc_id", "n_tokens", known.alias("n_known"), counted.alias("words"), "classes", "joined")
    full = full.mapInArrow(add_steps(model), f"doc_id {kind}, n_tokens bigint, n_known bigint, words double, steps double")
    base = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    return full.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("words") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("words") + F.col("steps")).alias("score"),
    )


def perplexity(score: str = "score", tokens: str = "n_tokens"):
    """The perplexity that belongs to a log10 probability."""
    return F.pow(F.lit(10.0), -F.col(score) / F.col(tokens))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is: held_out, n_tokens, n_known, train_tokens, base_score, score."""
    work = Scratch(spark, "perplexity")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model, others = learn(docs.where(~held_out(10)).select("text"), work)
    scored = score_texts(docs, model, others, work)
    return scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
