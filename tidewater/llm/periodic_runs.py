"""Find stretches of text that repeat themselves, by block convolution.

A run is a longest stretch of words with period q that holds at least two periods. For each power
of two B the words are cut into blocks of B. A run with a period of 2B to 4B - 1 words holds a whole
block that occurs again one period later, so each block is compared with the window in which that
occurrence must start. All distances are compared at once: the sum of squared differences between
block and window comes from three number-theoretic transforms, exact in whole numbers, and it is
zero where the block occurs. Each such distance is extended to both sides as far as words agree.

The texts of a batch are searched together, and each is searched whole, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tidewater.llm.texts import NOT_SPACE, byte_symbols, chunks, mixed, ranges, spans_hashed, words

#: A prime below 2^32 with roots of unity of every order up to 2^30, more than a text can have words.
PRIME = 3 * 2 ** 30 + 1
GENERATOR = 5
#: Numbers that are transformed at a time, if a single block doesn't need more.
BATCH = 1 << 18
_P = np.uint64(PRIME)
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), False)


def periodic_runs(docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All runs of each text, and the text with each run cut down to its first period.

    Words are runs of anything but ASCII white space, compared as they are (by 64-bit hashes). A run
    has at least ``least`` words, and at least twice its smallest period. Returns the id, n_words,
    runs (start, length and period, counted in words from 0, by start and then period) and
    collapsed: the words that no run covers after its first period, joined by single spaces.

    Null, empty and blank texts have no words, no runs and an empty collapsed text. Each row is a
    text of its own, also when ids repeat or are null. Other columns are left out.
    """
    if least < 8:
        raise ValueError("a run has to have at least 8 words")
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField(id_column, id_type), T.StructField("n_words", T.LongType()),
                           T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    return docs.select(id_column, text_column).mapInArrow(partial(_searched, least=least), schema)


def _searched(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        at = 0
        for c in chunks([pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(1)], ["id", "text"])]):
            found = words(c, NOT_SPACE)
            hashes = spans_hashed(byte_symbols(c.data), found.starts, found.ends)
            starts, ends, periods = runs(hashes, found.bounds, least)
            doc = np.searchsorted(found.bounds, starts, "right") - 1

            covered = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(covered, starts + periods, 1)
            np.add.at(covered, ends, -1)
            kept = np.cumsum(covered[:-1]) == 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(at, len(c.ids)), pa.array(np.diff(found.bounds)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(c.ids) + 1)).astype(np.int32)), pa.StructArray.from_arrays(
                    [pa.array(starts - found.bounds[doc]), pa.array(ends - starts), pa.array(periods)], ["start", "length", "period"])),
                _joined(c.data, found.starts, found.ends, found.bounds, kept)], [batch.schema.names[0], "n_words", "runs", "collapsed"])
            at += len(c.ids)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[kept]
    starts, sizes = starts[kept], (ends - starts)[kept] + 1
    out = np.append(data, np.uint8(0x20))[np.minimum(ranges(starts, sizes), len(data))]
    stops = np.cumsum(sizes)
    out[stops - 1] = 0x20
    last = np.append(of[1:] != of[:-1], True) if len(of) else np.zeros(0, bool)
    stay = np.ones(len(out), bool)
    stay[stops[last] - 1] = False
    lengths = np.zeros(len(bounds) - 1, np.int64)
    np.add.at(lengths, of, sizes)
    lengths[of[last]] -= 1
    offsets = np.append(0, np.cumsum(lengths))
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(out[stay].tobytes())).cast(pa.string())


def runs(items: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs within the ranges between ``bounds``, by start and period."""
    n = len(items)
    longest = int(np.diff(bounds).max(initial=0))
    found = [np.zeros((3, 0), np.int64)]
    if longest >= least:
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        equal = Comparison(items, doc)
        wait = equal.next_occurrence()
        size = 2
        while size == 2 or 4 * size <= longest:
            # All words of a block that occurs again come back within its window.
            wait = np.maximum(wait[0::2], wait[1::2]) if len(wait) % 2 == 0 else np.maximum(wait[0::2], np.append(wait[1::2], n))
            blocks = np.flatnonzero(wait < 4 * size) * size
            blocks = blocks[blocks + size <= n]
            nearest = 1 if size == 2 else 2 * size
            inside = _reach(np.concatenate(found, axis=1), size, n)
            blocks = blocks[inside[blocks] < blocks + 5 * size - 1]
            found.append(_extended(equal, *_seeds(equal, blocks, size, nearest, inside), size, least))
            size *= 2
    starts, ends, periods = np.concatenate(found, axis=1)
    # A run has each multiple of its period as a period too; the smallest one counts.
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    first = np.append(True, (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1]))[:len(starts)]
    starts, ends, periods = starts[first], ends[first], periods[first]
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


def _reach(found: np.ndarray, size: int, n: int) -> np.ndarray:
    """How far the known runs with periods of up to ``size`` that start at or before a word reach."""
    reach = np.zeros(n, np.int64)
    near = found[:, found[2] <= size]
    np.maximum.at(reach, near[0], near[1])
    return np.maximum.accumulate(reach)


def _seeds(equal: Comparison, blocks: np.ndarray, size: int, nearest: int, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and distances, up to 4 * size - 1, at which they occur again.

    A block and its occurrence within one known run of a smaller period (``inside`` is how far such
    runs reach) tell nothing new: whatever their distance repeats has that period too.
    """
    width = 4 * size
    at, away = [], []
    for k in range(0, len(blocks), max(1, BATCH // width)):
        own = blocks[k:k + max(1, BATCH // width)]
        row, lag = np.nonzero(_differences(equal.codes, own, size, nearest) == 0)
        start, distance = own[row], lag + nearest
        new = inside[start] < start + distance + size
        at.append(start[new])
        away.append(distance[new])
    if not at:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, away = np.concatenate(at), np.concatenate(away)
    fits = at + away + size <= len(equal.doc)
    at, away = at[fits], away[fits]
    true = equal.spans(at, at + away, size)
    return at[true], away[true]


def _differences(codes: np.ndarray, blocks: np.ndarray, size: int, nearest: int) -> np.ndarray:
    """The sum of squared differences, modulo PRIME, between each block and what is ``nearest`` to 4 * size - 1 words further on."""
    width, lags = 4 * size, 4 * size - nearest
    reach = lags + size - 1
    # Past the end comes a code that may equal another; what it finds there is dropped later.
    index = np.minimum(blocks[:, None] + nearest + np.arange(reach), len(codes) - 1)
    window, block = np.zeros((2, len(blocks), max(width, 1 << (reach - 1).bit_length())), np.uint64)
    window[:, :reach] = codes[index]
    block[:, :size] = codes[blocks[:, None] + np.arange(size)]
    root = pow(GENERATOR, (PRIME - 1) // window.shape[1], PRIME)
    back = pow(root, -1, PRIME)
    product = _transformed(_transformed(window, root) * _transformed(block, back) % _P, back)[:, :lags]
    product = product * np.uint64(pow(window.shape[1], -1, PRIME)) % _P
    squares = np.cumsum(window * window % _P, axis=1)
    inner = squares[:, size - 1:size - 1 + lags].copy()
    inner[:, 1:] -= squares[:, :lags - 1]
    own = (block * block % _P).sum(axis=1, keepdims=True)
    return (inner + own + np.uint64(2) * (_P - product)) % _P


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % _P])
    return out[:n]


def _transformed(rows: np.ndarray, root: int) -> np.ndarray:
    """The number-theoretic transform of each row; ``root`` is a root of unity of the rows' length."""
    count, n = rows.shape
    powers = _powers(root, max(n // 2, 1))
    rows, half, step = rows.reshape(count, n, 1), n // 2, 1
    while half:
        low, high = rows[:, :half], rows[:, half:]
        out = np.empty((count, half, 2, step), np.uint64)
        total = low + high
        out[:, :, 0] = np.where(total >= _P, total - _P, total)
        out[:, :, 1] = np.where(low >= high, low - high, low + _P - high) * powers[::step, None] % _P
        step *= 2
        rows, half = out.reshape(count, half, step), half // 2
    return rows.reshape(count, n)


def _extended(equal: Comparison, at: np.ndarray, away: np.ndarray, size: int, least: int) -> np.ndarray:
    """The longest stretches around the given blocks that repeat after the given distances, if they are runs."""
    order = np.lexsort((at, away))
    at, away = at[order], away[order]
    # Neighbouring blocks with one distance are one stretch, and less than a block is missing at either end.
    joins = (away[1:] == away[:-1]) & (at[1:] == at[:-1] + size)
    first, last = np.append(True, ~joins)[:len(at)], np.append(~joins, True)[:len(at)]
    starts, ends, away = at[first], at[last] + size, away[first]
    starts = starts - equal.agreeing(starts, starts + away, size, -1)
    ends = ends + equal.agreeing(ends, ends + away, size, 1) + away
    long = ends - starts >= np.maximum(least, 2 * away)
    return np.stack([starts[long], ends[long], away[long]])


class Comparison:
    """Words of several texts, prepared for comparing stretches of them; words of different texts differ."""

    def __init__(self, items: np.ndarray, doc: np.ndarray):
        self.doc = doc
        self.items = mixed(items + mixed(doc.astype(np.uint64) + np.uint64(1)))
        self.codes = self.items % _P
        # Two sums over powers of different bases tell any two stretches apart but for a chance of about n^2 / 2^63.
        self.sums = []
        for base, codes in ((1_000_003, self.codes), (998_244_353, (self.items >> np.uint64(32)) % _P)):
            powers = _powers(base, len(items) + 1)
            self.sums.append((np.append(np.uint64(0), np.cumsum(codes * powers[:-1] % _P)) % _P, powers))

    def next_occurrence(self) -> np.ndarray:
        """How far each word is from its next occurrence in its text; the number of all words if there is none."""
        n = len(self.items)
        order = np.argsort(self.items, kind="stable")
        again = np.flatnonzero(self.items[order[1:]] == self.items[order[:-1]])
        wait = np.full(n, n)
        wait[order[again]] = order[again + 1] - order[again]
        return wait

    def spans(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the ``size`` words from a on equal those from b on, where a < b."""
        same = np.ones(len(a), bool)
        for sums, powers in self.sums:
            one, two = sums[a + size] + _P - sums[a], sums[b + size] + _P - sums[b]
            same &= one % _P * powers[b - a] % _P == two % _P
        return same

    def agreeing(self, a: np.ndarray, b: np.ndarray, limit: int, way: int) -> np.ndarray:
        """How many words on from a and b (before them if ``way`` is -1) agree, if fewer than ``limit``, a power of two."""
        count = np.zeros(len(a), np.int64)
        room = len(self.items) - b if way > 0 else a
        step = limit // 2
        while step:
            fits = np.flatnonzero(count + step <= room)
            move = count[fits] if way > 0 else -count[fits] - step
            count[fits[self.spans(a[fits] + move, b[fits] + move, step)]] += step
            step //= 2
        return count
