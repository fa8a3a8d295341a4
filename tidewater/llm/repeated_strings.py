"""Remove byte strings that also occur in an earlier document, by sorting suffixes.

A suffix array of the whole corpus would repeat every byte once for each suffix it begins.
Here neighbouring suffixes travel together: the suffixes whose first ``length`` bytes have the
same least gram (their anchor) form a run, and a run is one short string. Splitters sampled from
the corpus deal the runs out by the leading bytes of their anchors, so equal strings meet in one
bucket. Buckets sort what can match by multikey quicksort, eight bytes at a time, and compare
neighbours. A splitter never parts equal anchors, so no match lies across two buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.parcels import (
    ITEMS, MARKS, PARCEL, cut_documents, dealt, marks, pack, parcels_of, partitions, rows, source, unpack,
)
from tidewater.llm.texts import NULL_ID, Chunk, byte_symbols, chunks, mixed, ranges, spans_hashed

GRAM = 8
#: Buckets for each partition, compared one after the other.
BUCKETS = 8
#: Extracts of texts, for each partition, from which the splitters come.
EXTRACTS = 60
_FLUSH = 8 << 20
_RUN = (np.dtype(np.int64), np.dtype(np.int32), np.dtype(np.uint8), np.dtype(np.uint8))
_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("content", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
    ("removed", pa.list_(pa.struct([("first_byte", pa.int32()), ("end_byte", pa.int32())]))),
])


def remove_repeated_strings(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the bytes covered by a string of ``length`` bytes that also starts
    in a document with a smaller id.

    Texts are UTF-8; matches never cross documents, overlaps count, and strings are judged on the
    input. Returns doc_id, content (the bytes left, which may cut a character), n_bytes, n_removed
    and the removed intervals of byte positions.

    A null text is empty, a null id sorts first. Rows that repeat an id count as one document and
    get the same cuts. An empty table gives an empty result. ``length`` lies between 16 and 200.
    """
    if not 16 <= length <= 200:
        raise ValueError("length must lie between 16 and 200")
    texts, parts = source(docs, id_column, text_column), partitions(docs)
    splitters, frequent = _splitters(texts, length, parts)
    cut = texts.mapInArrow(partial(_runs, length=length, parts=parts, splitters=splitters, frequent=frequent), PARCEL)
    found = dealt(cut, parts).mapInArrow(partial(_compared, length=length, parts=parts), PARCEL)
    return cut_documents(texts, found, parts, _cut,
                         "doc_id long, content binary, n_bytes long, n_removed long, removed array<struct<first_byte:int,end_byte:int>>")


def _splitters(texts: DataFrame, length: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the buckets, and the grams so frequent that one would fill a bucket.

    Both come from the anchors in ``EXTRACTS`` short extracts for each partition. They only balance
    the work; any choice gives the same result.
    """
    size = 4 * length
    place = F.pmod(F.xxhash64("id", F.length("text")), F.greatest(F.length("text") - size, F.lit(1))).cast("int")
    extracts = texts.where(F.length("text") >= length).select(F.xxhash64("id").alias("at"), F.substring("text", place + 1, size).alias("text"))
    batch = pa.RecordBatch.from_pylist([r.asDict() for r in extracts.orderBy("at").limit(EXTRACTS * parts).collect()],
                                       pa.schema([("at", pa.int64()), ("text", pa.string())]))
    frequent = np.zeros(0, np.uint64)
    for _ in range(2):
        anchors = np.sort(np.concatenate([np.zeros(0, np.uint64), *(_runs_of(c, length, frequent)[4] for c in chunks([batch]))]))
        if not len(frequent):
            seen, count = np.unique(anchors, return_counts=True)
            frequent = seen[count * parts * BUCKETS > len(anchors)] if len(anchors) > 8 * parts * BUCKETS else frequent
    cuts = np.linspace(0, len(anchors) - 1, parts * BUCKETS + 1).astype(int)[1:-1]
    return np.unique(anchors[cuts]) if len(anchors) else anchors, frequent


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; ``data`` ends in eight spare bytes."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))


def _least(order: np.ndarray, width: int) -> np.ndarray:
    """The least value in each stretch of ``width`` values."""
    have = 1
    while have * 2 <= width:
        order, have = np.minimum(order[:-have], order[have:]), have * 2
    return np.minimum(order[:len(order) - width + have], order[width - have:]) if width > have else order


def _runs_of(chunk: Chunk, length: int, frequent: np.ndarray):
    """The runs of a chunk: document, first and last start, anchor."""
    data = np.append(chunk.data, np.zeros(8, np.uint8))
    gram = _words_at(data)[:len(chunk.data)].astype(np.uint64)
    order = mixed(gram) >> np.uint64(33)
    if len(frequent):
        table = np.zeros(1 << 16, bool)
        table[mixed(frequent) >> np.uint64(48)] = True
        maybe = np.flatnonzero(table[order >> np.uint64(15)])
        order[maybe[np.isin(gram[maybe], frequent)]] |= np.uint64(1 << 31)
    order = order << np.uint64(32) | np.arange(len(order), dtype=np.uint64)
    count = np.maximum(np.diff(chunk.bounds) - length + 1, 0)
    starts = ranges(chunk.bounds[:-1], count)
    anchor = (_least(order, length - GRAM + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)))
    last = np.append(first[1:], len(starts)) - 1
    doc = np.searchsorted(np.cumsum(count), first, "right")
    return doc, starts[first], starts[last], anchor[first], gram[anchor[first]]


def _runs(batches: Iterable[pa.RecordBatch], length: int, parts: int, splitters: np.ndarray, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs packed by bucket. A run that a smaller document of the same task has too is marked
    at once, so that a passage in very many documents sends one run from each task."""
    def send(held: list):
        ids, place, before, more, gram, key, text = (np.concatenate(c) for c in zip(*held))
        size = more.astype(np.int64) + length
        starts = np.cumsum(size) - size
        order = np.lexsort((ids, key))
        fresh = np.append(True, key[order[1:]] != key[order[:-1]])
        least = ids[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        later = np.zeros(len(ids), bool)
        later[order] = ids[order] > least
        yield from marks(parts, ids[later], place[later], place[later] + size[later])
        rest = np.flatnonzero(~later)
        rest = rest[np.argsort(gram[rest], kind="stable")]
        to = np.searchsorted(splitters, gram[rest], "right")
        ends = np.searchsorted(to, np.arange(parts * BUCKETS + 1))
        for bucket, (a, b) in enumerate(zip(ends, ends[1:])):
            if b > a:
                own = rest[a:b]
                head = pack(ids[own], place[own], before[own], more[own])
                yield bucket // BUCKETS, ITEMS + bucket % BUCKETS, int(b - a), len(head).to_bytes(8, "little") + head + pack(text[ranges(starts[own], size[own])])

    def found():
        held, weight = [], 0
        for c in chunks(batches):
            if len(c.data) >= length:
                doc, low, high, anchor, gram = _runs_of(c, length, frequent)
                if len(doc):
                    key = spans_hashed(byte_symbols(c.data), low, high + length)
                    text = c.data[ranges(low, high - low + length)]
                    held.append((c.ids[doc], (low - c.bounds[doc]).astype(np.int32), (anchor - low).astype(np.uint8), (high - low).astype(np.uint8), gram, key, text))
            weight += len(c.data)
            if weight > _FLUSH and held:
                yield from send(held)
                held, weight = [], 0
        if held:
            yield from send(held)

    return rows(found())


def _classes(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of the strings ``data[start:start + size]``, eight bytes at a time.

    Strings that equal no other drop out as soon as that shows. Returns the rows left and the
    number of each one's class, ascending.
    """
    words = _words_at(data)
    row, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, size, 8):
        if not len(row):
            break
        value = words[starts[row] + at].astype(np.uint64)
        if size - at < 8:
            value >>= np.uint64(8 * (8 - size + at))
        order = np.argsort(value)
        order = order[np.argsort(group[order], kind="stable")] if at else order
        row, group, value = row[order], group[order], value[order]
        fresh = np.append(True, (group[1:] != group[:-1]) | (value[1:] != value[:-1]))
        keep = ~(fresh & np.append(fresh[1:], True))
        row, group = row[keep], np.cumsum(fresh)[keep]
    return row, group


def _later(ids: np.ndarray, row: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Those rows whose class has a smaller document."""
    if not len(row):
        return row
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    least = np.repeat(np.minimum.reduceat(ids[row], first), np.diff(np.append(first, len(row))))
    return row[ids[row] > least]


def _compared(batches: Iterable[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    def found():
        for kind, parcels in groupby(parcels_of(batches), itemgetter(1)):
            yield from parcels if kind == MARKS else compared(parcels)

    def compared(parcels):
        heads, bodies = [], []
        for _, _, size, body in parcels:
            cut = 8 + int.from_bytes(body[:8], "little")
            heads.append(unpack(body[8:cut], size, _RUN))
            letters = int(heads[-1][3].sum(dtype=np.int64)) + length * size
            bodies.append(unpack(body[cut:], letters, [np.dtype(np.uint8)])[0])
        ids, place, before, more = (np.concatenate(c) for c in zip(*heads))
        data = np.concatenate([*bodies, np.zeros(length + 8, np.uint8)])
        bodies.clear()
        size = more.astype(np.int64) + length
        starts = np.cumsum(size) - size
        anchor = starts + before

        # Runs that an earlier document has as a whole.
        gone = np.zeros(len(ids), bool)
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            row, group = _classes(data, starts[own], int(n))
            gone[own[_later(ids[own], row, group)]] = True
        yield from marks(parts, ids[gone], place[gone], place[gone] + size[gone])

        # Two strings of which one half agrees, on the same side of the anchor, may agree as a whole.
        half = length // 2
        near = np.zeros(len(ids), bool)
        rest = np.flatnonzero(~gone)
        for own, at in ((rest[(starts + size - anchor)[rest] >= half], 0), (rest[before[rest] >= half], half)):
            row, _ = _classes(data, anchor[own] - at, half)
            near[own[row]] = True
        own = np.flatnonzero(near)
        count = more[own].astype(np.int64) + 1
        run, step = np.repeat(own, count), ranges(np.zeros(len(own), np.int64), count)
        hit = _later(ids[run], *_classes(data, starts[run] + step, length))
        first = place[run[hit]] + step[hit]
        yield from marks(parts, ids[run[hit]], first, first + length)

    return rows(found())


def _cut(chunk: Chunk, doc: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    size = np.diff(chunk.bounds)
    fits = starts < size[doc]
    doc, starts, ends = doc[fits], starts[fits].astype(np.int64), np.minimum(ends[fits], size[doc[fits]])
    kept = np.ones(len(chunk.data), bool)
    kept[ranges(chunk.bounds[doc] + starts, ends - starts)] = False
    left = np.append(0, np.cumsum(kept))[chunk.bounds]
    data = chunk.data[kept].tobytes()
    spans = pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["first_byte", "end_byte"])
    return pa.RecordBatch.from_arrays([
        pa.array(chunk.ids, mask=chunk.ids == NULL_ID), pa.array([data[a:b] for a, b in zip(left, left[1:])], pa.binary()),
        pa.array(size, pa.int64()), pa.array(size - np.diff(left), pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(size) + 1)), pa.int32()), spans)], schema=_RESULT)
