"""Columns of numbers and texts packed into compressed parcels, so that a shuffle moves
few wide rows: each task packs what it has for one partition into one row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.texts import Chunk, chunks, mixed, ranges

#: kind 0: marks, 1: texts, 2 and up: what an operator compares.
PARCEL = "part int, kind int, size long, body binary"
MARKS, TEXTS, ITEMS = 0, 1, 2
_ROW = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("size", pa.int64()), ("body", pa.binary())])
_CODEC = pa.Codec("zstd", compression_level=1)
#: Spans of documents to remove: document id, first position and the one after the last.
SPAN = (np.dtype(np.int64), np.dtype(np.int32), np.dtype(np.int32))
#: Bytes of text that a task gathers before it sends its parcels.
FLUSH_BYTES = 24 << 20


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def source(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the two columns that are read, under fixed names."""
    return docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))


def dealt(parcels: DataFrame, parts: int) -> DataFrame:
    """Each parcel in the partition that it names, marks first."""
    return parcels.repartitionById(parts, F.col("part")).sortWithinPartitions("kind")


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, stored byte plane by byte plane and compressed."""
    planes = [c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in map(np.ascontiguousarray, columns)]
    return _CODEC.compress(b"".join(planes), asbytes=True)


def unpack(body: bytes, size: int, types: Iterable[np.dtype]) -> list[np.ndarray]:
    types = list(types)
    raw = np.frombuffer(_CODEC.decompress(body, size * sum(t.itemsize for t in types)), np.uint8)
    out, at = [], 0
    for t in types:
        stop = at + size * t.itemsize
        out.append(np.ascontiguousarray(raw[at:stop].reshape(t.itemsize, size).T).view(t).reshape(size))
        at = stop
    return out


def rows(parcels: Iterable[tuple[int, int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of some megabytes each."""
    held, weight = [], 0
    for p in parcels:
        held.append(p)
        weight += len(p[3])
        if weight > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ROW)], schema=_ROW)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ROW)], schema=_ROW)


def parcels_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, int, bytes]]:
    for b in batches:
        yield from zip(*(c.to_pylist() for c in b.columns))


def split(kind: int, part: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """One parcel for each partition that has rows; rows keep their order."""
    order = np.argsort(part.astype(np.uint16 if parts < 1 << 16 else np.int64), kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    columns = [c[order] for c in columns]
    for p, (a, b) in enumerate(zip(np.append(0, ends), ends)):
        if b > a:
            yield p, kind, int(b - a), pack(*(c[a:b] for c in columns))


def home(ids: np.ndarray, parts: int) -> np.ndarray:
    """The partition in which a document's text and marks meet."""
    return (mixed(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def merged(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal spans, by document and start; spans that touch become one."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    if not len(ids):
        return ids, starts.astype(np.int32), ends.astype(np.int32)
    fresh = np.append(True, ids[1:] != ids[:-1])
    base = (np.cumsum(fresh) - 1) << 32
    reach = np.maximum.accumulate(base + ends)
    first = np.flatnonzero(np.append(True, (base + starts)[1:] > reach[:-1]))
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], starts[first].astype(np.int32), (reach[last] - base[last]).astype(np.int32)


def marks(parts: int, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """Parcels of merged spans on their way to the documents."""
    ids, starts, ends = merged(ids, starts, ends)
    return split(MARKS, home(ids, parts), parts, ids, starts, ends)


def _texts(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    def send():
        held, weight = [], 0
        for c in chunks(batches):
            held.append(c)
            weight += len(c.data)
            if weight > FLUSH_BYTES:
                yield from parcel(held)
                held, weight = [], 0
        if held:
            yield from parcel(held)

    def parcel(held: list[Chunk]):
        ids = np.concatenate([c.ids for c in held])
        sizes = np.concatenate([np.diff(c.bounds) for c in held])
        data = np.concatenate([c.data for c in held])
        starts, to = np.cumsum(sizes) - sizes, home(ids, parts)
        for p in np.unique(to):
            own = np.flatnonzero(to == p)
            text = b"".join(data[a:a + n].tobytes() for a, n in zip(starts[own], sizes[own]))
            head = np.concatenate([ids[own], sizes[own]]).astype(np.int64).tobytes()
            yield int(p), TEXTS, len(own) << 40 | len(text), _CODEC.compress(head + text, asbytes=True)

    return rows(send())


def _with_marks(batches: Iterable[pa.RecordBatch], cut: Callable) -> Iterator[pa.RecordBatch]:
    held, spans = [], None
    for _, kind, size, body in parcels_of(batches):
        if kind == MARKS:
            held.append(unpack(body, size, SPAN))
            continue
        if spans is None:
            spans = merged(*(np.concatenate(c) for c in zip(*held))) if held else tuple(np.zeros(0, t) for t in SPAN)
            held = []
        n, length = size >> 40, size & (1 << 40) - 1
        raw = np.frombuffer(_CODEC.decompress(body, 16 * n + length), np.uint8)
        ids, sizes = raw[:16 * n].view(np.int64).reshape(2, n)
        bounds, data = np.append(0, np.cumsum(sizes)), raw[16 * n:]
        at = 0
        while at < n:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (1 << 20), "right")) - 1)
            own = ids[at:stop]
            low, high = np.searchsorted(spans[0], own), np.searchsorted(spans[0], own, "right")
            pick = ranges(low, high - low)
            doc = np.repeat(np.arange(len(own)), high - low)
            yield cut(Chunk(own, data[bounds[at]:bounds[stop]], bounds[at:stop + 1] - bounds[at]), doc, spans[1][pick], spans[2][pick])
            at = stop


def cut_documents(texts: DataFrame, found: DataFrame, parts: int, cut: Callable, schema: str) -> DataFrame:
    """Bring every text and its marks together and apply ``cut`` to them.

    ``texts`` has (id, text), ``found`` parcels of marks. ``cut(chunk, doc, starts, ends)``
    gets documents and their spans, in order, and returns an Arrow batch of ``schema``.
    """
    packed = texts.mapInArrow(partial(_texts, parts=parts), PARCEL)
    return dealt(found.union(packed), parts).mapInArrow(partial(_with_marks, cut=cut), schema)
