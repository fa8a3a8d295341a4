"""Remove word windows that occurred earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Equal hashes meet in one
partition and are counted there; every occurrence but the first is marked, and marked windows
merge into maximal intervals, which are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.parcels import (
    FLUSH_BYTES, ITEMS, MARKS, PARCEL, cut_documents, dealt, marks, parcels_of, partitions, rows, source, split, unpack,
)
from tidewater.llm.texts import NOT_SPACE, NULL_ID, byte_symbols, chunks, mixed, spans_hashed, windows, words

_WINDOW = (np.dtype(np.uint64), np.dtype(np.int64), np.dtype(np.int32))
_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
    ("removed", pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())]))),
])


def remove_repeated_windows(docs: DataFrame, size: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the words that an earlier window of ``size`` equal words covers.

    Words are runs of anything but ASCII white space. Earlier means a smaller id, or an earlier
    start in the same document; windows are judged on the input, not on what is left. Returns
    doc_id, text (kept words joined by one space), n_words, n_removed and the removed intervals
    of word positions.

    A null text has no words, a null id sorts first. Rows that repeat an id count as one
    document and get the same cuts. An empty table gives an empty result.
    """
    texts, parts = source(docs, id_column, text_column), partitions(docs)
    hashed = texts.mapInArrow(partial(_hashed, size=size, parts=parts), PARCEL)
    found = dealt(hashed, parts).mapInArrow(partial(_counted, size=size, parts=parts), PARCEL)
    return cut_documents(texts, found, parts, _cut,
                         "doc_id long, text string, n_words long, n_removed long, removed array<struct<first_word:int,end_word:int>>")


def _repeats(key: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which windows have an equal one before them."""
    later = np.zeros(len(key), bool)
    order = np.argsort(key)
    equal = key[order[1:]] == key[order[:-1]]
    tied = order[np.append(equal, False) | np.append(False, equal)] if len(key) else order
    tied = tied[np.lexsort((at[tied], ids[tied], key[tied]))]
    if len(tied):
        fresh = np.append(True, key[tied[1:]] != key[tied[:-1]])
        first = tied[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        later[tied] = (ids[tied] != ids[first]) | (at[tied] != at[first])
    return later


def _hashed(batches: Iterable[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows; those with an equal one before them in the same task are marked at
    once, so that a passage in very many documents sends one window from each task."""
    def send(held: list):
        key, to, ids, at = (np.concatenate(c) for c in zip(*held))
        later = _repeats(key, ids, at)
        yield from marks(parts, ids[later], at[later], at[later] + size)
        rest = np.flatnonzero(~later)
        rest = rest[np.argsort(key[rest])]
        key, to, ids, at = key[rest], to[rest], ids[rest], at[rest]
        order = np.argsort(to.astype(np.uint16 if parts < 1 << 16 else np.int64), kind="stable")
        key, to = key[order], to[order]
        step = np.where(np.append(True, to[1:] != to[:-1]), key, np.diff(key, prepend=key[:1]))
        yield from split(ITEMS, to, parts, step, ids[order], at[order])

    def found():
        held, weight = [], 0
        for c in chunks(batches):
            w = words(c, NOT_SPACE)
            first = windows(w.bounds, size)
            if len(first):
                one = spans_hashed(byte_symbols(c.data), w.starts, w.ends)
                doc = np.repeat(np.arange(len(c.ids)), np.maximum(np.diff(w.bounds) - size + 1, 0))
                # The partition comes from a second hash and so adds its bits to those of the first.
                to = spans_hashed(mixed(~one), first, first + size) % np.uint64(parts)
                held.append((spans_hashed(one, first, first + size), to.astype(np.int64), c.ids[doc], (first - w.bounds[doc]).astype(np.int32)))
            weight += len(c.data)
            if weight > FLUSH_BYTES and held:
                yield from send(held)
                held, weight = [], 0
        if held:
            yield from send(held)

    return rows(found())


def _counted(batches: Iterable[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    def found():
        held = []
        for parcel in parcels_of(batches):
            if parcel[1] == MARKS:
                yield parcel
            else:
                step, ids, at = unpack(parcel[3], parcel[2], _WINDOW)
                held.append((np.cumsum(step, dtype=np.uint64), ids, at))
        if held:
            key, ids, at = (np.concatenate(c) for c in zip(*held))
            later = _repeats(key, ids, at)
            yield from marks(parts, ids[later], at[later], at[later] + size)

    return rows(found())


def _cut(chunk, doc: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    bounds = np.searchsorted(doc, np.arange(len(chunk.ids) + 1))
    text, total, removed, spans = [], [], [], []
    data = chunk.data.tobytes()
    for i in range(len(chunk.ids)):
        found = data[chunk.bounds[i]:chunk.bounds[i + 1]].split()
        own = [(int(a), min(int(b), len(found))) for a, b in zip(starts[bounds[i]:bounds[i + 1]], ends[bounds[i]:bounds[i + 1]]) if a < len(found)]
        total.append(len(found))
        if own:
            kept = np.ones(len(found), bool)
            for a, b in own:
                kept[a:b] = False
            found = list(compress(found, kept.tolist()))
        removed.append(total[-1] - len(found))
        text.append(b" ".join(found))
        spans.append([{"first_word": a, "end_word": b} for a, b in own])
    return pa.RecordBatch.from_arrays([
        pa.array(chunk.ids, mask=chunk.ids == NULL_ID), pa.array(text, pa.binary()).cast(pa.string()),
        pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, _RESULT.field("removed").type)], schema=_RESULT)
