"""Pack documents into few training sequences of a fixed length.

Documents are encoded and dealt into groups. Each group places its pieces best fit first and then
searches locally: pieces move or change places between underfull sequences as long as the sum of
squared fills grows, until sequences run empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.parcels import FLUSH_BYTES, PARCEL, dealt, pack, parcels_of, partitions, rows, source, unpack
from tidewater.llm.texts import NULL_ID, chunks, mixed, ranges
from tidewater.llm.tokens import ENCODED_BYTES, Spaces, encoder

#: Text of a group at least; a group leaves about one sequence underfull.
GROUP_BYTES = 5 << 19
#: Groups for each partition at most.
GROUPS = 4
_RESULT = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, spaces: Spaces = "kept",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document, encoded and ended with ``end_id``, in a sequence of at most ``size`` ids.

    Only longer documents are cut, into pieces of ``size`` ids and a rest. Returns a row for each
    piece: doc_id, piece, start (ids of the document before it), length, ids (little-endian
    unsigned 32-bit integers), sequence_id and offset (its place there, without gaps).

    A null text is an empty document of one id. Rows that repeat an id are documents of their own.
    """
    texts, parts = source(docs, id_column, text_column), partitions(docs)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, min(-(-total // GROUP_BYTES), GROUPS * parts))
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    encoded = texts.mapInArrow(partial(_encoded, tokenizer=sent, end_id=end_id, spaces=spaces, groups=groups, parts=parts), PARCEL)
    return dealt(encoded, parts).mapInArrow(
        partial(_placed, size=size, parts=parts),
        "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def _encoded(batches: Iterable[pa.RecordBatch], tokenizer, end_id: int, spaces: Spaces, groups: int, parts: int) -> Iterator[pa.RecordBatch]:
    own = encoder(tokenizer.value, spaces)

    def send(held: list):
        docs, counts, ids = (np.concatenate(c) for c in zip(*held))
        to = (mixed(docs.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        starts = np.cumsum(counts) - counts
        for group in np.unique(to):
            pick = np.flatnonzero(to == group)
            head = pack(docs[pick], counts[pick])
            body = pack(ids[ranges(starts[pick], counts[pick])])
            yield int(group % parts), int(group // parts), len(pick), len(head).to_bytes(8, "little") + head + body

    def found():
        held, weight = [], 0
        for c in chunks(batches, ENCODED_BYTES):
            ids, counts = own.encode(c)
            held.append((c.ids, counts + 1, np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32)))
            weight += len(c.data)
            if weight > FLUSH_BYTES:
                yield from send(held)
                held, weight = [], 0
        if held:
            yield from send(held)

    return rows(found())


def _placed(batches: Iterable[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    for (part, number), parcels in groupby(parcels_of(batches), itemgetter(0, 1)):
        heads, bodies = [], []
        for _, _, n, body in parcels:
            cut = 8 + int.from_bytes(body[:8], "little")
            heads.append(unpack(body[8:cut], n, [np.dtype(np.int64)] * 2))
            bodies.append(unpack(body[cut:], int(heads[-1][1].sum()), [np.dtype(np.uint32)])[0])
        docs, counts = (np.concatenate(c) for c in zip(*heads))
        ids = np.concatenate(bodies).astype("<u4", copy=False).tobytes()
        pieces = -(-counts // size)
        doc, piece = np.repeat(np.arange(len(docs)), pieces), ranges(np.zeros(len(docs), np.int64), pieces)
        start = piece * size
        length = np.minimum(counts[doc] - start, size)
        at = (np.cumsum(counts) - counts)[doc] + start
        sequence, offset = np.empty(len(doc), np.int64), np.empty(len(doc), np.int64)
        for i, own in enumerate(packed(length.tolist(), size)):
            sequence[own] = (number * parts + part) << 32 | i
            offset[own] = np.cumsum(length[own]) - length[own]
        yield pa.RecordBatch.from_arrays([
            pa.array(docs[doc], mask=docs[doc] == NULL_ID), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
            pa.array([ids[4 * a:4 * (a + n)] for a, n in zip(at.tolist(), length.tolist())], pa.binary()), pa.array(sequence), pa.array(offset)], schema=_RESULT)


def packed(lengths: Sequence[int], size: int) -> list[list[int]]:
    """Bins of indexes whose lengths sum to at most ``size``."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free space and bin, ascending
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        if free > lengths[i]:
            insort(room, (free - lengths[i], b))
    return _searched(bins, lengths, size)


def _searched(bins: list[list[int]], lengths: Sequence[int], size: int) -> list[list[int]]:
    """Local search among underfull bins, from the emptiest on."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = min(lengths, default=0)
    open_bins = sorted((b for b in range(len(bins)) if size - fill[b] >= 1), key=fill.__getitem__)
    better = True
    while better and len(open_bins) > 1 and sum(size - fill[b] for b in open_bins) >= size:
        better = False
        for low in open_bins:
            for high in reversed(open_bins):
                if low != high and fill[low] and 0 < fill[low] <= fill[high] < size:
                    while step := _step(bins[low], bins[high], lengths, size - fill[high], least):
                        out, back = step
                        gain = sum(lengths[i] for i in out) - sum(lengths[i] for i in back)
                        bins[low] = [i for i in bins[low] if i not in out] + back
                        bins[high] = [i for i in bins[high] if i not in back] + out
                        fill[low], fill[high], better = fill[low] - gain, fill[high] + gain, True
        open_bins = sorted((b for b in open_bins if 0 < fill[b] < size), key=fill.__getitem__)
    return [b for b in bins if b]


def _step(low: list[int], high: list[int], lengths: Sequence[int], free: int, least: int) -> tuple[list[int], list[int]] | None:
    """Pieces to exchange so that the fuller bin gets fuller by the most that fits, if any.

    One piece moves over, or one or two pieces change places with one.
    """
    best, found = 0, None
    for i in low:
        if best < lengths[i] <= free:
            best, found = lengths[i], ([i], [])
    if best == free:
        return found
    by_length = sorted((lengths[j], j) for j in high)
    for a, i in enumerate(low):
        for out, weight in [([i], lengths[i]), *(([i, k], lengths[i] + lengths[k]) for k in low[a + 1:])]:
            at = bisect_left(by_length, (weight - free, -1))
            if at < len(by_length) and best < weight - by_length[at][0]:
                best, found = weight - by_length[at][0], (out, [by_length[at][1]])
    for k, (first, i) in enumerate(by_length):
        for second, j in by_length[k + 1:]:
            for o in low:
                if best < lengths[o] - first - second <= free:
                    best, found = lengths[o] - first - second, ([o], [i, j])
    return found
