"""Whole texts as flat byte arrays, for vectorised work inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands for a null id inside tasks; it sorts before every other id.
NULL_ID = np.iinfo(np.int64).min
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Chunk(NamedTuple):
    """Some whole documents: document i holds ``data[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def chunks(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut (id, text) batches into runs of whole documents of about ``limit`` bytes.

    A null text is an empty one, a null id becomes ``NULL_ID``; a longer
    document makes a chunk of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = pc.fill_null(batch.column(0).cast(pa.int64()), int(NULL_ID)).to_numpy(zero_copy_only=False)
        texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(ids):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield Chunk(ids[at:stop], data[ends[at]:ends[stop]], ends[at:stop + 1] - ends[at])
            at = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 64)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def spans_hashed(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the spans ``symbols[start:end]``, from one running sum."""
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _power(_BASE, len(symbols)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power(_INVERSE, len(symbols) + 1)[starts])


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return _SYMBOLS[data]


class Words(NamedTuple):
    """Words of a chunk: byte spans, and for each document its first word."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(chunk: Chunk, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which the 256-entry table ``is_word`` holds, within documents."""
    n = len(chunk.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = is_word[chunk.data]
    change = inside[1:] != inside[:-1]
    edges = np.unique(chunk.bounds[1:-1])
    edges = edges[(edges > 0) & (edges < n)]
    cut = edges[inside[edges] & inside[edges + 1]]
    starts = np.flatnonzero(change & inside[1:])
    ends = np.flatnonzero(change & inside[:-1])
    if len(cut):
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    return Words(starts, ends, np.searchsorted(starts, chunk.bounds))


def byte_table(*members: range) -> np.ndarray:
    """A 256-entry table that holds for the given ranges of bytes."""
    table = np.zeros(256, bool)
    for r in members:
        table[r.start:r.stop] = True
    return table


#: Everything but ASCII white space.
NOT_SPACE = ~byte_table(range(0x20, 0x21), range(0x09, 0x0E))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100))
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """Starts of all windows of ``size`` elements that lie within one of the ranges between bounds."""
    count = np.maximum(np.diff(bounds) - size + 1, 0)
    return ranges(bounds[:-1], count)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of each count, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
