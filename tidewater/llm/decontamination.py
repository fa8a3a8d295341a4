"""Find and remove benchmark passages in training texts.

All word windows of the benchmark go into a hash set that is broadcast; one scan over the documents
looks up each of their windows and verifies every hit word by word. Nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.texts import ALPHANUMERIC, LOWER, Chunk, byte_symbols, chunks, spans_hashed, windows, words

#: Text of benchmark items that one broadcast may hold; a larger benchmark is searched in several scans.
BROADCAST_BYTES = 32 << 20
_HITS = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())]))


class Grams:
    """The benchmark's windows: which items have each, and their hashes by number of words."""

    def __init__(self, items: Iterable[tuple[str, str]], size: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, set[int]] = defaultdict(set)
        for item, text in items:
            data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
            found = words(Chunk(np.zeros(1, np.int64), data, np.array([0, len(data)])), ALPHANUMERIC)
            width = min(size, len(found.starts))
            if not width:
                continue
            raw, one = data.tobytes(), spans_hashed(byte_symbols(data), found.starts, found.ends)
            own = [raw[a:b] for a, b in zip(found.starts, found.ends)]
            first = np.arange(len(own) - width + 1)
            hashes[width].update(spans_hashed(one, first, first + width).tolist())
            for i in first:
                self.items[b" ".join(own[i:i + width])].add(item or "")
        self.hashes = {n: np.array(sorted(h), np.uint64) for n, h in hashes.items()}


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents with three more columns: n_words, hits and items.

    Words are runs of ASCII letters and digits and of non-ASCII characters, in ASCII lower case.
    A window is ``size`` consecutive words of an item; an item of fewer words is one window.
    ``hits`` are the maximal stretches of words that lie in an occurring window; ``items`` the ids of
    the items whose windows occur, sorted as strings.

    A null text has no words; a null item id counts as an empty one. Columns of the documents that
    bear a new column's name are replaced. An empty benchmark hits nothing.
    """
    items = benchmark.select(benchmark[item_column].cast("string").alias("item"), benchmark[item_text_column].alias("text")).where("text is not null")
    weight = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    scans = max(1, -(-weight // BROADCAST_BYTES))
    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    for scan in range(scans):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(scans)) == scan)
        grams = docs.sparkSession.sparkContext.broadcast(Grams(((r.item, r.text) for r in part.toLocalIterator()), size))
        have = docs if scan else docs.select(*kept).withColumns({
            "n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<struct<first_word:int,end_word:int>>"), "items": F.array().cast("array<string>")})
        docs = have.mapInArrow(partial(_scan, grams=grams, text=kept.index(text_column)), have.schema)
        if scan + 1 < scans:
            docs = docs.checkpoint()
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 10, remove: Literal["documents", "spans"] = "documents",
                  text_column: str = "text", **columns: str) -> DataFrame:
    """The documents, with their own columns, without those that hold benchmark windows, or without
    just the words that lie in them. See ``find_benchmark``."""
    plain, text = docs.toDF(*(f"_{i}" for i in range(len(docs.columns)))), docs.columns.index(text_column)
    found = find_benchmark(plain, benchmark, size, f"_{text}", **columns)
    if remove == "documents":
        return found.where(F.size("hits") == 0).select(*plain.columns).toDF(*docs.columns)
    kept = found.select(*plain.columns, "hits").mapInArrow(partial(_without_hits, text=text), plain.schema)
    return kept.toDF(*docs.columns)


def _hit_words(data: np.ndarray, found, grams: Grams) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words lie in an occurring window, and the items of each document that has hits."""
    hit, items = np.zeros(len(found.starts) + 1, np.int64), defaultdict(set)
    if not grams.hashes or not len(found.starts):
        return hit[:-1] > 0, items
    raw, one = data.tobytes(), spans_hashed(byte_symbols(data), found.starts, found.ends)
    for width, known in grams.hashes.items():
        first = windows(found.bounds, width)
        key = spans_hashed(one, first, first + width)
        table = np.zeros(1 << 16, bool)
        table[known >> np.uint64(48)] = True
        maybe = np.flatnonzero(table[key >> np.uint64(48)])
        for i in first[maybe[np.isin(key[maybe], known)]]:
            own = grams.items.get(b" ".join(raw[a:b] for a, b in zip(found.starts[i:i + width], found.ends[i:i + width])))
            if own:
                hit[i] += 1
                hit[i + width] -= 1
                items[int(np.searchsorted(found.bounds, i, "right")) - 1] |= own
    return np.cumsum(hit[:-1]) > 0, items


def _scan(batches: Iterable[pa.RecordBatch], grams, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        counts, hits, found_items = [], [], []
        narrow = pa.RecordBatch.from_arrays([pa.array(np.zeros(batch.num_rows, np.int64)), batch.column(text)], ["id", "text"])
        for c in chunks([narrow]):
            found = words(c, ALPHANUMERIC)
            hit, items = _hit_words(LOWER[c.data], found, grams.value)
            counts.append(np.diff(found.bounds))
            for i in range(len(c.ids)):
                if i not in items:
                    hits.append([])
                    found_items.append([])
                    continue
                own = np.flatnonzero(hit[found.bounds[i]:found.bounds[i + 1]])
                first = np.flatnonzero(np.append(True, np.diff(own) > 1))
                last = np.append(first[1:], len(own)) - 1
                hits.append([{"first_word": int(a), "end_word": int(b) + 1} for a, b in zip(own[first], own[last])])
                found_items.append(sorted(items[i]))
        columns = dict(zip(names, batch.columns))
        columns["n_words"] = pa.array(np.concatenate(counts) if counts else [], pa.int64())
        columns["hits"] = pa.array(map(_union, columns["hits"].to_pylist(), hits), _HITS)
        columns["items"] = pa.array([sorted({*a, *b}) for a, b in zip(columns["items"].to_pylist(), found_items)], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)


def _union(a: list[dict], b: list[dict]) -> list[dict]:
    """Maximal stretches of two lists together."""
    out: list[dict] = []
    for s in sorted(a + b, key=lambda s: s["first_word"]) if a and b else a or b:
        if out and s["first_word"] <= out[-1]["end_word"]:
            out[-1]["end_word"] = max(out[-1]["end_word"], s["end_word"])
        else:
            out.append(dict(s))
    return out


def _without_hits(batches: Iterable[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, hits = batch.column(text).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
        for i in (i for i, own in enumerate(hits) if own):
            raw = texts[i].encode()
            found = words(Chunk(np.zeros(1, np.int64), np.frombuffer(raw, np.uint8), np.array([0, len(raw)])), ALPHANUMERIC)
            cuts = [0, *(int(x) for s in hits[i] for x in (found.starts[s["first_word"]], found.ends[s["end_word"] - 1])), len(raw)]
            texts[i] = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()
        columns = batch.columns[:-1]
        columns[text] = pa.array(texts, batch.column(text).type)
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])
