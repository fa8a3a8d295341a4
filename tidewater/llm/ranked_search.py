"""Rank documents for short texts by their common terms, with posting lists split by term.

The documents are cut into blocks, and the posting lists of a block are dealt to a few owners: the
rarest terms to the first, the commonest to the last. A bundle of items then visits the owners in
turn, for all blocks at once. It carries the scores of the documents found so far and adds what the
owner's lists contribute, in whole numbers. On the way it drops the documents that the terms still
to come can no longer lift to the top, so common terms never score most of the corpus in vain.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T

from tidewater.llm.parcels import FLUSH_BYTES, pack, source, unpack
from tidewater.llm.texts import ALPHANUMERIC, LOWER, NULL_ID, Chunk, byte_symbols, chunks, spans_hashed, words
from tidewater.session import checkpoint_root

#: Owners that a bundle visits one after the other.
OWNERS = 4
#: Terms of a bundle, counted for each item; a larger set of items is searched bundle by bundle.
BUNDLE_TERMS = 1 << 17
#: Documents of a block, if their texts don't fill it before.
BLOCK_DOCUMENTS = 1 << 16
#: No term contributes more than its weight times this.
MOST = 1_000_000
_LONG, _INT = np.dtype(np.int64), np.dtype(np.int32)
_POSTED = "block long, documents long, terms long, counts array<int>, size int, ids binary, postings int, body binary"
_LISTS = "block long, size int, ids binary, postings int, body binary"
_SCORES = "block long, size int, scores binary"


class Visit(NamedTuple):
    """What a bundle does at one owner."""

    terms: list[np.ndarray]
    weights: np.ndarray
    #: The most that the terms of later owners can add to a score, for each item.
    rest: np.ndarray
    top: int
    last: bool


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``top`` documents for each item: item_id, rank from 1, doc_id and score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, in ASCII lower case, compared
    by 64-bit hashes. With N documents that have terms, L terms in all of them, n in the document,
    and df documents that have the term, a term that occurs tf times in a document adds
    w * (10^9 tf div (1000 tf + 8 m)) to its score, where w = floor(1000 ln((2N + 2) / (2df + 1)))
    and m = 10 + 90 n N div L. Equal scores are ranked by the id, a null id first.

    Documents without a common term aren't listed, nor are items without any. Rows with one item id
    are one item. Rows that repeat a document id are documents of their own.
    """
    checkpoint_root(docs.sparkSession)
    found = [_bundle_searched(source(docs, id_column, text_column), bundle, top, items.schema[item_column].dataType)
             for bundle in _bundles(items.select(items[item_column].alias("item"), items[item_text_column].alias("text")))]
    if not found:
        return items.select(F.col(item_column).alias("item_id"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _bundles(items: DataFrame) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Items and their distinct terms, so many at a time as one search takes."""
    schema = T.StructType([items.schema["item"], T.StructField("term", T.LongType())])
    terms = items.mapInArrow(_item_terms, schema).groupBy("item").agg(F.sort_array(F.collect_set("term")).alias("terms")).orderBy("item")
    held, weight = [], 0
    for item, own in terms.toLocalIterator():
        if held and weight + len(own) > BUNDLE_TERMS:
            yield held
            held, weight = [], 0
        held.append((item, np.array(own, np.int64).view(np.uint64)))
        weight += len(own)
    if held:
        yield held


def _terms(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term of some texts, and the first one of each text."""
    data = LOWER[chunk.data]
    found = words(Chunk(chunk.ids, data, chunk.bounds), ALPHANUMERIC)
    return spans_hashed(byte_symbols(data), found.starts, found.ends), found.bounds


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for c in chunks([pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(1)], ["id", "text"])]):
            terms, bounds = _terms(c)
            own = np.repeat(np.arange(at, at + len(c.ids)), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own)), pa.array(terms.view(np.int64))], ["item", "term"])
            at += len(c.ids)


def _bundle_searched(texts: DataFrame, bundle: list[tuple[object, np.ndarray]], top: int, item_type: T.DataType) -> DataFrame:
    spark = texts.sparkSession
    vocabulary = np.unique(np.concatenate([own for _, own in bundle]))
    terms = [np.searchsorted(vocabulary, own) for _, own in bundle]
    posted = texts.mapInArrow(partial(_posted, vocabulary=vocabulary), _POSTED).checkpoint()
    documents, total = (v or 0 for v in posted.agg(F.sum("documents"), F.sum("terms")).first())
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in posted.select(F.posexplode("counts").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    # Each owner gets about as many postings as the others, from the rarest terms to the commonest.
    order = np.argsort(holding, kind="stable")
    owner = np.empty(len(vocabulary), np.int64)
    before = np.cumsum(holding[order]) - holding[order]
    owner[order] = before * OWNERS // max(int(holding.sum()), 1)
    scores = posted.select("block", F.lit(0).alias("size"), F.lit(b"").alias("scores"))
    for stage in range(OWNERS):
        lists = posted.select("block", "size", "ids", "postings", "body") \
            .mapInArrow(partial(_owned, owned=owner == stage, documents=documents, total=max(total, 1)), _LISTS)
        visit = Visit([own[owner[own] == stage] for own in terms], weights,
                      np.array([int(weights[own[owner[own] > stage]].sum()) * MOST for own in terms]), top, stage == OWNERS - 1)
        scores = scores.groupBy("block").cogroup(lists.groupBy("block")).applyInArrow(
            partial(_visited, visit=visit), "number int, doc_id long, score long" if visit.last else _SCORES)

    names = spark.createDataFrame([(number, item) for number, (item, _) in enumerate(bundle)],
                                  T.StructType([T.StructField("number", T.IntegerType()), T.StructField("item_id", item_type)]))
    best = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("doc_id", F.when(F.col("doc_id") != int(NULL_ID), F.col("doc_id"))) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top) \
        .join(F.broadcast(names), "number").select("item_id", "rank", "doc_id", "score")


def _posted(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with the postings of the given terms, by term."""
    block, held, weight, size = TaskContext.get().partitionId() << 32, [], 0, 0

    def row() -> pa.RecordBatch:
        ids, lengths, term, doc, often = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(term, kind="stable")
        body = pack(term[order].astype(np.int32), doc[order].astype(np.int32), often[order].astype(np.int32))
        values = (block, int((lengths > 0).sum()), int(lengths.sum()), np.bincount(term, minlength=len(vocabulary)).astype(np.int32),
                  len(ids), pack(ids, lengths), len(term), body)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], [f.split()[0] for f in _POSTED.split(", ")])

    for c in chunks(batches):
        terms, bounds = _terms(c)
        lengths = np.diff(bounds)
        place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        hit = np.flatnonzero(vocabulary[place] == terms)
        doc = np.repeat(np.arange(len(lengths)), lengths)[hit]
        pairs, often = np.unique(place[hit] << 32 | doc, return_counts=True)
        held.append((c.ids, lengths, pairs >> 32, (pairs & 0xFFFFFFFF) + size, often))
        weight, size = weight + len(c.data), size + len(c.ids)
        if weight > FLUSH_BYTES or size > BLOCK_DOCUMENTS:
            yield row()
            block, held, weight, size = block + 1, [], 0, 0
    if held:
        yield row()


def _owned(batches: Iterable[pa.RecordBatch], owned: np.ndarray, documents: int, total: int) -> Iterator[pa.RecordBatch]:
    """The lists of one owner's terms, with what each posting is worth at weight 1."""
    for batch in batches:
        for block, size, ids, postings, body in zip(*(c.to_pylist() for c in batch.columns)):
            names, lengths = unpack(ids, size, [_LONG, _LONG])
            term, doc, often = unpack(body, postings, [_INT] * 3)
            own = owned[term]
            term, doc, often = term[own], doc[own], often[own].astype(np.int64)
            share = 10 + 90 * lengths * documents // total
            worth = (1_000_000_000 * often // (1000 * often + 8 * share[doc])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([size], pa.int32()), pa.array([pack(names)]), pa.array([len(term)], pa.int32()), pa.array([pack(term, doc, worth)])],
                [f.split()[0] for f in _LISTS.split(", ")])


def _visited(scored: pa.Table, lists: pa.Table, visit: Visit) -> pa.Table:
    """The scores of one block after a visit to an owner: of all documents that may still reach the top."""
    block, size, scores = (c[0].as_py() for c in scored.columns)
    _, documents, ids, postings, body = (c[0].as_py() for c in lists.columns)
    ids = unpack(ids, documents, [_LONG])[0]
    item, doc, score = unpack(scores, size, [_INT, _INT, _LONG]) if size else (np.zeros(0, _LONG),) * 3
    term, where, worth = unpack(body, postings, [_INT] * 3) if postings else (np.zeros(0, _LONG),) * 3
    ends = np.searchsorted(term, np.arange(len(visit.weights) + 1))
    starts = np.searchsorted(item, np.arange(len(visit.terms) + 1))
    out = []
    for number, own in enumerate(visit.terms):
        total = np.zeros(documents, np.int64)
        a, b = starts[number], starts[number + 1]
        total[doc[a:b]] = score[a:b]
        for t in own:
            a, b = ends[t], ends[t + 1]
            total[where[a:b]] += visit.weights[t] * worth[a:b]
        found = np.flatnonzero(total)
        if len(found) > visit.top:
            reached = np.partition(total[found], -visit.top)[-visit.top]
            found = found[total[found] + visit.rest[number] >= reached]
        if visit.last:
            found = found[np.lexsort((ids[found], -total[found]))[:visit.top]]
        out.append((np.full(len(found), number, np.int32), found.astype(np.int32), total[found]))
    item, doc, score = (np.concatenate(c) for c in zip(*out))
    if visit.last:
        return pa.table({"number": item, "doc_id": ids[doc], "score": score})
    return pa.table({"block": [block], "size": pa.array([len(item)], pa.int32()), "scores": [pack(item, doc, score)]})
