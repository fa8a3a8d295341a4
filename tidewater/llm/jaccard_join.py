"""Link documents whose word shingles overlap, by T-occurrence search.

A document can only link if nearly all its shingles occur in other texts too. One exchange of
shingle hashes finds those documents, and for each shared shingle the set of texts that have it.
Two linked documents share one of their rarest shingles, so they meet in a group made of such a
set. Each group is searched with inverted lists: short lists are merged, long ones probed for the
candidates left (DivideSkip), until the required overlap is reached or out of reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.links import components
from tidewater.llm.parcels import FLUSH_BYTES, ITEMS, PARCEL, dealt, pack, parcels_of, partitions, rows, source, unpack
from tidewater.llm.texts import LOWER, NOT_SPACE, NULL_ID, Chunk, byte_symbols, chunks, mixed, ranges, spans_hashed, words

#: Documents that one task searches at a time; larger groups are searched block against block.
BLOCK = 1024
#: What a probe of a long list costs for each halving, next to counting a member of a short one.
PROBE_COST = 3.0
_SHARED = (np.dtype(np.uint64), np.dtype(np.uint32), np.dtype(np.uint8), np.dtype(np.uint32))


def jaccard_components(docs: DataFrame, percent: int = 85, size: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by shingles: 100 * intersection >= percent * union.

    Words are runs of anything but ASCII white space, in ASCII lower case. A document's set holds
    its distinct shingles of ``size`` words; fewer words make one shingle. Returns doc_id,
    n_shingles and component_id, the smallest id reachable over links.

    Documents without words or text link with nothing. Equal sets are searched once. Rows that
    repeat an id are documents of their own and share its group if their sets are equal.
    """
    texts, parts = source(docs, id_column, text_column), partitions(docs)
    sets = texts.mapInArrow(partial(_sets, size=size), "id long, key long, n long").checkpoint()
    sent = texts.mapInArrow(partial(_dealt, size=size, parts=parts), PARCEL)
    shared = dealt(sent, parts).mapInArrow(partial(_shared, parts=parts), PARCEL)
    able = dealt(shared, parts).mapInArrow(
        partial(_able, percent=percent), "key long, n int, shingles binary, quick array<long>, groups array<long>").checkpoint()

    # Most links show among texts with the same least shingle. What is left needs the full search.
    # Texts find their places by narrow rows; their shingles join last.
    quick = able.select("key", F.col("key").alias("component"), F.explode("quick").alias("group"))
    spread = quick.groupBy("group").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    early = _search(able, quick.join(spread, "group").withColumn("work", F.xxhash64("group", F.pmod(F.xxhash64("key"), F.col("blocks")))), percent, parts).checkpoint()
    known = components(early).withColumnRenamed("node", "key")
    narrow = able.select("key", F.explode("groups").alias("group")).join(known, "key", "left").withColumn("component", F.coalesce("component", "key"))
    open_groups = narrow.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("group")
    # Groups that share texts are searched as one, so that each text is sent once and not with every shingle.
    cluster = components(narrow.join(open_groups, "group").select(F.col("key").alias("a"), F.col("group").alias("b"))) \
        .select(F.col("node").alias("key"), F.col("component").alias("cluster"))
    inside = able.select("key").join(cluster, "key").join(known, "key", "left").withColumn("component", F.coalesce("component", "key"))
    spread = inside.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    late = _search(able, inside.join(spread, "cluster")
                   .withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .withColumn("work", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))), percent, parts)
    member = components(early.union(late))

    component = sets.where("key is not null").groupBy("key").agg(F.min("id").alias("least")) \
        .join(member.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = component.groupBy("component").agg(F.min("least").alias("lowest"))
    ids = component.join(lowest, "component").select(F.col("key").alias("of"), "lowest")
    return sets.join(ids, F.col("key") == F.col("of"), "left").select(
        _real(F.col("id")).alias("doc_id"), F.col("n").alias("n_shingles"), _real(F.coalesce("lowest", "id")).alias("component_id"))


def keep_one(docs: DataFrame, grouped: DataFrame, id_column: str = "doc_id", broadcast_rows: int = 1_000_000, first_by: str | None = None) -> DataFrame:
    """The documents, with their own columns, but only one of each group: the one with the smallest id.

    With ``first_by`` it is the one with the smallest value there, nulls last, then with the
    smallest id. Ids have to be unique and not null; ``numbered`` gives such ids to any documents.

    Few dropped ids are broadcast, so that no text is shuffled; from ``broadcast_rows`` on the two
    sides are shuffled by id.
    """
    gone = grouped.where("doc_id != component_id").select("doc_id", "component_id").checkpoint()
    if first_by:
        members = gone.union(gone.select("component_id", F.col("component_id").alias("own")).distinct())
        values = docs.select(F.col(id_column).alias("of"), F.col(first_by).alias("value"))
        first = members.join(values, F.col("doc_id") == F.col("of")).groupBy("component_id") \
            .agg(F.min(F.struct(F.col("value").isNull().alias("last"), "value", "doc_id"))["doc_id"].alias("first"))
        gone = members.join(first.select("first"), F.col("doc_id") == F.col("first"), "left_anti").checkpoint()
    gone = gone.select(F.col("doc_id").alias(id_column))
    return docs.join(F.broadcast(gone) if gone.count() <= broadcast_rows else gone, id_column, "left_anti").select(*docs.columns)


def _real(column):
    return F.when(column != int(NULL_ID), column)


def _shingles(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of all distinct shingles, ascending."""
    lower = Chunk(chunk.ids, LOWER[chunk.data], chunk.bounds)
    found = words(lower, NOT_SPACE)
    one = spans_hashed(byte_symbols(lower.data), found.starts, found.ends)
    count = np.diff(found.bounds)
    number = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    doc = np.repeat(np.arange(len(count)), number)
    first = ranges(found.bounds[:-1], number)
    hashes = spans_hashed(one, first, np.minimum(first + size, found.bounds[doc + 1]))
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    fresh = np.append(True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])) if len(doc) else np.zeros(0, bool)
    return doc[fresh], hashes[fresh]


def _keys(doc: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each document's set, and the set's size."""
    count = np.bincount(doc, minlength=n)
    total = np.append(np.uint64(0), np.cumsum(mixed(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))))
    ends = np.cumsum(count)
    return mixed(total[ends] - total[ends - count] + count.astype(np.uint64)), count


def _sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for c in chunks(batches):
        key, count = _keys(*_shingles(c, size), len(c.ids))
        yield pa.RecordBatch.from_arrays([pa.array(c.ids), pa.array(key.view(np.int64), mask=count == 0), pa.array(count)], ["id", "key", "n"])


def _dealt(batches: Iterable[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Every set's shingles on their way to the partition of their hash; equal sets of a task go once."""
    def send(held: list):
        keys, counts, hashes = (np.concatenate(c) for c in zip(*held))
        _, first = np.unique(keys, return_index=True)
        starts = np.cumsum(counts) - counts
        keys, starts, counts = keys[first], starts[first], counts[first]
        of, own = np.repeat(np.arange(len(keys), dtype=np.uint32), counts), hashes[ranges(starts, counts)]
        order = np.argsort(own)
        of, own = of[order], own[order]
        to = (own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        ends = np.searchsorted(to, np.arange(parts + 1))
        for p, (a, b) in enumerate(zip(ends, ends[1:])):
            if b > a:
                used, place = np.unique(of[a:b], return_inverse=True)
                head = pack(keys[used], counts[used].astype(np.int32))
                body = pack(np.diff(own[a:b], prepend=np.uint64(0)), place.astype(np.uint32))
                yield p, ITEMS, int(b - a), np.array([len(used), len(head)], "<i8").tobytes() + head + body

    def found():
        held, weight = [], 0
        for c in chunks(batches):
            doc, hashes = _shingles(c, size)
            key, count = _keys(doc, hashes, len(c.ids))
            held.append((key[count > 0], count[count > 0], hashes))
            weight += len(c.data)
            if weight > FLUSH_BYTES // 2:
                yield from send(held)
                held, weight = [], 0
        if held:
            yield from send(held)

    return rows(found())


def _shared(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The shingles that more than one set has, with the hash of the sets that have them."""
    def found():
        held = []
        for _, _, size, body in parcels_of(batches):
            n, length = np.frombuffer(body, "<i8", 2).tolist()
            keys, counts = unpack(body[16:16 + length], n, [np.dtype(np.uint64), np.dtype(np.int32)])
            step, place = unpack(body[16 + length:], size, [np.dtype(np.uint64), np.dtype(np.uint32)])
            held.append((np.cumsum(step, dtype=np.uint64), keys[place], counts[place]))
        if not held:
            return
        shingle, key, count = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(shingle)
        near = shingle[order[1:]] == shingle[order[:-1]]
        order = order[np.append(near, False) | np.append(False, near)]
        order = order[np.lexsort((key[order], shingle[order]))]
        shingle, key, count = shingle[order], key[order], count[order]
        if not len(order):
            return
        once = np.append(True, (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1]))
        shingle, key, count = shingle[once], key[once], count[once]
        first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        many = np.diff(np.append(first, len(shingle)))
        group = np.repeat((np.add.reduceat(mixed(key), first) >> np.uint64(32)).astype(np.uint32), many)
        often = np.repeat(many, many)
        pick = np.flatnonzero(often > 1)
        pick = pick[np.argsort(key[pick], kind="stable")]
        key, count, columns = key[pick], count[pick], (shingle[pick], group[pick], np.minimum(np.log2(often[pick]) * 8, 255).astype(np.uint8))
        to = (mixed(key) % np.uint64(parts)).astype(np.int64)
        for p in np.unique(to):
            own = np.flatnonzero(to == p)
            fresh = np.append(True, key[own[1:]] != key[own[:-1]])
            head = pack(key[own][fresh], count[own][fresh])
            place = (np.cumsum(fresh) - 1).astype(np.uint32)
            body = pack(*(c[own] for c in columns), place)
            yield int(p), ITEMS, len(own), np.array([int(fresh.sum()), len(head)], "<i8").tobytes() + head + body

    return rows(found())


def _able(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The sets of which enough is shared to link at all, rarest shingles first."""
    held = []
    for _, _, size, body in parcels_of(batches):
        n, length = np.frombuffer(body, "<i8", 2).tolist()
        keys, counts = unpack(body[16:16 + length], n, [np.dtype(np.uint64), np.dtype(np.int32)])
        shingle, group, often, place = unpack(body[16 + length:], size, _SHARED)
        held.append((keys[place], counts[place], shingle, group, often))
    if not held:
        return
    key, count, shingle, group, often = (np.concatenate(c) for c in zip(*held))
    held.clear()
    order = np.argsort(key)
    bounds = np.append(np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]])), len(order))
    out = []
    for a, b in zip(bounds, bounds[1:]):
        own = order[a:b]
        n = int(count[own[0]])
        least = -(-percent * n // 100)
        if b - a < least:
            continue
        own = own[np.lexsort((shingle[own], often[own]))]
        # A linked text has one of these: the prefix holds all but least - 1 shingles, those of this text alone first.
        groups = np.unique(group[own[:len(own) - least + 1]])
        quick = [int((shingle[own] * np.uint64(f)).min().view(np.int64)) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
        out.append((int(key[own[0]].view(np.int64)), n, np.sort(shingle[own]).tobytes(), quick, groups.astype(np.int64).tolist()))
        if len(out) == 2000:
            yield _batch(out)
            out = []
    if out:
        yield _batch(out)


def _batch(out: list) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["key", "n", "shingles", "quick", "groups"])


def _search(able: DataFrame, places: DataFrame, percent: int, parts: int) -> DataFrame:
    """Links among the texts that ``places`` (key, component, work) brings together in one piece of work."""
    def search(table: pa.Table) -> pa.Table:
        return _linked(table, percent)

    return able.select("key", "n", "shingles").join(places.select("key", "component", "work"), "key") \
        .repartition(parts, "work").groupBy("work").applyInArrow(search, "a long, b long")


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links that join what is apart among the texts of one piece of work.

    Texts are searched for as long as one outside the largest component is left; any link between
    two components has such an end.
    """
    table = table.combine_chunks()
    keys, sizes = table["key"].to_numpy(), table["n"].to_numpy()
    _, root = np.unique(table["component"].to_numpy(), return_inverse=True)
    a, b = [], []
    if root.max(initial=0) > 0:
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        index = Lists(sets)
        open_ = np.ones(len(keys), bool)
        while True:
            left = np.flatnonzero(open_ & (root != np.bincount(root).argmax()))
            if not len(left):
                break
            i = left[0]
            open_[i] = False
            for j in index.partners(i, sets[i], sizes, percent):
                if root[i] != root[j]:
                    a.append(keys[i])
                    b.append(keys[j])
                    root[root == root[j]] = root[i]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


class Lists:
    """Inverted lists of some sets: for each element the sets that have it, ascending."""

    def __init__(self, sets: list[np.ndarray]):
        of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        elements = np.concatenate(sets)
        order = np.lexsort((of, elements))
        self.of, elements = of[order].astype(np.int32), elements[order]
        first = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
        self.elements, self.starts, self.ends = elements[first], first, np.append(first[1:], len(elements))

    def partners(self, i: int, own: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
        """The other sets that link with set i."""
        # The overlap that any partner needs at least: even one no larger than what it shares.
        needed = max(1, -(-percent * int(sizes[i]) // 100))
        at = np.searchsorted(self.elements, own)
        length = self.ends[at] - self.starts[at]
        order = np.argsort(length)
        at, length = at[order], length[order]
        # So many of the longest lists are set aside that a partner must still show in the short ones.
        long = min(needed - 1, int(needed / (PROBE_COST * np.log2(length[-1] + 1) + 1)))
        short = at[:len(at) - long]
        count = np.bincount(self.of[ranges(self.starts[short], self.ends[short] - self.starts[short])])
        found = np.flatnonzero(count)
        count = count[found]
        keep = (count >= needed - long) & (found != i) & (100 * np.minimum(sizes[found], sizes[i]) >= percent * np.maximum(sizes[found], sizes[i]))
        found, count = found[keep], count[keep]
        for k in range(len(at) - long, len(at)):
            if not len(found):
                break
            members = self.of[self.starts[at[k]]:self.ends[at[k]]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            count = count + (members[place] == found)
            able = count + (len(at) - k - 1) >= needed
            found, count = found[able], count[able]
        return found[100 * count >= percent * (sizes[found] + sizes[i] - count)]
