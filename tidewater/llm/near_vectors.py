"""Near copies among vectors, by random projection passes.

Each pass gives every vector a code of random hyperplane signs and compares all vectors of one
group that share a code. Larger groups have longer codes, and so many passes that near vectors
share a code in one of them but for a stated chance, however the vectors lie. Groups of up to
``BUCKET`` vectors need no codes and are compared whole. Verified links of all passes are joined
into components; within each component all links are then counted exactly, block against block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.links import components, local_components
from tidewater.llm.parcels import partitions

#: Vectors that share a code at most, if the hyperplanes part a group evenly.
BUCKET = 2048
#: Vectors that are compared with others at a time.
STRIPE = 256
#: Passes whose vectors are on their way at a time.
ROUND = 8


def near_vectors(vectors: DataFrame, threshold: float = 0.93, missed: float = 1e-4,
                 id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label") -> DataFrame:
    """Link vectors of one group whose cosine reaches the threshold.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest id
    reachable over links) and kept (whether that is the vector's own id).

    ``missed`` bounds the chance that two vectors at the threshold are never compared; nearer ones
    are missed less often, and no link lies below the threshold. Equal vectors are compared once. Vectors link with nothing if they or their group are null, or if they are zero
    or hold null or non-finite components; vectors of different lengths never link. Rows that
    repeat an id count as vectors of their own.
    """
    parts = partitions(vectors)
    value = vectors[vector_column].cast("array<double>")
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda s, x: s + x * x))
    usable = vectors[group_column].isNotNull() & (norm > 0) & (norm < float("inf")) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x))
    rows = vectors.select(vectors[id_column].alias("id"), vectors[group_column].alias("group"), value.alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable")) \
        .withColumn("node", F.when(F.col("usable"), F.xxhash64("group", "vector")))
    distinct = rows.where("usable").groupBy("node").agg(
        F.first("group").alias("group"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least")).checkpoint()

    member = components(_links(distinct, threshold, missed, parts))
    linked = distinct.join(member, "node")
    lowest = linked.groupBy("component").agg(F.min("least").alias("lowest"), F.count("*").alias("members"))
    degrees = _counted(linked.join(lowest, "component"), threshold, parts, distinct.count())
    known = distinct.select("node", "copies", "least").join(degrees, "node", "left") \
        .select(F.col("node").alias("of"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("found"), F.coalesce("lowest", "least").alias("root"))
    out = rows.join(known, rows["node"] == known["of"], "left")
    component = F.coalesce("root", "id")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("found", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _passes(signs: int, threshold: float, missed: float) -> int:
    """How many codes of so many signs two vectors at the threshold need to share one, but for the chance ``missed``."""
    shared = (1 - math.acos(min(threshold, 1.0)) / math.pi) ** signs
    return 1 if shared == 1 else math.ceil(math.log(missed) / math.log1p(-shared))


def _codes(vectors: np.ndarray, number: int, signs: int) -> np.ndarray:
    """The signs of the random projections of a pass."""
    planes = np.random.default_rng([number, vectors.shape[1]]).standard_normal((vectors.shape[1], signs))
    return (vectors @ planes > 0) @ (1 << np.arange(signs, dtype=np.int64))


def _matrices(nodes: np.ndarray, groups: np.ndarray, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors of equal length as unit rows."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()[:-1]
    for n in np.unique(sizes):
        own = np.flatnonzero(sizes == n)
        rows = flat[starts[own][:, None] + np.arange(n)]
        yield nodes[own], groups[own], rows / np.sqrt((rows * rows).sum(1))[:, None]


def _links(distinct: DataFrame, threshold: float, missed: float, parts: int) -> DataFrame:
    """Verified links: from each vector to the first one it reaches within a piece of work."""
    # Below a right angle, codes part near vectors as often as others and save nothing.
    signs = F.ceil(F.log2(F.col("count") / BUCKET)).cast("int") if threshold > 0 else F.lit(0)
    large = distinct.groupBy("group").count().where(F.col("count") > BUCKET).select(F.col("group").alias("of"), signs.alias("signs")).checkpoint()
    most = large.agg(F.max("signs")).first()[0] or 0
    passes = [_passes(n, threshold, missed) for n in range(most + 1)]
    sized = distinct.join(F.broadcast(large), F.col("group") == F.col("of"), "left") \
        .select("node", F.xxhash64("group").alias("group"), F.coalesce("signs", F.lit(0)).alias("signs"), "vector")

    def link(table: pa.Table) -> pa.Table:
        return _linked(table, threshold)

    links = None
    for first in range(0, max(passes), ROUND):
        coded = sized.where(F.element_at(F.array(*map(F.lit, passes)), F.col("signs") + 1) > first).mapInArrow(
            partial(_coded, passes=passes, first=first), "node long, group long, vector array<double>, codes array<struct<pass:int,code:long>>") \
            .withColumn("code", F.explode("codes")).select("node", "vector", F.xxhash64("group", F.size("vector"), "code").alias("bucket"))
        # Where vectors lie close together, many share a code; these are compared block against block.
        full = coded.groupBy("bucket").count().where(F.col("count") > 2 * BUCKET) \
            .select(F.col("bucket").alias("of"), F.ceil(F.col("count") / (2 * BUCKET)).cast("int").alias("blocks"))
        blocks = F.coalesce("blocks", F.lit(1))
        found = coded.join(F.broadcast(full), F.col("bucket") == F.col("of"), "left") \
            .withColumn("own", F.pmod(F.xxhash64(F.lit("block"), "node"), blocks).cast("int")) \
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
            .select("node", "vector", (F.col("own") <= F.col("other")).alias("low"), F.col("own").eqNullSafe(F.col("other")).alias("same"),
                    F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("work")) \
            .repartition(parts, "work").groupBy("work").applyInArrow(link, "a long, b long").checkpoint()
        links = links.union(found) if links else found
    return links


def _coded(batches: Iterable[pa.RecordBatch], passes: list[int], first: int) -> Iterator[pa.RecordBatch]:
    """The vectors as unit rows, each with its codes in the passes of a round."""
    for b in batches:
        signs = b["signs"].to_numpy()
        for n in np.unique(signs):
            own = b.filter(pa.array(signs == n))
            numbers = np.arange(first, min(passes[n], first + ROUND), dtype=np.int32)
            for nodes, groups, rows in _matrices(own["node"].to_numpy(), own["group"].to_numpy(), own["vector"]):
                codes = np.stack([_codes(rows, number, n) for number in numbers], 1)
                pairs = pa.StructArray.from_arrays([pa.array(np.tile(numbers, len(nodes))), pa.array(codes.ravel())], ["pass", "code"])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(groups), _lists(rows.ravel(), len(nodes)), _lists(pairs, len(nodes))],
                                                 ["node", "group", "vector", "codes"])


def _lists(values: np.ndarray | pa.Array, n: int) -> pa.ListArray:
    """``n`` lists of equal length."""
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (len(values) // n), pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


def _linked(table: pa.Table, threshold: float) -> pa.Table:
    """Compare the vectors of one block, or those of two blocks with each other."""
    table = table.combine_chunks()
    nodes = table["node"].to_numpy()
    rows = table["vector"].chunk(0).flatten().to_numpy().reshape(len(nodes), -1)
    low = np.flatnonzero(table["low"].to_numpy())
    high = low if table["same"][0].as_py() else np.flatnonzero(~table["low"].to_numpy())
    others, root = rows[high].T, np.arange(len(nodes))
    for i in range(0, len(low), STRIPE):
        some = low[i:i + STRIPE]
        a, b = np.nonzero(rows[some] @ others >= threshold)
        # What is joined already stays so: each vector links with the root it has.
        root = local_components(len(nodes), np.append(some[a], np.arange(len(nodes))), np.append(high[b], root))
    own = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table({"a": nodes[own], "b": nodes[root[own]]})


def _counted(linked: DataFrame, threshold: float, parts: int, total: int) -> DataFrame:
    """(node, others, lowest): how many other vectors of its component each one links with.

    A component is cut into blocks about as large as a partition's share of all vectors, and each
    pair of blocks is one piece of work, so no component has to fit into a task.
    """
    size = min(4096, max(32, total // parts))
    blocks = F.ceil(F.col("members") / size).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), "node"), blocks).cast("int")
    pairs = linked.withColumn("blocks", blocks).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "vector")
    def block(table: pa.Table) -> pa.Table:
        return _block(table, threshold)

    counts = pairs.withColumn("work", F.xxhash64("component", "low", "high")).repartition(parts, "work") \
        .groupBy("work").applyInArrow(block, "node long, others long")
    return counts.groupBy("node").agg(F.sum("others").alias("others")).join(linked.select("node", "lowest"), "node")


def _block(table: pa.Table, threshold: float) -> pa.Table:
    table = table.combine_chunks()
    own, copies = table["own"].to_numpy(), table["copies"].to_numpy()
    nodes, others = table["node"].to_numpy(), np.zeros(table.num_rows, np.int64)
    place = np.arange(table.num_rows)
    for index, _, rows in _matrices(place, place, table["vector"].chunk(0)):
        near = rows @ rows.T >= threshold
        np.fill_diagonal(near, False)
        if table["low"][0] != table["high"][0]:
            near &= own[index][:, None] != own[index]
        others[index] = near @ copies[index]
    return pa.table({"node": nodes, "others": others})
