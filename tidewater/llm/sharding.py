"""Rendezvous hashing of records over weighted shards, and gapless places within them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard that wins the record: the highest of one weighted hash score for each shard.

    Only the key and the weights decide. A further shard takes records only into itself, and a
    shard's share is in proportion to its weight. A null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    scores = []
    for shard, weight in enumerate(weights):
        even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(even)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"] if len(scores) > 1 else F.lit(0)


def with_slots(records: DataFrame, shard: str, key: str, order: Sequence[str], name: str = "slot") -> DataFrame:
    """Number the records of each shard from 0, without gaps.

    A shard may hold any part of all rows, so it is numbered in groups by a hash of the key, as
    many as there are shuffle partitions. The groups' sizes, a table of shards times groups, give
    each group its first number. ``order`` settles the order within a group; rows equal in all of
    it are copies, and any order will do.
    """
    groups = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = records.withColumn("_group", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(groups)))
    sizes = dealt.groupBy(shard, "_group").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(F.col(shard).alias("_shard"), F.col("_group").alias("_of"),
                         F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy(shard, "_group").orderBy(*order)) - 1
    numbered = dealt.withColumn("_place", place)
    joined = numbered.join(first, (F.col(shard) == F.col("_shard")) & (F.col("_group") == F.col("_of")))
    return joined.withColumn(name, F.col("_first") + F.col("_place")).drop("_group", "_place", "_shard", "_of", "_first")


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8, new_weight: float = 1.0,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document: its shard, its slot there, and its shard once another one is added.

    Returns doc_id, size (UTF-8 bytes of the text and one more), text_crc32, shard, slot and
    grown_shard. A null text has no bytes. Rows that repeat an id share a shard but not a slot.
    Texts are read once for their size and checksum and are not shuffled.
    """
    key, text = docs[id_column], F.coalesce(docs[text_column], F.lit(""))
    placed = docs.select(
        key.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, weights).alias("shard"), shard_of(key, [*weights, new_weight]).alias("grown_shard"))
    numbered = with_slots(placed, "shard", "doc_id", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
