"""Keyed joins and the size-checked broadcast helper."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count and JSON-text size a side may have to be broadcast by bounded_broadcast.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small: rows and bytes both bounded.

    The check reads at most ``max_rows + 1`` rows of a side expected to be
    small (rule tables, area layers, grid cells) and sums their JSON size.
    Beyond either bound the side is left to a shuffle join, which adaptive
    execution may still turn into a broadcast from measured sizes.
    """
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))), F.lit(0)).alias("b"))
    r = probe.first()
    return F.broadcast(df) if r["n"] <= max_rows and r["b"] <= max_bytes else df


def join_lines(left: DataFrame, right: DataFrame, key: str = "key", value: str = "value",
               out: str = "line") -> DataFrame:
    """Inner many-to-many equi-join of keyed lines, emitting left then right with no separator."""
    l = left.select(F.col(key).alias("_k"), F.col(value).alias("_lv"))
    r = right.select(F.col(key).alias("_k"), F.col(value).alias("_rv"))
    return l.join(r, "_k", "inner").select(F.concat("_lv", "_rv").alias(out))


def merge_maps(left: str = "lm", right: str = "rm"):
    """Map merge in which the right map wins on shared names, even with a null value."""
    return F.map_concat(
        F.map_filter(F.col(left), lambda k, v: ~F.array_contains(F.map_keys(F.col(right)), k)),
        F.col(right))


def join_maps(left: DataFrame, right: DataFrame, key: str = "key", m: str = "m",
              out: str = "m") -> DataFrame:
    """Inner equi-join of keyed map records merging each pair; the right value wins."""
    l = left.select(F.col(key).alias("key"), F.col(m).alias("lm")).where(F.col("key").isNotNull())
    r = right.select(F.col(key).alias("key"), F.col(m).alias("rm")).where(F.col("key").isNotNull())
    return l.join(r, "key", "inner").select("key", merge_maps("lm", "rm").alias(out))
