"""File sinks: Parquet and text, with the empty-input guard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAVE_MODES = ("append", "overwrite")


def _mode(mode: str | None) -> str:
    m = (mode or "append").strip().lower()
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use append or overwrite")
    return m


def write_parquet(df: DataFrame, path: str, mode: str | None = "append",
                  num_partitions: int | None = None, partition_by: Sequence[str] = (),
                  materialize: bool = False) -> bool:
    """Write ``df`` as Parquet unless it is empty; return whether anything was written.

    Empty input writes nothing, even with ``overwrite``, so a failed upstream
    extract never wipes yesterday's output. ``num_partitions`` sets the number
    of write tasks: rows are spread round-robin over ``num_partitions`` tasks,
    so each partition directory gets at most that many files and one hot
    directory is still written by several tasks. Without it the
    ``rebalance`` hint lets adaptive execution size the files. Set ``materialize`` when
    ``df`` is expensive (an aggregate), so the emptiness check and the write
    share one computation.
    """
    mode = _mode(mode)
    if materialize:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if df.isEmpty():
            return False
        out = df
        if num_partitions:
            out = out.repartition(num_partitions)
        elif partition_by:
            out = out.hint("rebalance", *partition_by)
        writer = out.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return True
    finally:
        if materialize:
            df.unpersist()


def with_exact(df: DataFrame, *columns: str) -> DataFrame:
    """Copy text columns before they become folder names.

    A folder name loses the difference between null and the empty text, and
    ``007`` may come back as a number; the copy in the files keeps the value.
    """
    return df.withColumns({f"{c}_exact": F.col(c) for c in columns})


def read_exact(df: DataFrame, *columns: str) -> DataFrame:
    """The rows as they were before :func:`with_exact` and a partitioned write."""
    return df.drop(*columns).withColumnsRenamed({f"{c}_exact": c for c in columns})


def write_text(df: DataFrame, path: str, column: str = "value", mode: str | None = "append",
               partition_by: Sequence[str] = ()) -> bool:
    """Write one text line per row from ``column`` (plus partition columns); empty input writes nothing."""
    mode = _mode(mode)
    if df.isEmpty():
        return False
    writer = df.select(column, *partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return True
