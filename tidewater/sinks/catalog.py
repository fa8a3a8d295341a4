"""Catalog-table sinks: positional inserts and partition recovery."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_table_name(prefix: str) -> str:
    """A table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex}"


def insert_into(df: DataFrame, table_name: str, mode: str = "append") -> None:
    """Insert into an existing catalog table, matching columns by position."""
    m = (mode or "append").strip().lower()
    if m not in ("append", "overwrite"):
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.insertInto(table_name, overwrite=(m == "overwrite"))


def recover_partitions(spark: SparkSession, table_name: str) -> None:
    """Make partition directories written outside the catalog visible (``MSCK REPAIR TABLE``)."""
    spark.catalog.recoverPartitions(table_name)
