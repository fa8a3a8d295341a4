"""Database sink through a JDBC connection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.sources.jdbc import connection, jdbc_options


def save_mode(mode: str | None, conn: dict) -> str:
    """The step's mode, else the connection's ``saveMode``, else append."""
    m = (mode or conn.get("saveMode") or "append").strip().lower()
    if m not in ("append", "overwrite"):
        raise ValueError(f"unknown save mode {m!r}; use append or overwrite")
    return m


def write_jdbc(df: DataFrame, conn: str | dict, table_name: str, mode: str | None = None,
               num_partitions: int | None = None, batch_size: int = 10_000) -> bool:
    """Append to or overwrite a database table; empty input changes nothing.

    ``num_partitions`` caps the number of concurrent connections.
    """
    c = connection(conn)
    if df.isEmpty():
        return False
    out = df.coalesce(num_partitions) if num_partitions else df
    opts = jdbc_options(c, dbtable=table_name, batchsize=batch_size)
    out.write.format("jdbc").options(**opts).mode(save_mode(mode, c)).save()
    return True
