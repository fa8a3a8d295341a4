"""Database sources: a user query run inside the database, and time-slice extracts."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The rule query: enabled rules joined to their relation rows.
RULES_QUERY = """
SELECT r.id, r.aggregate_occur_count, r.alarm_content_expression, r.alarm_rule_level,
       r.alarm_rule_name, r.occur_count
FROM alarm_rules r JOIN alarm_rule_relations rel ON r.id = rel.alarm_rule_id
WHERE r.alarm_rule_status = 1
"""

UNITS = {"DAYS": "days", "HOURS": "hours", "MINUTES": "minutes", "SECONDS": "seconds"}


def connection(spec: str | dict) -> dict:
    """A connection from JSON text or a dict with url, driver, user and password."""
    conn = json.loads(spec) if isinstance(spec, str) else dict(spec)
    missing = [k for k in ("url", "driver") if not conn.get(k)]
    if missing:
        raise ValueError(f"connection lacks {missing}")
    return conn


def jdbc_options(conn: dict, **extra) -> dict[str, str]:
    opts = {"url": conn["url"], "driver": conn["driver"]}
    if conn.get("user") is not None:
        opts["user"] = conn["user"]
    if conn.get("password") is not None:
        opts["password"] = conn["password"]
    opts.update({k: str(v) for k, v in extra.items() if v is not None})
    return opts


def read_jdbc(spark: SparkSession, conn: str | dict, query: str, view: str | None = None,
              partition_column: str | None = None, lower: int | str | None = None,
              upper: int | str | None = None, num_partitions: int | None = None,
              fetch_size: int | None = 10_000) -> DataFrame:
    """Run ``query`` inside the database as an aliased subquery and return its rows.

    Give ``partition_column`` with bounds and ``num_partitions`` to read in
    parallel ranges; otherwise one task reads the whole result.
    """
    opts = jdbc_options(connection(conn), dbtable=f"({query}) q", fetchsize=fetch_size)
    if partition_column:
        opts.update(partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper),
                    numPartitions=str(num_partitions or 8))
    df = spark.read.format("jdbc").options(**opts).load()
    if view:
        df.createOrReplaceTempView(view)
    return df


def window_bounds(start: str | None, amount: int, unit: str,
                  now: datetime | None = None) -> tuple[datetime, datetime]:
    """The half-open window ``[start, start + amount unit)`` in UTC.

    A blank start means the start of the current hour. Units are DAYS,
    HOURS, MINUTES and SECONDS; any other raises.
    """
    u = UNITS.get((unit or "").strip().upper())
    if u is None:
        raise ValueError(f"unknown time unit {unit!r}; use DAYS, HOURS, MINUTES or SECONDS")
    if start is None or not start.strip():
        now = now or datetime.now(timezone.utc)
        lo = now.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    else:
        lo = datetime.strptime(start.strip(), "%Y-%m-%d %H:%M:%S")
    return lo, lo + timedelta(**{u: amount})


def in_window(column: str, lo: datetime, hi: datetime) -> Column:
    """``lo <= column < hi`` with literal bounds, so the source can apply it."""
    f = "%Y-%m-%d %H:%M:%S.%f"
    return ((F.col(column) >= F.lit(lo.strftime(f)).cast("timestamp"))
            & (F.col(column) < F.lit(hi.strftime(f)).cast("timestamp")))


def time_slice_query(query: str, column: str, lo: datetime, hi: datetime) -> str:
    """The user's query restricted to the window, for running inside the database."""
    f = "%Y-%m-%d %H:%M:%S"
    return (f"SELECT * FROM ({query}) s WHERE s.{column} >= TIMESTAMP '{lo.strftime(f)}' "
            f"AND s.{column} < TIMESTAMP '{hi.strftime(f)}'")


def read_time_slice(spark: SparkSession, conn: str | dict, query: str, column: str, start: str | None,
                    amount: int, unit: str, view: str | None = None) -> DataFrame:
    """Incremental extract of one half-open window, bounded inside the database."""
    lo, hi = window_bounds(start, amount, unit)
    return read_jdbc(spark, conn, time_slice_query(query, column, lo, hi), view)
