"""Shared fixtures: a local session, the data folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import time

import duckdb
import pandas as pd
import pytest

from tidewater.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("topic_messages", "alarm_rules", "alarm_rule_relations", "alarm_rule_identifications",
          "alarm_rule_conditions", "security_areas", "station_nodes", "geo_features",
          "site_readings", "kpi_vectors", "documents")


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    s = build_session("tidewater-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{_data_root()}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tidewater-case-")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v):
    """A comparable, order-insensitive form of one value from either engine."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (int, float)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if not isinstance(seq, list):
            return _norm(seq)
        return tuple(_norm(x) for x in seq)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return round(f, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same(sdf, ddf: pd.DataFrame, columns=None):
    columns = list(columns or sdf.columns)
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in sdf.collect()), key=repr)
    right = rows_of(ddf, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
