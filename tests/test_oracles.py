"""Each query against its DuckDB twin over the same stored tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from tidewater.plans import  features, kpi, readings, records, stations


def test_percentiles_within_one_percent_of_rank(spark, tables_dir):
    import numpy as np
    latest = duck(tables_dir, readings.LATEST_SQL)
    got = {r.kpi: r for r in readings.readings_percentiles_approx(spark, tables_dir).collect()}
    for kpi_name, grp in latest.groupby("kpi"):
        vals = np.sort(np.array([v for v in grp["value"] if v is not None and v == v], dtype=float))
        if len(vals) == 0:
            assert kpi_name not in got
            continue
        row = got[kpi_name]
        assert row.n == len(vals)
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            target = q * len(vals)
            assert lo - 1 - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_search_fetch(spark, tables_dir):
    assert_same(stations.search_index_fetch(spark, tables_dir), duck(tables_dir, stations.SEARCH_FETCH_SQL))
