"""Vector densifying edge cases and the correlation matrix against numpy."""

from __future__ import annotations

import math

import numpy as np

from tidewater.operators.stats import correlation_matrix, to_vectors
from tidewater.plans import kpi


def test_densify_rules(spark):
    df = spark.createDataFrame([
        (1, [1.0, 2.0], None, None), (2, [5.0, 6.0], 4, [0, 3]), (3, [1.0], 3, [3]), (4, [1.0, 2.0], 3, [1]),
        (5, [9.0], -1, None)], "vec_id bigint, values array<double>, vector_length int, indices array<int>")
    rows, rejects = to_vectors(df)
    assert {r.vec_id: r.vec for r in rows.collect()} == {1: [1.0, 2.0], 2: [5.0, 0.0, 0.0, 6.0], 5: [9.0]}
    assert sorted(r.vec_id for r in rejects.collect()) == [3, 4]


def test_correlation_matches_numpy(spark, tables_dir):
    vecs = kpi.kpi_vectors_densify(spark, tables_dir)
    mat = np.array([r.vec for r in vecs.collect()])
    got = {(r.i, r.j): r.corr for r in correlation_matrix(spark, vecs, 24).collect()}
    assert len(got) == 576
    with np.errstate(invalid="ignore", divide="ignore"):
        ref = np.corrcoef(mat, rowvar=False)
    for i in range(24):
        assert got[(i, i)] == 1.0
        for j in range(24):
            if i == j:
                continue
            if np.std(mat[:, i]) == 0 or np.std(mat[:, j]) == 0:
                assert math.isnan(got[(i, j)])
            else:
                assert abs(got[(i, j)] - ref[i, j]) < 1e-9


def test_component_stats_population_spread(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "vec array<double>")
    from tidewater.operators.stats import component_stats
    got = {r.component: (r.n, r.mean, r.stddev) for r in component_stats(df).collect()}
    assert got == {0: (2, 2.0, 1.0), 1: (2, 5.0, 0.0)}


def test_correlation_with_uneven_vectors(spark):
    # made-up vectors; the third one is short, so pairs use the vectors holding both components
    df = spark.createDataFrame([([1.0, 2.0, 5.0],), ([2.0, 4.0, 1.0],), ([3.0, 7.0],), ([4.0, 8.0, 3.0],)], "vec array<double>")
    got = {(r.i, r.j): r.corr for r in correlation_matrix(spark, df, 3).collect()}
    a, b = np.array([1.0, 2, 3, 4]), np.array([2.0, 4, 7, 8])
    assert abs(got[(0, 1)] - np.corrcoef(a, b)[0, 1]) < 1e-12
    c0, c2 = np.array([1.0, 2, 4]), np.array([5.0, 1, 3])
    assert abs(got[(2, 0)] - np.corrcoef(c0, c2)[0, 1]) < 1e-12


def test_correlation_with_null_and_odd_entries(spark):
    # Made-up vectors: component 0 has a null, 2 is constant where 0 is held, 3 holds a NaN, 4 is held once.
    rows = [([1.0, 2.0, 5.0, 1.0, 1.0],), ([2.0, 4.0, 5.0, float("nan")],), ([3.0, 7.0, 5.0, 2.0],), ([None, 8.0, 3.0, 5.0],), (None,)]
    df = spark.createDataFrame(rows, "vec array<double>")
    got = {(r.i, r.j): r.corr for r in correlation_matrix(spark, df, 5).collect()}
    assert len(got) == 25 and all(got[i, i] == 1.0 for i in range(5))
    assert abs(got[0, 1] - np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]) < 1e-12
    assert abs(got[1, 2] - np.corrcoef([2, 4, 7, 8], [5, 5, 5, 3])[0, 1]) < 1e-12
    assert all(math.isnan(got[p]) for p in [(0, 2), (2, 0), (1, 3), (3, 2), (0, 4), (4, 1)])
    assert correlation_matrix(spark, df.limit(0), 5).where("isnan(corr)").count() == 20
