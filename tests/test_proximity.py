"""Distances between shapes and sites of close points, by hand and against all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tidewater.functions.geometry import distance_sql, with_wkt_geometry
from tidewater.operators.groups import connected_components
from tidewater.operators.proximity import point_sites, shapes_within

SQUARE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"
#: Two shapes and how far apart they are, worked out by hand.
BY_HAND = [
    ("POINT (1 1)", "POINT (4 5)", 5.0), ("POINT (5 1)", "LINESTRING (0 0, 10 0)", 1.0), ("POINT (0 2)", "LINESTRING (0 0, 4 0, 4 9)", 2.0),
    ("LINESTRING (0 0, 4 4)", "LINESTRING (0 4, 4 0)", 0.0), ("LINESTRING (0 0, 4 0)", "LINESTRING (1 3, 3 2)", 2.0),
    ("POINT (2 2)", SQUARE, 0.0), ("POINT (5 5)", SQUARE, 1.0), ("POINT (10 3)", SQUARE, 0.0), ("POINT (13 14)", SQUARE, 5.0),
    ("LINESTRING (1 1, 2 2)", SQUARE, 0.0), ("POLYGON ((4.5 4.5, 5 4.5, 5 5, 4.5 4.5))", SQUARE, 0.5),
    ("POLYGON ((-9 -9, 20 -9, 20 20, -9 20, -9 -9))", SQUARE, 0.0), ("MULTIPOINT ((30 0), (12 0))", SQUARE, 2.0),
    ("MULTIPOLYGON (((20 0, 21 0, 21 1, 20 0)), ((1 1, 2 1, 2 2, 1 1)))", SQUARE, 0.0), ("LINESTRING (-5 12, 15 12)", SQUARE, 2.0),
]


@pytest.fixture(scope="module")
def shapes(spark):
    df = spark.createDataFrame([(i, a, b, d) for i, (a, b, d) in enumerate(BY_HAND)], "id int, a string, b string, want double")
    return with_wkt_geometry(with_wkt_geometry(df, "a", "g"), "b", "h").checkpoint()


def test_distance_by_hand(shapes):
    for row in shapes.select("a", "want", F.expr(distance_sql("g", "h")).alias("one"), F.expr(distance_sql("h", "g")).alias("two")).collect():
        assert row.one == pytest.approx(row.want, abs=1e-12) and row.two == pytest.approx(row.want, abs=1e-12), row.a


@pytest.mark.parametrize("distance", [0.0, 1.0, 5.0])
def test_near_pairs_equal_all_pairs(shapes, distance):
    left, right = shapes.select("id", F.col("g").alias("geometry")), shapes.select(F.col("id").alias("other"), F.col("h").alias("geometry"))
    got = {(r.id, r.other): r.distance for r in shapes_within(left, right, distance, "id", "other").collect()}
    every = left.crossJoin(right.withColumnRenamed("geometry", "h")).select("id", "other", F.expr(distance_sql("geometry", "h")).alias("d")).collect()
    assert got == pytest.approx({(r.id, r.other): r.d for r in every if r.d <= distance}, abs=1e-12)
    assert len(got) > 10
    assert shapes_within(left.limit(0), right, distance, "id", "other").count() == 0


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (9, 9), (5, 4), (None, 1), *((i, i + 1) for i in range(20, 90))], "a int, b int")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 9, 4: 4, 5: 4, **{i: 20 for i in range(20, 91)}}


def test_point_sites_equal_all_pairs(spark):
    """Chains, crowds, coinciding points, and points exactly at the distance, which only decimals can tell."""
    rng = random.Random(4)
    spots = [(rng.randrange(118000, 118900), rng.randrange(30000, 30900)) for _ in range(250)]
    spots += [(118950 + rng.randrange(20), 30950 + rng.randrange(20)) for _ in range(150)] + spots[:20]
    spots += [(119500 + 30 * i, 31000) for i in range(5)] + [(119000, 32000), (119018, 32024), (119000, 33000), (119031, 33000)]
    root = list(range(len(spots)))
    for i, a in enumerate(spots):
        for j, b in enumerate(spots[:i]):
            if (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 900 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = [(i, x / 1000, y / 1000) for i, (x, y) in enumerate(spots)]
    points = spark.createDataFrame([*rows, (9999, None, 1.0), (9998, math.nan, 1.0)], "id int, x double, y double")
    assert {r.id: r.site for r in point_sites(points, 0.03, "id").collect()} == dict(enumerate(root))
