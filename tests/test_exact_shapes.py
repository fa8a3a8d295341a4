"""Containment and convexity by hand, with shapes that touch, follow and surround edges; lengths and areas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions import geometry as geo
from tidewater.operators import spatial as sp
from tidewater.operators.spatial_sql import spatial_sql

#: A square with a hole and a dent, and a second square beside it.
AREA = ("MULTIPOLYGON (((0 0, 10 0, 10 10, 5.5 10, 5 7, 4.5 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2)), "
        "((10 0, 15 0, 15 10, 10 10, 10 0)))")
WITHIN = [
    ("POINT (1 1)", True), ("POINT (3 3)", False), ("POINT (0 5)", False), ("POINT (2 3)", False), ("POINT (20 1)", False),
    ("MULTIPOINT ((1 1), (0 0))", True), ("MULTIPOINT ((0 1), (0 2))", False), ("MULTIPOINT ((1 1), (3 3))", False),
    ("LINESTRING (0 0, 1 1)", True), ("LINESTRING (0 0, 10 0)", False), ("LINESTRING (1 3, 5 3)", False), ("LINESTRING (1 9, 9 9)", False),
    ("LINESTRING (1 7, 9 7)", True), ("LINESTRING (2 1, 2 5)", True), ("LINESTRING (8 5, 12 5)", True), ("LINESTRING (2 2, 4 4)", False),
    ("POLYGON ((5 1, 9 1, 9 6, 5 6, 5 1))", True), ("POLYGON ((1 1, 5 1, 5 5, 1 5, 1 1))", False), ("POLYGON ((2 2, 4 2, 4 4, 2 4, 2 2))", False),
    ("POLYGON ((1 1, 5 1, 5 5, 1 5, 1 1), (2 2, 4 2, 4 4, 2 4, 2 2))", True), ("POLYGON ((9 1, 12 1, 12 4, 9 4, 9 1))", True),
    ("POLYGON ((4 2, 6 2, 6 4, 4 4, 4 2))", True), ("POLYGON ((1 6, 9 6, 9 9, 1 9, 1 6))", False), (AREA, True),
    ("MULTIPOLYGON (((5 1, 6 1, 6 2, 5 1)), ((20 1, 21 1, 21 2, 20 1)))", False),
]
#: With the hull's kind.
CONVEX = [
    ("POINT (1 1)", True, "Point"), ("MULTIPOINT ((1 1), (1 1))", True, "Point"), ("MULTIPOINT ((1 1), (2 2))", False, "LineString"),
    ("LINESTRING (0.1 0.1, 0.2 0.2, 0.3 0.3)", True, "LineString"), ("LINESTRING (0.1 0.1, 0.2 0.2, 0.3 0.3000001)", False, "Polygon"),
    ("MULTILINESTRING ((0 0, 2 0), (1 0, 5 0))", True, "LineString"), ("MULTILINESTRING ((0 0, 2 0), (3 0, 5 0))", False, "LineString"),
    ("POLYGON ((0 0, 0.1 0, 0.3 0, 0.3 0.7, 0 0.7, 0 0))", True, "Polygon"), ("POLYGON ((0 0, 4 0, 4 4, 2 3.999, 0 4, 0 0))", False, "Polygon"),
    ("POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0), (1 1, 2 1, 2 2, 1 1))", False, "Polygon"),
    ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((1 0, 2 0, 2 1, 1 1, 1 0)))", True, "Polygon"),
]


def shapes(spark, rows):
    return geo.with_wkt_geometry(spark.createDataFrame([(r[0],) for r in rows], "wkt string")).checkpoint()


def test_shapes_in_areas(spark):
    areas = geo.with_wkt_geometry(spark.createDataFrame([("a", AREA), ("far", "POLYGON ((90 90, 91 90, 91 91, 90 90))"), ("none", None)], "area_id string, wkt string"))
    got = {r.wkt for r in sp.shapes_in_areas(shapes(spark, [*WITHIN, (None,)]), areas.select("area_id", "geometry").checkpoint(), "wkt", "area_id").collect()}
    assert got == {wkt for wkt, within in WITHIN if within}


def test_convexity_and_hulls(spark):
    got = sp.with_convexity(shapes(spark, CONVEX)).select("wkt", "convex", geo.convex_hull("geometry")["kind"].alias("hull")).collect()
    assert [tuple(r) for r in got] == CONVEX


@pytest.mark.parametrize("wkt,area", [("POINT (5 5)", math.pi * 4), ("LINESTRING (0 0, 3 4)", math.pi * 4 + 20), ("POLYGON ((0 0, 5 0, 5 3, 0 3, 0 0))", math.pi * 4 + 32 + 15)])
def test_buffer_area(spark, wkt, area):
    found = shapes(spark, [(wkt,)]).select(sp.convex_buffer("geometry", 2.0).alias("b")).select(geo.area("b")).first()[0]
    assert 0.997 * area < found <= area


def test_length_and_area(spark):
    rows = [("POINT (1 1)",), ("MULTILINESTRING ((0 0, 3 4), (0 0, 1 0, 1 1))",), (AREA,)]
    got = shapes(spark, rows).select(geo.length("geometry"), geo.area("geometry")).collect()
    dent = 2 * math.hypot(0.5, 3)
    assert [tuple(r) for r in got[:2]] == [(0.0, 0.0), (7.0, 0.0)]
    assert got[2][0] == pytest.approx(39 + dent + 8 + 30) and got[2][1] == pytest.approx(100 - 1.5 - 4 + 50)


def test_spatial_sql_on_two_geometries(spark):
    rows = [("LINESTRING (0 0, 4 0, 4 4)", 0.0, 4.0), ("POINT (1 1)", 4.0, 5.0), ("POLYGON ((0 0, 2 0, 2 2, 0 0))", 1.5, 1.0), ("LINESTRING (0 0, 5 0)", 5.0, 2.0)]
    geo.with_wkt_geometry(spark.createDataFrame(rows, "wkt string, lng double, lat double")).createOrReplaceTempView("shapes")
    got = spatial_sql(spark, """SELECT st_distance(geometry, st_point(lng, lat)), st_distance(st_convexhull(geometry), st_point(lng, lat)),
                                       st_distance(st_envelope(geometry), st_point(lng, lat)), st_distance(geometry, st_point(NULL, lat)) FROM shapes""").collect()
    want = [(4.0, math.sqrt(8), 0.0), (5.0, 5.0, 5.0), (0.0, 0.0, 0.0), (2.0, 2.0, 2.0)]
    assert [tuple(r)[:3] for r in got] == [pytest.approx(w) for w in want] and all(r[3] is None for r in got)
