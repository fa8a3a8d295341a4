"""Spatial operators against hand-computed cases and brute-force checks."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from tidewater.functions import geometry as geo
from tidewater.functions.projection import reproject_xy, web_mercator
from tidewater.operators import spatial as sp
from tidewater.operators.raster import colorize, rasterize, render_tiles
from tidewater.plans import areas, features
from tidewater.plans.stations import logical_points


def _poly(spark, rows):
    df = spark.createDataFrame(rows, "id string, area string")
    return geo.with_geojson_geometry(df, "area", "geometry")


SQUARE_WITH_HOLE = json.dumps({"type": "Polygon", "coordinates": [
    [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]})


def test_strict_containment_excludes_holes_and_edges(spark):
    polys = _poly(spark, [("a", SQUARE_WITH_HOLE)])
    pts = spark.createDataFrame([(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 0.0, 2.0), (4, None, 1.0)], "pid int, x double, y double")
    got = sp.points_in_polygons(pts, polys, "pid", "id", cell=1.0).collect()
    assert [(r.pid, r.id) for r in got] == [(1, "a")]


def test_geojson_validation(spark):
    bad = ['{"type":"polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}',
           '{"type":"Polygon","coordinates":[[[0,0],[1,0]]]}',
           '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]',
           None]
    good = '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]}'
    df = _poly(spark, [(str(i), t) for i, t in enumerate(bad + [good])])
    ok = [r.id for r in df.where(F.col("geometry").isNotNull()).collect()]
    assert ok == ["4"]


def test_wkt_parsing_and_round_trip(spark):
    texts = ["POINT (1 2)", "MULTIPOINT ((1 2), (3 4))", "MULTIPOINT (1 2, 3 4)", "LINESTRING (0 0, 1 1)",
             "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))", "POLYGON ((0 0, 1 0, 1 1, 0 0))",
             "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5), (5.1 5.1, 5.2 5.1, 5.2 5.2, 5.1 5.1)))",
             "POINT EMPTY", "LINESTRING (0 0)", "POLYGON ((0 0, 1 0, 1 1))", "garbage", None]
    df = geo.with_wkt_geometry(spark.createDataFrame([(t,) for t in texts], "wkt string"), "wkt", "g")
    rows = df.collect()
    kinds = [r.g.kind if r.g else None for r in rows]
    assert kinds == ["Point", "MultiPoint", "MultiPoint", "LineString", "MultiLineString", "Polygon",
                     "MultiPolygon", None, None, None, None, None]
    back = geo.with_wkt_geometry(df.where("g IS NOT NULL").select(geo.to_wkt("g").alias("t"), "g"), "t", "h").collect()
    assert all(r.h == r.g for r in back)


def _brute_contains(parts, x, y):
    def inside(r):
        c = 0
        for a, b in zip(r, r[1:]):
            if (a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0]:
                c += 1
        return c % 2 == 1

    def on(r):
        return any((b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0]) == 0
                   and min(a[0], b[0]) <= x <= max(a[0], b[0]) and min(a[1], b[1]) <= y <= max(a[1], b[1])
                   for a, b in zip(r, r[1:]))
    return any(inside(p[0]) and not on(p[0]) and all(not inside(h) and not on(h) for h in p[1:]) for p in parts)


def test_grid_join_equals_brute_force(spark, tables_dir):
    a = areas.valid_areas(spark, tables_dir).select("id", "geometry").collect()
    pts = logical_points(areas.nodes(spark, tables_dir)).collect()
    expected = {(p.node_id, r.id) for p in pts if p.longitude is not None and p.latitude is not None
                for r in a if _brute_contains(r.geometry.parts, p.longitude, p.latitude)}
    got = {(r.node_id, r.area_id) for r in areas.points_within_areas_pairs(spark, tables_dir).collect()}
    assert got == expected and len(got) > 0
    # A tiny cell lists large areas at coarser grid levels; the answer must not change.
    tiny = sp.points_in_polygons(logical_points(areas.nodes(spark, tables_dir)), areas.valid_areas(spark, tables_dir),
                                 "node_id", "id", x="longitude", y="latitude", cell=0.005)
    assert {(r.node_id, r.id) for r in tiny.collect()} == expected
    plan = tiny._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_nearest_area_brute_force(spark, tables_dir):
    a = areas.valid_areas(spark, tables_dir).select("id", "geometry").collect()

    def segd(p, q, x, y):
        dx, dy = q[0] - p[0], q[1] - p[1]
        t = 0.0 if dx * dx + dy * dy == 0 else max(0.0, min(1.0, ((x - p[0]) * dx + (y - p[1]) * dy) / (dx * dx + dy * dy)))
        return math.hypot(x - (p[0] + t * dx), y - (p[1] + t * dy))

    got = {r.node_id: (r.nearest_area_id, r.distance) for r in areas.station_nearest_area(spark, tables_dir).collect()}
    pts = [p for p in logical_points(areas.nodes(spark, tables_dir)).collect()
           if p.longitude is not None and p.latitude is not None]
    assert len(got) == len(pts)
    for p in pts[:120]:
        best = None
        for r in a:
            parts = r.geometry.parts
            if _brute_contains(parts, p.longitude, p.latitude):
                d = 0.0
            else:
                d = min(segd(u, v, p.longitude, p.latitude) for part in parts for ring in part for u, v in zip(ring, ring[1:]))
            if best is None or (d, r.id) < best:
                best = (d, r.id)
        assert got[p.node_id][0] == best[1]
        assert abs(got[p.node_id][1] - best[0]) < 1e-12


def test_ring_filter_half_open(spark):
    from tidewater.functions.geometry import winding_inside
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    df = spark.createDataFrame([(0.0, 2.0), (4.0, 2.0), (0.0, 0.0), (4.0, 4.0), (2.0, 2.0)], "x double, y double")
    got = [(r.x, r.y) for r in df.where(winding_inside(ring, F.col("x"), F.col("y"))).collect()]
    assert got == [(0.0, 2.0), (0.0, 0.0), (2.0, 2.0)]
    assert df.where(winding_inside(ring[:2], F.col("x"), F.col("y"))).count() == 0


def test_distance_hull_and_buffer(spark):
    df = spark.createDataFrame([(1,)], "k int")
    one = spark.createDataFrame([("LINESTRING (0 0, 1 1, 2 2)",), ("POINT (1 1)",), ("POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))",)],
                                "wkt string")
    hulls = geo.with_wkt_geometry(one, "wkt", "g").select(sp.convex_hull_summary(geo.vertices("g")).alias("h")).collect()
    assert [(h.h.kind, h.h.corners, h.h.area) for h in hulls] == [("LineString", 2, 0.0), ("Point", 1, 0.0), ("Polygon", 4, 4.0)]
    xs, ys = sp.buffer_point(F.lit(0.0), F.lit(0.0), 1.0)
    ring = df.select(xs.alias("xs"), ys.alias("ys")).first()
    assert len(ring.xs) == 33 and ring.xs[0] == ring.xs[32] and ring.ys[0] == ring.ys[32]
    pt = spark.createDataFrame([(3.0, 4.0)], "x double, y double")
    dist = pt.select(F.expr(f"{geo.edge_distance_sql('array(array(array(array(0D, 0D), array(0D, 0D))))', 'x', 'y')}").alias("d"))
    assert dist.first().d == 5.0


def test_projections(spark):
    df = spark.createDataFrame([(116.0, 40.0), (117.0, 45.0), (0.0, 89.0)], "x double, y double")
    x, y = web_mercator(F.col("x"), F.col("y"))
    e, n = reproject_xy(F.col("x"), F.col("y"), 4326, 32650)
    rows = df.select(x.alias("x"), y.alias("y"), e.alias("e"), n.alias("n")).collect()
    assert round(rows[0].x, 3) == 12913060.932 and round(rows[0].y, 3) == 4865942.280
    assert rows[2].x is None and rows[2].y is None
    assert round(rows[1].e, 6) == 500000.0 and abs(rows[1].n - 4982950.400) < 0.001
    assert abs(rows[0].e - 414639.538) < 0.001 and abs(rows[0].n - 4428236.065) < 0.001


def test_raster_colour_and_tiles(spark):
    polys = _poly(spark, [("a", '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4],[0,0]]]}'),
                          ("b", '{"type":"Polygon","coordinates":[[[0,0],[2,0],[2,2],[0,2],[0,0]]]}')])
    px = rasterize(polys.select("id", "geometry"), "id", (0.0, 0.0, 4.0, 4.0), 4, 4)
    assert px.where("id = 'a'").count() == 16 and px.where("id = 'b'").count() == 4
    c = {(r.px, r.py): (r.weight, r.argb) for r in colorize(px).collect()}
    assert c[(0, 3)] == (2, -65536) and c[(3, 0)] == (1, -16777216 + 128 * 65536)
    t = render_tiles(colorize(px), size=2).collect()
    assert len(t) == 4 and all(len(r.pixels) == 4 for r in t)


def test_hazard_buffers_pair_with_themselves(spark, tables_dir):
    pairs = features.hazard_buffer_within(spark, tables_dir)
    own = pairs.where("point_id = buffer_id").count()
    assert own == features.hazard_buffers(spark, tables_dir).count()


def test_geofence_tags_written_by_region(spark, tables_dir, scratch):
    tags = areas.station_geofence_tagging(spark, tables_dir, out=f"{scratch}/tags", by_region=True)
    plain = areas.station_geofence_tagging(spark, tables_dir)
    assert sorted(map(tuple, tags.collect())) == sorted(map(tuple, plain.collect()))
    import os
    assert any(d.startswith("region=") for d in os.listdir(f"{scratch}/tags"))
