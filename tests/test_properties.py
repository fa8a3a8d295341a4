"""Property tests on generated shapes: grid join equals brute force, hulls contain their input."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from test_spatial import _brute_contains
from tidewater.functions import geometry as geo
from tidewater.operators import spatial as sp

coord = st.integers(min_value=0, max_value=40).map(lambda v: v / 4.0)


@st.composite
def polygon(draw):
    x0, y0 = draw(coord), draw(coord)
    w, h = draw(st.integers(1, 16)) / 4.0, draw(st.integers(1, 16)) / 4.0
    shell = [[x0, y0], [x0 + w, y0], [x0 + w, y0 + h], [x0 + w / 2, y0 + h / 2], [x0, y0 + h], [x0, y0]]
    rings = [shell]
    if draw(st.booleans()) and w > 0.5 and h > 0.5:
        hx, hy = x0 + w / 4, y0 + h / 8
        rings.append([[hx, hy], [hx + w / 4, hy], [hx + w / 4, hy + h / 8], [hx, hy + h / 8], [hx, hy]])
    return rings


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(polys=st.lists(polygon(), min_size=1, max_size=6),
       points=st.lists(st.tuples(coord, coord), min_size=1, max_size=40),
       cell=st.sampled_from([None, 0.25, 3.0]))
def test_grid_join_equals_brute_force(spark, polys, points, cell):
    areas = geo.with_geojson_geometry(spark.createDataFrame(
        [(str(i), json.dumps({"type": "Polygon", "coordinates": p})) for i, p in enumerate(polys)],
        "id string, area string"), "area", "geometry")
    pts = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "pid int, x double, y double")
    got = {(r.pid, r.id) for r in sp.points_in_polygons(pts, areas, "pid", "id", cell=cell).collect()}
    want = {(i, str(j)) for i, (x, y) in enumerate(points) for j, p in enumerate(polys)
            if _brute_contains([p], float(x), float(y))}
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(st.tuples(coord, coord), min_size=1, max_size=30))
def test_hull_contains_its_input(spark, points):
    wkt = "MULTIPOINT (" + ", ".join(f"{x} {y}" for x, y in points) + ")"
    df = geo.with_wkt_geometry(spark.createDataFrame([(wkt,)], "wkt string"), "wkt", "g")
    h = df.select(sp.convex_hull_summary(geo.vertices("g")).alias("h")).first().h
    corners = sp._hull([(float(x), float(y)) for x, y in points])
    assert h.corners == len(corners)

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    if len(corners) >= 3:
        for p in points:
            assert all(cross(a, b, p) >= 0 for a, b in zip(corners, corners[1:] + corners[:1]))
        area = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(corners, corners[1:] + corners[:1])) / 2
        assert abs(h.area - abs(area)) < 1e-9
    else:
        assert h.area == 0.0
