"""Shapefile decoding on small files written byte by byte by the test (made-up features)."""

from __future__ import annotations

import json
import os
import struct

from pyspark.sql import functions as F

from tidewater.functions.projection import reproject_geometry
from tidewater.plans.layers import shapefile_geojson_publish
from tidewater.sources import shapefile
from tidewater.sources.shapefile import read_shapefiles


def _shp(records):
    body = b""
    for i, (typ, payload) in enumerate(records, start=1):
        content = struct.pack("<i", typ) + payload
        body += struct.pack(">ii", i, len(content) // 2) + content
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2) + struct.pack("<2i", 1000, 5)
    header += struct.pack("<8d", 0, 0, 10, 10, 0, 0, 0, 0)
    return header + body


def _polygon(rings):
    pts = [p for r in rings for p in r]
    starts, at = [], 0
    for r in rings:
        starts.append(at)
        at += len(r)
    return (struct.pack("<4d", 0, 0, 10, 10) + struct.pack("<ii", len(rings), len(pts))
            + struct.pack(f"<{len(rings)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in pts))


def _dbf(fields, rows):
    desc = b""
    for name, typ, length, dec in fields:
        desc += name.encode().ljust(11, b"\x00") + typ.encode() + b"\x00" * 4 + bytes([length, dec]) + b"\x00" * 14
    header_len = 32 + len(desc) + 1
    record_len = 1 + sum(f[2] for f in fields)
    head = bytes([3, 126, 1, 1]) + struct.pack("<IHH", len(rows), header_len, record_len) + b"\x00" * 20
    recs = b""
    for row in rows:
        recs += b" "
        for (name, typ, length, dec), v in zip(fields, row):
            b = ("" if v is None else str(v)).encode("utf-8")
            recs += b.ljust(length, b" ") if typ == "C" else b.rjust(length, b" ")
    return head + desc + b"\x0d" + recs + b"\x1a"


def test_polygons_holes_and_attributes(spark, scratch):
    shell = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]          # clockwise
    hole = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]           # counter-clockwise
    other = [(5, 5), (5, 6), (6, 6), (6, 5), (5, 5)]
    os.makedirs(f"{scratch}/layer")
    with open(f"{scratch}/layer/zones.shp", "wb") as f:
        f.write(_shp([(5, _polygon([shell, hole])), (5, _polygon([shell, other])), (0, b"")]))
    fields = [("name", "C", 40, 0), ("people", "N", 6, 0), ("value", "N", 10, 2), ("surveyed", "D", 8, 0)]
    with open(f"{scratch}/layer/zones.dbf", "wb") as f:
        f.write(_dbf(fields, [("东湖 zone", 12, 3.5, "20260301"), ("b", None, None, None), ("c", 1, 0.25, "20260302")]))
    df = read_shapefiles(spark, scratch).records
    rows = sorted(df.collect(), key=lambda r: r.record)
    assert [r.geometry.kind if r.geometry else None for r in rows] == ["Polygon", "MultiPolygon", None]
    assert len(rows[0].geometry.parts[0]) == 2 and rows[0].geometry.parts[0][1][0] == [1.0, 1.0]
    assert rows[0].name == "东湖 zone" and rows[0].people == 12 and rows[0].value == 3.5
    assert str(rows[0].surveyed) == "2026-03-01" and rows[1].people is None


def _line(points):
    return _polygon([points])


def _files(rows):
    """A made-up layer's files: extension, content."""
    return [(f"layers/x/{name}.{extension}", bytes(content)) for name, extension, content in rows]


SHELLS = [[(0, 0), (0, 9), (9, 9), (9, 0), (0, 0)], [(20, 0), (20, 5), (25, 5), (25, 0), (20, 0)]]
HOLE = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]


def test_layers_from_a_table_of_files(spark):
    """Extensions in any case, a hole stored after another shell, deleted and damaged records, and types that differ between layers."""
    zones = _shp([(5, _polygon([*SHELLS, HOLE])), (0, b""), (5, _polygon([HOLE]))])
    lines = _shp([(3, _line([(i, 0), (i, 1)])) for i in range(50)])
    deleted = _dbf([("ID", "N", 5, 0), ("note", "C", 5, 0)], [(i, f"n{i}") for i in range(50)]).replace(b" " + b"7".rjust(5) + b"n7", b"*" + b"7".rjust(5) + b"n7")
    files = _files([("a", "SHP", zones), ("a", "DBF", _dbf([("id", "N", 6, 2), ("record", "L", 1, 0)], [(1.5, "T"), (2, "?"), (None, "F")])),
                    ("b", "shp", lines), ("b", "dbf", deleted), ("c", "shp", lines[:-6]), ("d", "dbf", deleted), ("e", "shp", b""), ("f", "shp", lines), ("f", "dbf", deleted[:-30]),
                    ("g", "shp", _shp([])), ("h", "shp", _shp([(31, b"")])), ("i", "txt", b"no layer")])
    found = shapefile.read_layers(spark.createDataFrame(files + files[:3], "path string, content binary"))
    assert {r.layer[-1] for r in found.broken.collect()} == set("cdefh")
    rows = {(r.layer[-1], r.record): r for r in shapefile.typed_attributes(found.records).collect()}
    assert sorted(rows) == [("a", 1), ("a", 2), ("a", 3), *(("b", i) for i in range(1, 51) if i != 8)]
    assert [len(p) for p in rows["a", 1].geometry.parts] == [2, 1] and rows["a", 1].stored == [0, 2, 1]
    assert rows["a", 2].geometry is None and rows["a", 3].geometry.kind == "Polygon"
    assert [rows["a", i].id for i in (1, 2, 3)] == [1.5, 2.0, None] and rows["b", 10].id == 9.0 and rows["b", 10].note == "n9"
    assert [rows["a", i].record_attribute for i in (1, 2, 3)] == [True, None, False]


def test_long_files_are_cut_into_whole_records():
    lines = _shp([(3, _line([(i, 0), (i, 1)])) for i in range(50)])
    pieces = shapefile.shape_pieces(lines, 300)
    assert len(pieces) > 10 and pieces[0][2] == 100 and pieces[-1][3] == len(lines)
    assert all(a[3] == b[2] and a[0] + a[1] == b[0] for a, b in zip(pieces, pieces[1:])) and sum(p[1] for p in pieces) == 50


def test_any_system_maps_back_to_degrees(spark):
    rows = [(lon, lat) for lon in (75.0, 104.815247, 117.0, 118.3, 140.0) for lat in (-80.0, -5.25, 0.0, 29.886786, 60.0, 84.0)]
    df = spark.createDataFrame(rows, "x double, y double").select("x", "y", F.struct(F.lit("Point").alias("kind"), F.array(F.array(F.array(F.array("x", "y")))).alias("parts")).alias("g"))
    for epsg in (3857, 32650, 32750):
        back = df.withColumn("m", reproject_geometry("g", 4326, epsg)).select("x", "y", reproject_geometry("m", epsg, 4326)["parts"][0][0][0].alias("v"))
        assert all(abs(r.v[0] - r.x) < 1e-10 and abs(r.v[1] - r.y) < 1e-10 for r in back.collect())
    flipped = df.select("x", "y", reproject_geometry("g", 4326, 4326, flipped=True)["parts"][0][0][0].alias("v")).collect()
    assert all(r.v == [r.y, r.x] for r in flipped)


def test_publish_stored_layers(spark, tables_dir, scratch):
    """Every record comes out in degrees, and again from the GeoJSON lines."""
    rows = shapefile_geojson_publish(spark, tables_dir, out=scratch, run_id="r1").collect()
    assert len({(r.layer, r.record) for r in rows}) == len(rows) > 0
    # The stored layers lie around eastern Asia.
    assert all(90 < x < 140 and 15 < y < 55 for r in rows for x, y in zip(r.xs, r.ys))
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/r1").collect()]
    assert sorted((f["properties"]["layer"], f["properties"]["record"], f["geometry"]["type"]) for f in lines) == sorted((r.layer, r.record, r.kind) for r in rows)
    assert spark.read.parquet(f"{scratch}/r1_rejected/broken").count() > 0
