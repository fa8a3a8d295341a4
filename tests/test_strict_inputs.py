"""Inputs that parsers and rules have to take literally; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.geometry import with_geojson_geometry, with_wkt_geometry
from tidewater.operators.alarms import match_rules, rule_programs
from tidewater.operators.records import parse_json_lines
from tidewater.operators.spatial import nearest_shape


def test_only_one_well_formed_json_object_is_valid(spark):
    good = ['{"a":"1"}', '\n {"a":"1", "b":{"c":2}} ']
    bad = ["{'a':'1'}", '{"a":"1"} {"a":"2"}', '{"a":"1"}}', '{"a":"1"},{"a":"2"}', '{"a":NaN}', '{"a":"1"', "[]", "", "7"]
    df = spark.createDataFrame([(v,) for v in good + bad], "value string")
    rows = parse_json_lines(df, [("a", "a", "int")]).collect()
    assert [(r.a, r.corrupt) for r in rows] == [(1, None)] * len(good) + [(None, v) for v in bad]


@pytest.mark.parametrize("text, x, y", [
    ("POINT (.5 1)", 0.5, 1), ("POINT (5. 1)", 5, 1), ("POINT (+5 -.5)", 5, -0.5), ("POINT (01 002.50)", 1, 2.5), ("POINT (1e+2 0)", 100, 0), ("POINT (-00.5 10)", -0.5, 10)])
def test_all_number_forms_of_wkt(spark, text, x, y):
    point = with_wkt_geometry(spark.createDataFrame([(text,)], "wkt string")).select(F.col("geometry.parts")[0][0][0].alias("p")).first().p
    assert (point[0], point[1]) == (x, y)


def test_rules_take_backslashes_and_all_event_fields(spark):
    events = spark.createDataFrame([(0, 1, "b", "a\\b", 3), (0, 2, "b", "a\\%x", 4)], "partition int, msg_offset long, bid string, reason string, severity int") \
        .withColumns({"scene": F.lit("s"), "org_id": F.lit("o"), "metric": F.lit(1.5)})
    active = spark.createDataFrame([("r1",), ("r2",), ("r3",)], "alarm_rule_id string")
    identifications = spark.createDataFrame([("1", "r1", "bid", "b"), ("2", "r2", "severity", "4"), ("3", "r3", "metric", "1.5")],
                                            "id string, alarm_rule_id string, identification_field string, expression string")
    conditions = spark.createDataFrame([("1", "r1", "reason", "a\\b", "like", 1), ("2", "r2", "reason", "a\\%", "like", 1), ("3", "r3", "reason", "a\\_", "like", 1)],
                                       "id string, alarm_rule_id string, condition_field string, expression string, comparison string, and_or int")
    found = match_rules(events, rule_programs(active, identifications, conditions)).collect()
    assert sorted((r.msg_offset, r.alarm_rule_id) for r in found) == [(1, "r1"), (1, "r3"), (2, "r2")]


def test_every_point_gets_its_nearest_area(spark):
    tiny = [(i, f"POLYGON (({i} 0, {i}.001 0, {i}.001 0.001, {i} 0.001, {i} 0))") for i in range(1, 20)]
    wide = [(99, "POLYGON ((-60 0, -40 0, -40 20, -60 20, -60 0))")]
    shapes = with_wkt_geometry(spark.createDataFrame(tiny + wide, "sid long, wkt string"))
    points = spark.createDataFrame([(1, 119.001, 0.0), (2, -50.0, 10.0), (3, -160.0, 10.0), (4, 5.0, 0.0005)], "pid long, x double, y double")
    found = {r.pid: (r.sid, round(r.distance, 6)) for r in nearest_shape(spark, points, shapes, "pid", "sid").collect()}
    assert found == {1: (19, 100.0), 2: (99, 0.0), 3: (99, 100.0), 4: (5, 0.0)}


def test_only_well_formed_shapes_are_read(spark):
    """Made-up shapes, half of them broken."""
    good = ["POINT (1 2)", " point(1 2) ", "MULTIPOINT (1 2, 3 4)", "MULTIPOINT ((1 2), (3 4))", "LINESTRING (0 0, 1 1)",
            "LINESTRING (" + ", ".join(f"{i} {i}.5" for i in range(50_000)) + ")", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))"]
    bad = ["POINT (1 2))", "POINT (1 2) x", "POINT (1,2)", "POINT (1 2 3)", "POINT ((1 2))", "LINESTRING (0 0, 1 1,)", "LINESTRING (0 0 1 1)", "POLYGON (0 0, 1 0, 1 1, 0 0)"]
    df = spark.createDataFrame([(t, t in good) for t in good + bad], "wkt string, good boolean")
    assert [r.wkt[:40] for r in with_wkt_geometry(df).where("good != (geometry IS NOT NULL)").collect()] == []

    ring = '[[[0,0],[1,0],[1,1],[0,0]]]'
    polygon = f'{{"type": "Polygon", "coordinates": {ring}}}'
    texts = [polygon, f" {polygon} ", polygon + " x", polygon + "}", polygon.replace('"', "'"), f"{polygon},{polygon}", polygon[:-1], f"[{polygon}]"]
    areas = with_geojson_geometry(spark.createDataFrame(list(enumerate(texts)), "id int, area string"))
    assert [r.id for r in areas.where("geometry IS NOT NULL").orderBy("id").collect()] == [0, 1]
