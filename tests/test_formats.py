"""Text formats: CSV and JSON lines, GeoJSON features, topic messages."""

from __future__ import annotations

import json
import math
import re

from tidewater.plans import features, readings, stations
from tidewater.plans.tables import table


def test_csv_lines(spark, tables_dir):
    lines = {r.line for r in readings.readings_to_csv_lines(spark, tables_dir).collect()}
    src = table(spark, tables_dir, "site_readings").collect()
    assert len(lines) == len(src)
    for r in src[:300]:
        v = "null" if r.value is None else ("NaN" if math.isnan(r.value) else repr(r.value))
        q = "null" if r.quality is None else str(r.quality)
        d = r.d.strftime("%Y-%m-%d %H:%M:%S") + (f".{r.d.microsecond:06d}".rstrip("0") if r.d.microsecond else "")
        la = r.loaded_at.strftime("%Y-%m-%d %H:%M:%S") + (
            f".{r.loaded_at.microsecond:06d}".rstrip("0") if r.loaded_at.microsecond else "")
        assert f"{r.reading_id},{r.moid},{r.kpi},{d},{v},{q},{la}" in lines


def test_json_lines(spark, tables_dir):
    out = {r.reading_id: json.loads(r.line) for r in readings.readings_to_json_lines(spark, tables_dir).collect()}
    for r in table(spark, tables_dir, "site_readings").collect()[:300]:
        j = out[r.reading_id]
        assert j["moid"] == r.moid and j["kpi"] == r.kpi
        if r.value is None:
            assert "value" not in j
        elif math.isnan(r.value):
            assert j["value"] == "NaN"
        else:
            assert j["value"] == r.value
        assert re.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$", j["d"])


def test_geojson_features_follow_wkt(spark, tables_dir):
    num = re.compile(r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?")
    src = {r.feature_id: r for r in table(spark, tables_dir, "geo_features").collect()}
    lines = features.features_to_geojson_export(spark, tables_dir).collect()
    assert len(lines) == sum(1 for r in src.values() if r.wkt and "EMPTY" not in r.wkt)
    names = {"POINT": "Point", "MULTIPOINT": "MultiPoint", "LINESTRING": "LineString",
             "MULTILINESTRING": "MultiLineString", "POLYGON": "Polygon", "MULTIPOLYGON": "MultiPolygon"}

    def flat(c):
        return [x for y in c for x in flat(y)] if isinstance(c, list) else [c]

    for line in lines:
        f = json.loads(line.value)
        row = src[line.feature_id]
        assert f["type"] == "Feature"
        assert f["geometry"]["type"] == names[row.wkt.split(" ")[0]]
        assert flat(f["geometry"]["coordinates"]) == [float(x) for x in num.findall(row.wkt)]
        props = f["properties"]
        for k, v in row.asDict().items():
            if k == "wkt":
                continue
            if v is None:
                assert k not in props
            elif k == "surveyed_on":
                assert props[k] == v.strftime("%Y-%m-%d")
            else:
                assert props[k] == v


def test_station_messages(spark, tables_dir):
    msgs = stations.station_nodes_to_topic(spark, tables_dir).collect()
    assert all(m.topic == "station.snapshot" for m in msgs)
    nodes = {r.node_id: r for r in table(spark, tables_dir, "station_nodes").collect()}
    for m in msgs:
        j = json.loads(m.value)
        n = nodes[m.node_id]
        assert "BASE_STATION_LOGIC" in n.labels
        assert j.get("moid") == n.sys_moid and j.get("name") == n.attr_itemname
        lat = (n.attr_latitude or "").strip()
        if re.fullmatch(r"[-+]?(\d+(\.\d*)?|\.\d+)", lat):
            assert j["latitude"] == float(lat)
        else:
            assert "latitude" not in j
