"""What jobs write beside the rows they return."""

from __future__ import annotations

import json

from tidewater.plans import features, stations
from tidewater.plans.tables import table


def test_station_messages_reach_the_outbox(spark, tables_dir, scratch):
    sent = stations.station_nodes_to_topic(spark, tables_dir, out=f"{scratch}/outbox")
    stored = spark.read.parquet(f"{scratch}/outbox").select("topic", "value")
    assert stored.count() > 0
    assert stored.exceptAll(sent.select("topic", "value")).isEmpty()
    assert sent.select("topic", "value").exceptAll(stored).isEmpty()


def test_search_documents_are_written_as_bulk_files(spark, tables_dir, scratch):
    docs = stations.station_nodes_index_export(spark, tables_dir, out=f"{scratch}/bulk")
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/bulk").collect()]
    ids = sorted(int(x["index"]["_id"]) for x in lines if "index" in x)
    assert ids == sorted(r.node_id for r in docs.collect())
    assert sorted(x["node_id"] for x in lines if "index" not in x) == ids


def test_records_keyed_by_region_quarantine_those_without(spark, tables_dir, scratch):
    keyed = stations.maps_keyed(spark, tables_dir, out=f"{scratch}/keyed")
    nodes = table(spark, tables_dir, "station_nodes")
    without = nodes.where("attr_region is null").count()
    assert keyed.count() == nodes.count() - without
    if without:
        assert spark.read.parquet(f"{scratch}/keyed/quarantine").count() == without


def test_stations_fetched_by_a_list_of_ids(spark, tables_dir):
    wanted = [r.sys_moid for r in table(spark, tables_dir, "station_nodes").where("array_contains(labels, 'BASE_STATION_LOGIC')").limit(3).collect()]
    got = stations.graph_station_fetch(spark, tables_dir, ids=wanted)
    assert {r.moid for r in got.collect()} == set(wanted)


def test_spatial_sql_takes_the_users_query(spark, tables_dir):
    got = features.spatial_sql_query(spark, tables_dir, "SELECT count(*) AS n FROM areas WHERE st_npoints(geometry) > 3", view="large_areas")
    assert got.first().n == spark.table("large_areas").first().n > 0
