"""Stream jobs: results equal the batch jobs, restarts resume, replayed batches are not double counted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same, duck
from tidewater.functions.geometry import with_geojson_geometry
from tidewater.plans import areas
from tidewater.plans.alarms import programs_of, rule_tables
from tidewater.plans.messages import FLOW_KEY, station_events
from tidewater.plans.tables import table


def _sums(df):
    return {tuple(r[k] for k in FLOW_KEY): (r.c, r.s) for r in
            df.groupBy(*FLOW_KEY).agg(F.sum("package_count").alias("c"), F.sum("package_size").alias("s")).collect()}


def _forget_last_commit(checkpoint: str) -> None:
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def _alarm_feed(spark, tables_dir):
    """The feed worked out in one batch, from the stations' own tags."""
    nodes = table(spark, tables_dir, "station_nodes").where("array_contains(labels, 'BASE_STATION_LOGIC')")
    first = nodes.groupBy("sys_moid").agg(F.min("node_id").alias("node_id"))
    named = nodes.join(first, ["sys_moid", "node_id"]).select("node_id", F.col("sys_moid").alias("bid"), F.col("attr_itemname").alias("station_name"), F.col("attr_region").alias("region"))
    tags = areas.station_geofence_tagging(spark, tables_dir).select("node_id", "area_ids")
    return station_events(spark, tables_dir).join(named.join(tags, "node_id").drop("node_id"), "bid", "left")


def test_rules_are_joined_once_for_all_uses_in_a_batch(spark, small_dir):
    """Also where a rule comes twice."""
    rules = rule_tables(spark, small_dir)
    rules["alarm_rules"] = rules["alarm_rules"].unionByName(rules["alarm_rules"].where("alarm_rule_status = 1").orderBy("id").limit(3))
    (active, programs), (own, compiled) = programs_of(rules), programs_of(rules, written=True)
    for want, got in ((active, own), (programs, compiled)):
        assert got.columns == want.columns and got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
        assert "FileScan" in want._jdf.queryExecution().executedPlan().toString()
        assert "FileScan" not in got._jdf.queryExecution().executedPlan().toString()
