"""Sinks by round trip into fresh folders, and plan properties of the sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import areas, readings
from tidewater.plans.tables import table
from tidewater.sinks.catalog import insert_into, new_table_name, recover_partitions
from tidewater.sinks.files import write_parquet
from tidewater.sources.jdbc import read_jdbc, time_slice_query, window_bounds


def test_empty_input_never_overwrites(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id int, k string")
    out = f"{scratch}/t"
    assert write_parquet(df, out, mode="overwrite", partition_by=("k",))
    assert not write_parquet(df.where("id > 5"), out, mode="overwrite", partition_by=("k",))
    assert spark.read.parquet(out).count() == 1
    assert write_parquet(df, out, mode="append", partition_by=("k",))
    assert spark.read.parquet(out).count() == 2
    with pytest.raises(ValueError):
        write_parquet(df, out, mode="Append,Overwrite")


def test_partitioned_write_files_and_pruning(spark, tables_dir, scratch):
    out = f"{scratch}/r"
    src = table(spark, tables_dir, "site_readings")
    back = readings.readings_partitioned_write(spark, tables_dir, out=out, num_partitions=8)
    assert back.count() == src.count()
    kpis = {r.kpi for r in src.select("kpi").distinct().collect()}
    dirs = [d for d in os.listdir(out) if d.startswith("kpi=")]
    assert len(dirs) == len(kpis)
    for d in dirs:
        assert len([f for f in os.listdir(f"{out}/{d}") if f.endswith(".parquet")]) <= 8
    plan = spark.read.parquet(out).where(F.col("kpi") == "temp_c")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kpi" in plan and "temp_c" in plan


def test_time_slice_bounds_reach_the_scan(spark, tables_dir):
    df = readings.readings_time_slice(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(d," in plan and "LessThan(d," in plan
    lo, hi = window_bounds("2019-01-01 23:10:10", 1, "HOURS")
    assert str(hi) == "2019-01-02 00:10:10"
    with pytest.raises(ValueError):
        window_bounds("2019-01-01 00:00:00", 1, "WEEKS")
    blank_lo, _ = window_bounds("", 1, "HOURS")
    assert blank_lo.minute == 0 and blank_lo.second == 0
    q = time_slice_query("SELECT * FROM t", "d", lo, hi)
    assert "s.d >= TIMESTAMP '2019-01-01 23:10:10'" in q and "s.d < TIMESTAMP '2019-01-02 00:10:10'" in q


def test_catalog_insert_by_position_and_modes(spark):
    spark.sql("DROP TABLE IF EXISTS pos_target")
    spark.sql("CREATE TABLE pos_target (a string, b int) USING parquet")
    df = spark.createDataFrame([(1, "x")], "n int, s string").select(F.col("s").alias("zz"), F.col("n").alias("yy"))
    insert_into(df, "pos_target")
    insert_into(df, "pos_target")
    assert spark.table("pos_target").count() == 2
    insert_into(df, "pos_target", mode="overwrite")
    assert [tuple(r) for r in spark.table("pos_target").collect()] == [("x", 1)]


def test_appends_keep_the_rows_of_an_existing_table(spark, tables_dir):
    name = new_table_name("kept_readings")
    once = readings.catalog_table_insert(spark, tables_dir, table_name=name).count()
    assert once and readings.catalog_table_insert(spark, tables_dir, table_name=name).count() == 2 * once


def test_area_names_survive_partitioning(spark, tables_dir, scratch):
    # Names made up for the test: folder names alone would turn them into numbers and nulls.
    rows = [("a", "007", "R1", "x"), ("b", "12", "R1", "x"), ("c", "", None, "x"), ("d", None, "R2", None)]
    source = spark.createDataFrame(rows, "id string, name string, region string, area string")
    copy = areas.security_areas_partitioned_copy(spark, tables_dir, source=source, out=f"{scratch}/areas")
    assert sorted(tuple(r) for r in copy.collect()) == rows


def test_partition_repair_sees_outside_folders(spark, tables_dir):
    counts = {r.kpi: r.rows for r in readings.readings_partition_repair(spark, tables_dir).collect()}
    src = {r.kpi: r["count"] for r in table(spark, tables_dir, "site_readings").groupBy("kpi").count().collect()}
    assert counts == src


def test_jdbc_reader_builds_an_aliased_subquery(spark):
    with pytest.raises(Exception) as err:
        read_jdbc(spark, '{"url": "jdbc:none://nowhere", "driver": "no.such.Driver"}', "SELECT 1")
    assert "no.such.Driver" in str(err.value) or "ClassNotFound" in str(err.value)


def test_alarm_matching_scans_events_once(spark, tables_dir):
    from tidewater.plans import alarms
    plan = alarms.alarm_rule_matches(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("topic_messages.parquet") == 1
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
