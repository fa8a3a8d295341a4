"""Reports that bring alarm events, readings and the station register together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.messages import STATION_LINES_SQL, station_events
from tidewater.plans.readings import LATEST_SQL, latest_readings, readings, valid_value
from tidewater.plans.stations import nodes, with_label
from tidewater.session import run_folder
from tidewater.sinks.files import write_parquet


def station_days(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Alarm events and KPI samples counted per station and UTC day.

    Both sides are stacked and aggregated in one exchange, combined within
    each task first, so a busy station costs one row per day and task.
    """
    alarms = events.select(F.col("bid").alias("moid"), F.to_date("event_time").alias("day"), F.lit(1).alias("event"),
                           "severity", F.lit(0).alias("sample"), F.lit(None).cast("double").alias("temp"))
    measured = samples.select("moid", F.to_date("d").alias("day"), F.lit(0).alias("event"),
                              F.lit(None).cast("int").alias("severity"), F.lit(1).alias("sample"),
                              F.when((F.col("kpi") == "temp_c") & valid_value(), F.col("value")).alias("temp"))
    return alarms.unionByName(measured).groupBy("moid", "day").agg(
        F.sum("event").alias("events"), F.max("severity").alias("max_severity"),
        F.sum("sample").alias("samples"), F.avg("temp").alias("avg_temp"))


def station_daily_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each station's day: alarm events and latest KPI samples, with the station's name and region.

    Name and region come from the logical node with the least node id; a
    station missing from the register keeps its row. The report is written
    to ``out`` as Parquet partitioned by day and returned as read back.
    """
    register = with_label(nodes(spark, tables_dir)).groupBy(F.col("sys_moid").alias("moid")).agg(
        F.min_by(F.struct(F.col("attr_itemname").alias("name"), F.col("attr_region").alias("region")), "node_id").alias("_n"))
    report = station_days(station_events(spark, tables_dir), latest_readings(readings(spark, tables_dir))) \
        .join(register, "moid", "left") \
        .select("moid", "day", "_n.name", "_n.region", "events", "max_severity", "samples", "avg_temp")
    out = out or run_folder(spark, "station_daily_report")
    if not write_parquet(report, out, partition_by=("day",), materialize=True):
        return report
    return spark.read.schema(report.schema).parquet(out).select(*report.columns)


STATION_DAILY_SQL = f"""
WITH events AS (
  SELECT DISTINCT ON (partition, msg_offset) bid AS moid, CAST(event_time AS DATE) AS day, severity
  FROM ({STATION_LINES_SQL})
), e AS (
  SELECT moid, day, count(*) AS events, max(severity) AS max_severity FROM events GROUP BY moid, day
), s AS (
  SELECT moid, CAST(d AS DATE) AS day, count(*) AS samples,
         avg(value) FILTER (WHERE kpi = 'temp_c' AND NOT isnan(value)) AS avg_temp
  FROM ({LATEST_SQL}) GROUP BY moid, CAST(d AS DATE)
), n AS (
  SELECT sys_moid AS moid, attr_itemname AS name, attr_region AS region FROM station_nodes
  WHERE list_contains(labels, 'BASE_STATION_LOGIC')
  QUALIFY row_number() OVER (PARTITION BY sys_moid ORDER BY node_id) = 1
)
SELECT moid, day, name, region, coalesce(events, 0) AS events, max_severity,
       coalesce(samples, 0) AS samples, avg_temp
FROM e FULL JOIN s USING (moid, day) LEFT JOIN n USING (moid)
"""
