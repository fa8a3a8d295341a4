"""Station KPI readings: latest-version merge, hourly statistics, gaps and extracts.

A sample is identified by ``(moid, kpi, d)``; it may be loaded several
times (``loaded_at``, new ``reading_id``), and the latest load wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.records import rows_to_json, rows_to_lines
from tidewater.plans.stations import LOGICAL, nodes
from tidewater.plans.tables import table
from tidewater.session import run_folder
from tidewater.sources.files import read_written
from tidewater.sinks.catalog import insert_into, new_table_name, recover_partitions
from tidewater.sinks.files import read_exact, with_exact, write_parquet
from tidewater.sources.jdbc import in_window, window_bounds

SAMPLE_KEY = ("moid", "kpi", "d")
READING_COLUMNS = ("reading_id", "moid", "kpi", "d", "value", "quality", "loaded_at")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "site_readings")


def as_versions(df: DataFrame) -> DataFrame:
    """Readings in the merge-table shape: the row plus the ids of all its versions."""
    return df.select(*READING_COLUMNS, F.array("reading_id").alias("version_ids"))


def merge_latest(target: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Upsert an increment of readings into a latest-sample table.

    Per ``(moid, kpi, d)`` the row with the greatest ``loaded_at`` (then
    ``reading_id``) wins and ``version_ids`` collects every version seen,
    so merging the same increment twice, or increments in another order,
    gives the same table.
    """
    inc = as_versions(increment) if "version_ids" not in increment.columns else increment
    both = inc if target is None else target.unionByName(inc)
    order = F.struct("loaded_at", "reading_id")
    row = F.struct(*[c for c in READING_COLUMNS if c not in SAMPLE_KEY])
    merged = (both.groupBy(*SAMPLE_KEY)
              .agg(F.max_by(row, order).alias("_r"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("version_ids")))).alias("version_ids")))
    return merged.select(F.col("_r.reading_id"), *SAMPLE_KEY, F.col("_r.value"), F.col("_r.quality"),
                         F.col("_r.loaded_at"), "version_ids").select(*READING_COLUMNS, "version_ids")


def latest_readings(df: DataFrame) -> DataFrame:
    """One row per sample, the latest load, with the number of versions."""
    return merge_latest(None, df).select(*SAMPLE_KEY, "reading_id", "value", "quality", "loaded_at",
                                         F.size("version_ids").cast("bigint").alias("versions"))


def readings_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings merged into the latest-sample table."""
    return latest_readings(readings(spark, tables_dir))


def valid_value() -> F.Column:
    return F.col("value").isNotNull() & ~F.isnan("value")


def hourly_stats(latest: DataFrame) -> DataFrame:
    """Samples, mean, min and max per (moid, kpi, hour) over usable values."""
    v = F.when(valid_value(), F.col("value"))
    return (latest.groupBy("moid", "kpi", F.date_trunc("hour", "d").alias("hour"))
            .agg(F.count(v).alias("samples"), F.avg(v).alias("avg_value"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value")))


def readings_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly KPI statistics from the latest version of every sample."""
    return hourly_stats(latest_readings(readings(spark, tables_dir)))


def consecutive_times(df: DataFrame, keys: tuple[str, ...], ts: str, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs ``(keys, prev, cur)`` of consecutive distinct times per key, as microseconds.

    Pairs inside a (key, hour) bucket come from a window over that bucket;
    pairs across buckets join the first time of a bucket to the last time of
    the key's previous non-empty bucket, from a per-bucket summary. A long
    or hot series is therefore spread over many tasks.
    """
    span = bucket_seconds * 1_000_000
    t = df.select(*keys, F.unix_micros(ts).alias("_t")).distinct()
    t = t.withColumn("_b", F.floor(F.col("_t") / span))
    w = Window.partitionBy(*keys, "_b").orderBy("_t")
    inner = (t.withColumn("prev", F.lag("_t").over(w)).where(F.col("prev").isNotNull())
             .select(*keys, "prev", F.col("_t").alias("cur")))
    s = t.groupBy(*keys, "_b").agg(F.min("_t").alias("first"), F.max("_t").alias("last"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    across = (s.withColumn("prev", F.lag("last").over(wb)).where(F.col("prev").isNotNull())
              .select(*keys, "prev", F.col("first").alias("cur")))
    return inner.unionByName(across)


def readings_gap_detection(spark: SparkSession, tables_dir: str, step_minutes: int = 5,
                           max_gap_minutes: int = 15) -> DataFrame:
    """Holes longer than ``max_gap_minutes`` in each (moid, kpi) series."""
    pairs = consecutive_times(readings(spark, tables_dir), ("moid", "kpi"), "d")
    step = step_minutes * 60 * 1_000_000
    return (pairs.where(F.col("cur") - F.col("prev") > max_gap_minutes * 60 * 1_000_000)
            .select("moid", "kpi", F.timestamp_micros("prev").alias("gap_start"),
                    F.timestamp_micros("cur").alias("gap_end"),
                    (F.floor((F.col("cur") - F.col("prev")) / F.lit(step)) - 1).cast("bigint").alias("missing_slots")))


def readings_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of each KPI's usable latest values, by quantile sketch."""
    latest = latest_readings(readings(spark, tables_dir)).where(valid_value())
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (latest.groupBy("kpi").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("kpi", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def readings_rank_hot_sites(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stations with the highest mean temperature in each region."""
    latest = latest_readings(readings(spark, tables_dir)).where((F.col("kpi") == "temp_c") & valid_value())
    per_site = latest.groupBy("moid").agg(F.avg("value").alias("avg_temp"), F.count(F.lit(1)).alias("samples"))
    regions = (nodes(spark, tables_dir).where(F.array_contains("labels", LOGICAL))
               .groupBy(F.col("sys_moid").alias("moid")).agg(F.min_by("attr_region", "node_id").alias("region")))
    w = Window.partitionBy("region").orderBy(F.desc("avg_temp"), F.asc("moid"))
    return (per_site.join(regions, "moid", "left")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", "rank", "moid", "avg_temp", "samples"))


def time_slice(df: DataFrame, column: str, start: str | None, amount: int, unit: str) -> DataFrame:
    """Rows with ``start <= column < start + amount unit``; literal bounds push into the scan."""
    lo, hi = window_bounds(start, amount, unit)
    return df.where(in_window(column, lo, hi))


def readings_time_slice(spark: SparkSession, tables_dir: str, start: str = "2026-03-10 12:00:00",
                        amount: int = 90, unit: str = "MINUTES") -> DataFrame:
    """Readings of one half-open measurement-time window."""
    return time_slice(readings(spark, tables_dir), "d", start, amount, unit).select(*READING_COLUMNS)


def readings_time_slice_extract(spark: SparkSession, tables_dir: str, start: str = "2026-03-05 00:00:00",
                                amount: int = 6, unit: str = "HOURS", out: str | None = None,
                                table_name: str | None = None) -> DataFrame:
    """Extract one window, append it as Parquet partitioned by day and register the partitions.

    The table lies over ``out``. It is created if missing, under a new name unless one is given.
    """
    table_name = table_name or new_table_name("readings_extract")
    out = out or run_folder(spark, "readings_time_slice_extract")
    rows = time_slice(readings(spark, tables_dir), "d", start, amount, unit) \
        .select(*READING_COLUMNS, F.to_date("d").alias("day"))
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({ddl}) USING parquet PARTITIONED BY (day) LOCATION '{out}'")
    if write_parquet(rows, out, mode="append", partition_by=("day",)):
        recover_partitions(spark, table_name)
    return spark.table(table_name).select(*READING_COLUMNS, "day")


def readings_to_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as one comma-joined line of all its values; null prints as null."""
    return rows_to_lines(readings(spark, tables_dir), list(READING_COLUMNS))


def readings_to_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as one JSON object line, null columns left out."""
    return rows_to_json(readings(spark, tables_dir), list(READING_COLUMNS), keep=("reading_id",), out="line",
                        options={"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def readings_partitioned_write(spark: SparkSession, tables_dir: str, out: str | None = None,
                               num_partitions: int = 8, mode: str = "append") -> DataFrame:
    """Write the readings as Parquet partitioned by kpi in ``num_partitions`` write tasks."""
    out = out or run_folder(spark, "readings_partitioned_write")
    rows = with_exact(readings(spark, tables_dir), "kpi")
    write_parquet(rows, out, mode=mode, num_partitions=num_partitions, partition_by=("kpi",))
    return read_exact(read_written(spark, out, rows.schema), "kpi").select(*READING_COLUMNS)


def readings_partition_repair(spark: SparkSession, tables_dir: str, table_name: str | None = None) -> DataFrame:
    """Register partition folders written outside the catalog, then count rows per partition.

    The folders are new, and so must the table be.
    """
    table_name = table_name or new_table_name("readings_by_kpi")
    out = run_folder(spark, "readings_partition_repair")
    src = readings(spark, tables_dir)
    written = write_parquet(src, out, partition_by=("kpi",))
    cols = [f for f in src.schema.fields if f.name != "kpi"] + [src.schema["kpi"]]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cols)
    spark.sql(f"CREATE TABLE {table_name} ({ddl}) USING parquet PARTITIONED BY (kpi) LOCATION '{out}'")
    if written:
        recover_partitions(spark, table_name)
    return spark.table(table_name).groupBy("kpi").agg(F.count(F.lit(1)).alias("rows"))


def catalog_table_insert(spark: SparkSession, tables_dir: str, table_name: str | None = None,
                         mode: str = "append") -> DataFrame:
    """Insert the readings time slice into a catalog table by column position.

    A table that exists keeps its rows under ``append``; without a name a new one is made.
    """
    table_name = table_name or new_table_name("readings_archive")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} (reading_id bigint, moid string, kpi string, d timestamp, "
              f"value double, quality int, loaded_at timestamp) USING parquet")
    insert_into(readings_time_slice(spark, tables_dir), table_name, mode=mode)
    return spark.table(table_name)


LATEST_SQL = """
SELECT moid, kpi, d, reading_id, value, quality, loaded_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY moid, kpi, d ORDER BY loaded_at DESC, reading_id DESC) AS rn,
         count(DISTINCT reading_id) OVER (PARTITION BY moid, kpi, d) AS versions
  FROM site_readings)
WHERE rn = 1
"""

HOURLY_STATS_SQL = f"""
WITH l AS ({LATEST_SQL}), v AS (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM l)
SELECT moid, kpi, date_trunc('hour', d) AS hour, count(v) AS samples, avg(v) AS avg_value,
       min(v) AS min_value, max(v) AS max_value
FROM v GROUP BY 1, 2, 3
"""

GAP_DETECTION_SQL = """
WITH t AS (SELECT DISTINCT moid, kpi, d FROM site_readings),
p AS (SELECT moid, kpi, lag(d) OVER (PARTITION BY moid, kpi ORDER BY d) AS prev, d FROM t)
SELECT moid, kpi, prev AS gap_start, d AS gap_end,
       CAST(floor((epoch_us(d) - epoch_us(prev)) / 300000000) - 1 AS BIGINT) AS missing_slots
FROM p WHERE prev IS NOT NULL AND epoch_us(d) - epoch_us(prev) > 900000000
"""

RANK_HOT_SITES_SQL = f"""
WITH l AS ({LATEST_SQL}),
s AS (SELECT moid, avg(value) AS avg_temp, count(*) AS samples FROM l
      WHERE kpi = 'temp_c' AND value IS NOT NULL AND NOT isnan(value) GROUP BY moid),
n AS (SELECT sys_moid, attr_region AS region FROM (
        SELECT *, row_number() OVER (PARTITION BY sys_moid ORDER BY node_id) AS rn FROM station_nodes
        WHERE list_contains(labels, 'BASE_STATION_LOGIC')) WHERE rn = 1),
r AS (SELECT n.region, s.*, row_number() OVER (PARTITION BY n.region ORDER BY avg_temp DESC, moid) AS rank
      FROM s LEFT JOIN n ON n.sys_moid = s.moid)
SELECT region, CAST(rank AS INTEGER) AS rank, moid, avg_temp, samples FROM r WHERE rank <= 5
"""

TIME_SLICE_SQL = """
SELECT reading_id, moid, kpi, d, value, quality, loaded_at FROM site_readings
WHERE d >= TIMESTAMPTZ '2026-03-10 12:00:00+00' AND d < TIMESTAMPTZ '2026-03-10 13:30:00+00'
"""

TIME_SLICE_EXTRACT_SQL = """
SELECT reading_id, moid, kpi, d, value, quality, loaded_at, CAST(d AS DATE) AS day FROM site_readings
WHERE d >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND d < TIMESTAMPTZ '2026-03-05 06:00:00+00'
"""

PARTITION_COUNTS_SQL = "SELECT kpi, count(*) AS rows FROM site_readings GROUP BY kpi"

READINGS_SQL = "SELECT reading_id, moid, kpi, d, value, quality, loaded_at FROM site_readings"
