"""KPI vector jobs: densifying, per-component statistics and the correlation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.stats import component_stats, correlation_matrix, to_vectors
from tidewater.plans.tables import table
from tidewater.session import run_folder
from tidewater.sinks.files import write_parquet

WIDTH = 24


def kpi_vectors_densify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense vectors of every well-formed KPI vector record."""
    rows, _ = to_vectors(table(spark, tables_dir, "kpi_vectors"))
    return rows


def kpi_component_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, spread and extremes of each KPI vector component."""
    return component_stats(kpi_vectors_densify(spark, tables_dir)).where(F.col("component") < WIDTH)


def kpi_correlation_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The 24 x 24 Pearson correlation matrix of the KPI components, written as Parquet."""
    out = out or run_folder(spark, "kpi_correlation_report")
    m = correlation_matrix(spark, kpi_vectors_densify(spark, tables_dir), WIDTH)
    write_parquet(m, out, mode="overwrite")
    return spark.read.parquet(out)


DENSIFY_SQL = """
SELECT vec_id, CASE WHEN vector_length IS NULL OR vector_length = -1 THEN "values"
  ELSE list_transform(range(vector_length), lambda i: COALESCE(
         "values"[list_position(indices, CAST(i AS INTEGER))], 0.0)) END AS vec
FROM kpi_vectors
WHERE vector_length IS NULL OR vector_length = -1
   OR (vector_length >= 0 AND len(indices) = len("values")
       AND list_bool_and(list_transform(indices, lambda i: i >= 0 AND i < vector_length)))
"""

COMPONENT_STATS_SQL = f"""
WITH v AS ({DENSIFY_SQL}), e AS (SELECT vec_id, generate_subscripts(vec, 1) - 1 AS component, unnest(vec) AS x FROM v)
SELECT CAST(component AS INTEGER) AS component, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS stddev,
       min(x) AS min_value, max(x) AS max_value
FROM e WHERE component < {WIDTH} GROUP BY component
"""
