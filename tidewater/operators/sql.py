"""SQL steps: run user SQL over earlier views and register the result as a view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_view(spark: SparkSession, sql: str, view: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` (with optional named parameters) and register the result as ``view``."""
    df = spark.sql(sql, args=args) if args else spark.sql(sql)
    df.createOrReplaceTempView(view)
    return df
