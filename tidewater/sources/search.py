"""Search-index source: documents matching a query, from the index or an export of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def read_index(spark: SparkSession, resource: str, query: str, view: str | None = None, **options: str) -> DataFrame:
    """Documents of ``index/type`` matching a query, through the search connector (needs its jar)."""
    df = (spark.read.format("org.elasticsearch.spark.sql").option("es.query", query).options(**options)
          .load(resource))
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_exported(docs: DataFrame, match: Column, view: str | None = None) -> DataFrame:
    """Documents of an exported index matching a Column predicate (a term query is an equality)."""
    df = docs.where(match)
    if view:
        df.createOrReplaceTempView(view)
    return df
