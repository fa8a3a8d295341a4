"""Graph-store source: rows of a Cypher query, from the store or a node export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_graph(spark: SparkSession, url: str, query: str, view: str | None = None, **options: str) -> DataFrame:
    """Rows returned by a Cypher query, through the graph connector (needs its jar)."""
    df = spark.read.format("org.neo4j.spark.DataSource").option("url", url).option("query", query) \
        .options(**options).load()
    if view:
        df.createOrReplaceTempView(view)
    return df
