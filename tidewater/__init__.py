"""tidewater: DataFrame operators and jobs for network-operations data on Spark.

The library reads raw stream messages, rule tables, graph exports, GeoJSON
areas, WKT feature layers and KPI readings; parses them into typed tables;
joins, aggregates and correlates them; raises alarms from rule tables; runs
spatial work (containment, distance, reprojection, rasterization); and writes
results to Parquet, catalog tables, databases, topics and search indexes.
Every operator is a plain ``DataFrame -> DataFrame`` function so Catalyst
plans the whole job.
"""

__all__ = ["session"]
