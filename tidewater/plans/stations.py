"""Jobs over the graph-store node export of base stations.

Nodes carry ``node_id, labels, sys_moid, sys_type`` and text properties
``attr_*``; coordinates are text and may be missing or malformed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import decimal_text, split_fields
from tidewater.operators.joins import join_lines, join_maps
from tidewater.operators.records import key_maps, rows_to_json, rows_to_lines, rows_to_maps
from tidewater.plans.messages import ALARM_TOPIC, messages, of_topic, quarantined
from tidewater.plans.tables import table
from tidewater.session import run_folder

LOGICAL = "BASE_STATION_LOGIC"

# Graph properties renamed into station columns.
STATION_PROPERTIES = {
    "moid": "sys_moid", "type": "sys_type", "name": "attr_itemname", "area_id": "attr_region",
    "latitude": "attr_latitude", "longitude": "attr_longitude", "org_id": "attr_org",
}


def nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "station_nodes")


def with_label(df: DataFrame, label: str = LOGICAL) -> DataFrame:
    return df.where(F.array_contains("labels", label))


def logical_points(df: DataFrame) -> DataFrame:
    """Logical stations with numeric longitude and latitude (null when unusable)."""
    return with_label(df).select("node_id", F.col("sys_moid").alias("moid"),
                                 decimal_text("attr_longitude").alias("longitude"),
                                 decimal_text("attr_latitude").alias("latitude"))


def station_rows(df: DataFrame) -> DataFrame:
    """Rename and cast graph properties into typed station columns."""
    cols = [F.col(src).alias(dst) for dst, src in STATION_PROPERTIES.items()]
    out = df.select("node_id", *cols)
    return (out.withColumn("latitude", decimal_text("latitude"))
            .withColumn("longitude", decimal_text("longitude")))


def fetch_stations(df: DataFrame, ids: Iterable[str] | DataFrame, label: str = LOGICAL) -> DataFrame:
    """Nodes with ``label`` whose station id is in ``ids`` (a list, or a one-column DataFrame)."""
    picked = with_label(df, label)
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("sys_moid")).distinct()
        picked = picked.join(wanted, "sys_moid", "left_semi")
    else:
        picked = picked.where(F.col("sys_moid").isin(list(ids)))
    return station_rows(picked)


def alarm_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids named as field 0 of station.alarm lines."""
    msgs = of_topic(messages(spark, tables_dir), ALARM_TOPIC).where(F.col("value").isNotNull())
    return msgs.select(F.get(split_fields("value", ","), 0).alias("id")).where(F.col("id").isNotNull())


def graph_station_fetch(spark: SparkSession, tables_dir: str, ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Logical base stations with the given ids, or those named in station alarm lines, with typed properties."""
    return fetch_stations(nodes(spark, tables_dir), alarm_station_ids(spark, tables_dir) if ids is None else ids)


def stations_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes whose coordinates are missing, unparseable or out of range."""
    n = nodes(spark, tables_dir)
    lat_t, lon_t = F.trim("attr_latitude"), F.trim("attr_longitude")
    lat, lon = decimal_text("attr_latitude"), decimal_text("attr_longitude")
    problem = (F.when(lat_t.isNull() | lon_t.isNull() | (lat_t == "") | (lon_t == ""), F.lit("missing"))
               .when(lat.isNull() | lon.isNull(), F.lit("unparseable"))
               .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range")))
    return n.select("node_id", F.col("sys_moid").alias("moid"), problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def station_moid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids carried by two or more nodes."""
    return (nodes(spark, tables_dir).groupBy(F.col("sys_moid").alias("moid"))
            .agg(F.count(F.lit(1)).alias("nodes"),
                 F.count(F.when(F.array_contains("labels", LOGICAL), 1)).alias("logical_nodes"),
                 F.min("node_id").alias("min_node_id"), F.max("node_id").alias("max_node_id"))
            .where(F.col("nodes") >= 2))


# Node columns picked into the schemaless station record, by record key.
STATION_MAP = {"moid": "sys_moid", "name": "attr_itemname", "region": "attr_region", "org": "attr_org"}


def stations_to_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node as a string map of moid, name, region and org."""
    return rows_to_maps(nodes(spark, tables_dir), STATION_MAP, keep=("node_id",))


def maps_keyed(spark: SparkSession, tables_dir: str, key: str = "region", out: str | None = None) -> DataFrame:
    """Station records keyed by one entry; records without it go to ``out``/quarantine."""
    keyed = key_maps(stations_to_maps(spark, tables_dir), key, keep=("node_id",))
    return quarantined(keyed, out or run_folder(spark, "maps_keyed")).select("node_id", "key", "m")


def keyed_lines_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm lines joined to station lines on the station id, left line then right line."""
    alarms = of_topic(messages(spark, tables_dir), ALARM_TOPIC).where(F.col("value").isNotNull())
    left = alarms.select(F.get(split_fields("value", ","), 0).alias("key"), "value")
    right = rows_to_lines(nodes(spark, tables_dir), ["sys_moid", "attr_region", "attr_org"], out="value")
    right = right.select(F.get(split_fields("value", ","), 0).alias("key"), "value")
    return join_lines(left.where(F.col("key").isNotNull()), right.where(F.col("key").isNotNull()))


def keyed_maps_merge_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station records joined to vector records on moid and merged, the vector side winning."""
    left = key_maps(stations_to_maps(spark, tables_dir), "moid").rows
    v = table(spark, tables_dir, "kpi_vectors")
    kind = F.when(F.col("vector_length") > 0, F.lit("sparse")).otherwise(F.lit("dense"))
    right = v.select(F.col("moid").alias("key"), F.create_map(
        F.lit("moid"), F.col("moid"), F.lit("vec_id"), F.col("vec_id").cast("string"),
        F.lit("kind"), kind).alias("m"))
    return join_maps(left, right)


def station_nodes_to_topic(spark: SparkSession, tables_dir: str, topic: str = "station.snapshot",
                           bootstrap_servers: str | None = None, out: str | None = None) -> DataFrame:
    """Logical stations as keyless JSON messages for an outgoing topic.

    With ``bootstrap_servers`` the messages are sent to the broker, in
    batches and without a wait for each one; otherwise they go to an outbox
    folder (``out``, a fresh run folder by default).
    """
    from tidewater.sinks.topics import send, write_outbox
    rows = station_rows(with_label(nodes(spark, tables_dir)))
    msg = rows_to_json(rows, list(STATION_PROPERTIES), keep=("node_id",))
    msg = msg.select("node_id", F.lit(topic).alias("topic"), "value")
    if bootstrap_servers:
        send(msg, bootstrap_servers)
    else:
        write_outbox(msg, out or run_folder(spark, "station_nodes_to_topic"))
    return msg


def station_nodes_index_export(spark: SparkSession, tables_dir: str, out: str | None = None,
                               index: str = "station_nodes") -> DataFrame:
    """Every node as a search document: one JSON object of all its columns.

    The documents are written as bulk-load files to ``out``, a fresh run
    folder by default.
    """
    from tidewater.sinks.search import write_bulk_files
    docs = rows_to_json(nodes(spark, tables_dir), keep=("node_id",), out="doc")
    write_bulk_files(docs, out or run_folder(spark, "station_nodes_index_export"), index, "node_id")
    return docs


STATION_POINTS_SQL = """
SELECT node_id, sys_moid AS moid,
  CASE WHEN regexp_full_match(trim(attr_longitude), '[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?')
       THEN CAST(trim(attr_longitude) AS DOUBLE) END AS longitude,
  CASE WHEN regexp_full_match(trim(attr_latitude), '[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?')
       THEN CAST(trim(attr_latitude) AS DOUBLE) END AS latitude
FROM station_nodes WHERE list_contains(labels, 'BASE_STATION_LOGIC')
"""

MISSING_COORDINATES_SQL = """
WITH n AS (
  SELECT node_id, sys_moid AS moid, trim(attr_latitude) AS la, trim(attr_longitude) AS lo FROM station_nodes
), p AS (
  SELECT *, CASE WHEN regexp_full_match(la, '[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?') THEN CAST(la AS DOUBLE) END AS lat,
            CASE WHEN regexp_full_match(lo, '[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?') THEN CAST(lo AS DOUBLE) END AS lon
  FROM n
)
SELECT node_id, moid, CASE
  WHEN la IS NULL OR lo IS NULL OR la = '' OR lo = '' THEN 'missing'
  WHEN lat IS NULL OR lon IS NULL THEN 'unparseable'
  WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range' END AS problem
FROM p WHERE problem IS NOT NULL
"""

MOID_CONFLICTS_SQL = """
SELECT sys_moid AS moid, count(*) AS nodes,
       count(*) FILTER (WHERE list_contains(labels, 'BASE_STATION_LOGIC')) AS logical_nodes,
       min(node_id) AS min_node_id, max(node_id) AS max_node_id
FROM station_nodes GROUP BY sys_moid HAVING count(*) >= 2
"""

KEYED_LINES_JOIN_SQL = """
WITH l AS (
  SELECT split_part(value, ',', 1) AS k, value FROM topic_messages
  WHERE topic = 'station.alarm' AND value IS NOT NULL AND regexp_replace(value, ',+$', '') <> ''
), r AS (
  SELECT sys_moid AS k, concat_ws(',', coalesce(sys_moid, 'null'), coalesce(attr_region, 'null'),
                                  coalesce(attr_org, 'null')) AS value
  FROM station_nodes
)
SELECT l.value || r.value AS line FROM l JOIN r ON l.k = r.k
"""

GRAPH_FETCH_SQL = """
WITH ids AS (
  SELECT DISTINCT split_part(value, ',', 1) AS id FROM topic_messages
  WHERE topic = 'station.alarm' AND value IS NOT NULL
)
SELECT node_id, sys_moid AS moid, sys_type AS type, attr_itemname AS name, attr_region AS area_id,
  CASE WHEN regexp_full_match(trim(attr_latitude), '[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?')
       THEN CAST(trim(attr_latitude) AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(trim(attr_longitude), '[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?')
       THEN CAST(trim(attr_longitude) AS DOUBLE) END AS longitude,
  attr_org AS org_id
FROM station_nodes WHERE list_contains(labels, 'BASE_STATION_LOGIC') AND sys_moid IN (SELECT id FROM ids)
"""


def search_index_fetch(spark: SparkSession, tables_dir: str, lang: str = "en", view: str = "documents_en") -> DataFrame:
    """Documents whose keyword field ``lang`` equals the term exactly, from the exported index."""
    from tidewater.sources.search import read_exported
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    return read_exported(docs, F.col("lang") == F.lit(lang), view)


SEARCH_FETCH_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents WHERE lang = 'en'"

