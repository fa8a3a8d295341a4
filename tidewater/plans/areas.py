"""Security areas (GeoJSON polygons) against stations, events and hazard features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import geometry as geo
from tidewater.functions.projection import web_mercator
from tidewater.operators import spatial as sp
from tidewater.operators.raster import colorize, rasterize, render_tiles, shared_extent
from tidewater.plans.messages import station_events
from tidewater.plans.stations import logical_points, nodes
from tidewater.plans.tables import table
from tidewater.session import materialize, run_folder
from tidewater.sinks.files import read_exact, with_exact, write_parquet
from tidewater.sources.files import read_written


def areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security areas with their parsed geometry (null when the GeoJSON is not a valid polygon)."""
    a = table(spark, tables_dir, "security_areas")
    return geo.with_geojson_geometry(a, "area", "geometry")


def valid_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with a valid polygon geometry, parsed once and materialized."""
    return materialize(areas(spark, tables_dir).where(F.col("geometry").isNotNull()))


def rejected_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas whose text is null or not a valid polygon, for the quarantine."""
    return areas(spark, tables_dir).where(F.col("geometry").isNull()).select("id", "name", "region", "area")


def areas_from_geojson(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One row per vertex of every valid area polygon; invalid texts go to ``<out>/quarantine``."""
    out = out or run_folder(spark, "areas_from_geojson")
    write_parquet(rejected_areas(spark, tables_dir), f"{out}/quarantine")
    a = valid_areas(spark, tables_dir)
    return (a.select("id", F.col("geometry.kind").alias("kind"), F.posexplode("geometry.parts").alias("part", "_p"))
            .select("id", "kind", "part", F.posexplode("_p").alias("ring", "_r"))
            .select("id", "kind", "part", "ring", F.posexplode("_r").alias("vertex", "_v"))
            .select("id", "kind", F.col("part").cast("int"), F.col("ring").cast("int"), F.col("vertex").cast("int"),
                    F.col("_v")[0].alias("x"), F.col("_v")[1].alias("y")))


def areas_to_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid areas with their geometry as WKT text."""
    return valid_areas(spark, tables_dir).select("id", "name", "region", geo.to_wkt("geometry").alias("wkt"))


def station_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logical_points(nodes(spark, tables_dir))


def points_within_areas_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (logical station, area) pair where the area strictly contains the station."""
    return sp.points_in_polygons(station_points(spark, tables_dir), valid_areas(spark, tables_dir),
                                 "node_id", "id", x="longitude", y="latitude").withColumnRenamed("id", "area_id")


def station_geofence_tagging(spark: SparkSession, tables_dir: str, out: str | None = None,
                             by_region: bool = False) -> DataFrame:
    """Every logical station tagged with the sorted, comma-joined ids of the areas containing it.

    The tags are written as Parquet under ``out`` (a fresh run folder by
    default), partitioned by the station's region when ``by_region`` is
    set, and returned as read back.
    """
    pts = station_points(spark, tables_dir)
    pairs = points_within_areas_pairs(spark, tables_dir)
    tags = pairs.groupBy("node_id").agg(F.array_join(F.sort_array(F.collect_list("area_id")), ",").alias("_ids"))
    tagged = (pts.join(tags, "node_id", "left")
              .select("node_id", "moid", "longitude", "latitude",
                      F.when(F.col("longitude").isNull() | F.col("latitude").isNull(), F.lit(None).cast("string"))
                      .otherwise(F.coalesce("_ids", F.lit(""))).alias("area_ids")))
    out = out or run_folder(spark, "station_geofence_tagging")
    if by_region:
        region = nodes(spark, tables_dir).select("node_id", F.col("attr_region").alias("region"))
        written = write_parquet(tagged.join(region, "node_id", "left"), out, partition_by=("region",), materialize=True)
    else:
        written = write_parquet(tagged, out, materialize=True)
    if not written:
        return tagged
    return spark.read.parquet(out).select("node_id", "moid", "longitude", "latitude", "area_ids")


def area_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct logical stations inside each valid area (0 for none)."""
    pairs = points_within_areas_pairs(spark, tables_dir)
    moids = station_points(spark, tables_dir).select("node_id", "moid")
    counts = pairs.join(moids, "node_id").groupBy("area_id").agg(F.count_distinct("moid").alias("stations"))
    a = valid_areas(spark, tables_dir).select(F.col("id").alias("area_id"), "region")
    return a.join(counts, "area_id", "left").select("area_id", "region",
                                                    F.coalesce("stations", F.lit(0)).alias("stations"))


def station_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (station id, area id) pairs of contained logical stations."""
    moids = station_points(spark, tables_dir).select("node_id", "moid")
    return points_within_areas_pairs(spark, tables_dir).join(moids, "node_id").select("moid", "area_id").distinct()


def area_alarm_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm events and stations per area and reason, events placed at their station.

    Events are first counted per (station, reason), so a busy station costs
    one row before the join instead of all its events.
    """
    per_station = station_events(spark, tables_dir).groupBy("bid", "reason").agg(F.count(F.lit(1)).alias("n"))
    sa = station_areas(spark, tables_dir)
    return (per_station.join(sa, per_station.bid == sa.moid)
            .groupBy("area_id", "reason")
            .agg(F.sum("n").cast("bigint").alias("events"), F.count_distinct("bid").alias("stations")))


def hazard_features_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point hazard features inside each area, counted by hazard kind with people at risk."""
    from tidewater.plans.features import point_features
    pts = point_features(spark, tables_dir).select("feature_id", "x", "y", "hazard_kind", "threat_people")
    pairs = sp.points_in_polygons(pts, valid_areas(spark, tables_dir), "feature_id", "id",
                                  keep_point=("hazard_kind", "threat_people"))
    return (pairs.groupBy(F.col("id").alias("area_id"), "hazard_kind")
            .agg(F.count(F.lit(1)).alias("features"),
                 F.coalesce(F.sum("threat_people"), F.lit(0)).cast("bigint").alias("people")))


def station_nearest_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest valid area to each logical station and the planar distance in degrees."""
    pts = station_points(spark, tables_dir)
    near = sp.nearest_shape(spark, pts, valid_areas(spark, tables_dir), "node_id", "id",
                            x="longitude", y="latitude")
    return near.select("node_id", F.col("id").alias("nearest_area_id"), "distance")


# Ring of longitude/latitude vertices used for the regional station filter.
DEFAULT_RING = [(110.0, 30.0), (115.0, 30.0), (115.0, 34.0), (110.0, 34.0)]


def stations_in_ring(spark: SparkSession, tables_dir: str, ring: list[tuple[float, float]] | None = None) -> DataFrame:
    """Logical stations inside a ring of vertices (non-zero winding, half-open edges)."""
    ring = DEFAULT_RING if ring is None else ring
    pts = station_points(spark, tables_dir).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return pts.where(geo.winding_inside(ring, F.col("longitude"), F.col("latitude"))) \
        .select("node_id", "moid", "longitude", "latitude")


def stations_reproject_web_mercator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logical station's point in Web Mercator metres (null outside the projection's range)."""
    pts = station_points(spark, tables_dir).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    x, y = web_mercator(F.col("longitude"), F.col("latitude"))
    return pts.select("node_id", x.alias("x"), y.alias("y"))


def areas_rasterize(spark: SparkSession, tables_dir: str, width: int = 256, height: int = 256) -> DataFrame:
    """Pixels of a width x height grid over the areas' joint extent covered by each area."""
    a = valid_areas(spark, tables_dir).select("id", "geometry")
    return rasterize(a, "id", shared_extent(a), width, height)


def pixel_colorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-coverage pixels coloured red by their weight relative to the heaviest pixel."""
    return colorize(areas_rasterize(spark, tables_dir))


def raster_tiles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Coloured area pixels assembled into 64 x 64 tiles, written as Parquet."""
    out = out or run_folder(spark, "raster_tiles")
    tiles = render_tiles(pixel_colorize(spark, tables_dir))
    write_parquet(tiles, out, materialize=True)
    return read_written(spark, out, tiles.schema)


def security_areas_partitioned_copy(spark: SparkSession, tables_dir: str, source: DataFrame | None = None,
                                    out: str | None = None, num_partitions: int = 4,
                                    mode: str = "append") -> DataFrame:
    """Copy the area table into Parquet partitioned by area name.

    ``source`` is the table as read from the database (for example with
    :func:`tidewater.sources.jdbc.read_jdbc`); by default the stored table.
    """
    out = out or run_folder(spark, "security_areas_partitioned_copy")
    src = source if source is not None else table(spark, tables_dir, "security_areas")
    rows = with_exact(src, "name")
    write_parquet(rows, out, mode=mode, num_partitions=num_partitions, partition_by=("name",))
    return read_exact(read_written(spark, out, rows.schema), "name").select("id", "name", "region", "area")


# For the default ring the half-open non-zero winding rule reduces to this box test.
STATIONS_IN_RING_SQL = """
WITH p AS (
  SELECT node_id, sys_moid AS moid,
    CASE WHEN regexp_full_match(trim(attr_longitude), '[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?')
         THEN CAST(trim(attr_longitude) AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(trim(attr_latitude), '[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?')
         THEN CAST(trim(attr_latitude) AS DOUBLE) END AS latitude
  FROM station_nodes WHERE list_contains(labels, 'BASE_STATION_LOGIC')
)
SELECT * FROM p WHERE longitude >= 110 AND longitude < 115 AND latitude >= 30 AND latitude < 34
"""
