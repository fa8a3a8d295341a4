"""Jobs over the surveyed feature layer (WKT geometry with attributes)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import geometry as geo
from tidewater.functions.projection import reproject_geometry, reproject_xy
from tidewater.operators import spatial as sp
from tidewater.operators.map_tiles import draw_tiles
from tidewater.operators.proximity import point_sites, shapes_within
from tidewater.operators.raster import constant_colour, rasterize, render_tiles, shared_extent
from tidewater.plans.tables import table
from tidewater.session import materialize, run_folder
from tidewater.sinks.files import write_parquet, write_text
from tidewater.sinks.images import with_png, write_images

RED = -65536  # opaque red as a signed 32-bit ARGB value


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature layer with its parsed geometry (null for null, EMPTY or malformed WKT)."""
    return geo.with_wkt_geometry(table(spark, tables_dir, "geo_features"), "wkt", "geometry")


def valid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features with a usable geometry, parsed once and materialized."""
    return materialize(features(spark, tables_dir).where(F.col("geometry").isNotNull()))


def point_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features whose geometry is a single point, with its coordinates x and y."""
    f = valid_features(spark, tables_dir).where(F.col("geometry.kind") == "Point")
    v = F.col("geometry.parts")[0][0][0]
    return f.withColumn("x", v[0]).withColumn("y", v[1])


def feature_points_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point features, multi-points split into one row per point."""
    f = sp.explode_parts(valid_features(spark, tables_dir), kinds=("Point", "MultiPoint"))
    return f.select("feature_id", F.col("part").cast("int"), F.col("_part")[0][0][0].alias("x"),
                    F.col("_part")[0][0][1].alias("y"))


def feature_lines_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line features, multi-lines split into one row per line."""
    f = sp.explode_parts(valid_features(spark, tables_dir), kinds=("LineString", "MultiLineString"))
    ring = F.col("_part")[0]
    return f.select("feature_id", F.col("part").cast("int"), F.transform(ring, lambda v: v[0]).alias("xs"),
                    F.transform(ring, lambda v: v[1]).alias("ys"))


def feature_polygons_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon features, multi-polygons split into one row per polygon."""
    f = sp.explode_parts(valid_features(spark, tables_dir), kinds=("Polygon", "MultiPolygon"))
    shell = F.col("_part")[0]
    return f.select("feature_id", F.col("part").cast("int"), F.size("_part").alias("n_rings"),
                    F.transform(shell, lambda v: v[0]).alias("shell_xs"),
                    F.transform(shell, lambda v: v[1]).alias("shell_ys"))


def feature_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding rectangle of each feature."""
    f = valid_features(spark, tables_dir)
    return f.select("feature_id", geo.envelope("geometry").alias("e")).select("feature_id", "e.*")


def feature_layer_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box and feature count of each layer."""
    f = valid_features(spark, tables_dir).select("layer", geo.envelope("geometry").alias("e"))
    return f.groupBy("layer").agg(F.count(F.lit(1)).alias("features"), F.min("e.xmin").alias("xmin"),
                                  F.min("e.ymin").alias("ymin"), F.max("e.xmax").alias("xmax"),
                                  F.max("e.ymax").alias("ymax"))


def feature_convex_hulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, corner count and area of each feature's convex hull."""
    f = valid_features(spark, tables_dir)
    h = f.select("feature_id", sp.convex_hull_summary(geo.vertices("geometry")).alias("h"))
    return h.select("feature_id", "h.kind", "h.corners", "h.area")


def feature_table_projection(spark: SparkSession, tables_dir: str, geometry_column: str = "wkt",
                             fields: str = "guid,hazard_kind,threat_people",
                             names: str = "site_guid,kind,people", view: str = "feature_view") -> DataFrame:
    """The geometry column and a comma list of attributes renamed by position, as a view."""
    src = table(spark, tables_dir, "geo_features")
    picked = [f.strip() for f in fields.split(",")]
    renamed = [n.strip() for n in names.split(",")]
    if len(picked) != len(renamed):
        raise ValueError("attribute and name lists differ in length")
    out = src.select("feature_id", F.col(geometry_column).alias("geometry"),
                     *[F.col(a).alias(b) for a, b in zip(picked, renamed)])
    out.createOrReplaceTempView(view)
    return spark.table(view)


def features_with_utm50n(spark: SparkSession, tables_dir: str, target_epsg: int = 32650) -> DataFrame:
    """Point features with their UTM coordinates placed before the existing columns."""
    p = point_features(spark, tables_dir)
    e, n = reproject_xy(F.col("x"), F.col("y"), 4326, target_epsg)
    return p.select(e.alias("utm_x"), n.alias("utm_y"), "feature_id", "layer", "lng", "lat")


def hazard_point_buffers(spark: SparkSession, tables_dir: str, radius: float = 0.1) -> DataFrame:
    """Every point feature buffered by ``radius`` as a closed 32-gon ring."""
    p = point_features(spark, tables_dir)
    xs, ys = sp.buffer_point(F.col("x"), F.col("y"), radius)
    return p.select("feature_id", xs.alias("xs"), ys.alias("ys"))


def hazard_buffers(spark: SparkSession, tables_dir: str, max_lng: float = 118.877778, radius: float = 0.1,
                   view: str = "hazard_buffers") -> DataFrame:
    """Buffers of the point features at or west of ``max_lng``, kept as a view."""
    p = point_features(spark, tables_dir).where(F.col("lng").isNotNull() & (F.col("lng") <= max_lng))
    xs, ys = sp.buffer_point(F.col("x"), F.col("y"), radius)
    b = materialize(p.select(F.col("feature_id").alias("buffer_id"), geo.polygon_from_ring(xs, ys).alias("geometry")))
    b.createOrReplaceTempView(view)
    return b


def hazard_buffer_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (point feature, buffer) pair where the point lies strictly inside the buffer."""
    pts = point_features(spark, tables_dir).select("feature_id", "x", "y")
    buffers = hazard_buffers(spark, tables_dir)
    pairs = sp.points_in_polygons(pts, buffers, "feature_id", "buffer_id", keep_point=("x", "y"))
    return pairs.select(F.col("feature_id").alias("point_id"), "buffer_id",
                        F.col("x").alias("point_lng"), F.col("y").alias("point_lat"))


def road_hazard_exposure(spark: SparkSession, tables_dir: str, distance: float = 0.05) -> DataFrame:
    """The hazard points and slope zones at most ``distance`` degrees from each road, with their distance."""
    f = valid_features(spark, tables_dir)
    roads = f.where(F.col("layer") == "road").select(F.col("feature_id").alias("road_id"), "geometry")
    hazards = f.where(F.col("layer").isin("hazard_point", "slope_zone")).withColumnRenamed("feature_id", "hazard_id")
    return shapes_within(roads, hazards, distance, "road_id", "hazard_id") \
        .join(hazards.select("hazard_id", "hazard_kind", "threat_people"), "hazard_id") \
        .select("road_id", "hazard_id", "distance", "hazard_kind", "threat_people")


def hazard_site_clusters(spark: SparkSession, tables_dir: str, distance: float = 0.03, out: str | None = None) -> DataFrame:
    """Sites of hazard points at most ``distance`` degrees from one another, with the people they threaten.

    Which point belongs to which site is written as Parquet under ``out``.
    """
    out = out or run_folder(spark, "hazard_site_clusters")
    points = point_features(spark, tables_dir).where(F.col("layer") == "hazard_point")
    sites = materialize(point_sites(points, distance, "feature_id").withColumnRenamed("site", "site_id"))
    write_parquet(sites, out)
    return points.join(sites, "feature_id").groupBy("site_id").agg(
        F.count(F.lit(1)).alias("points"), F.coalesce(F.sum("threat_people"), F.lit(0)).cast("long").alias("people"),
        F.min("x").alias("xmin"), F.min("y").alias("ymin"), F.max("x").alias("xmax"), F.max("y").alias("ymax"))


def features_within_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every surveyed feature of any kind with each security area that it lies wholly within."""
    f = valid_features(spark, tables_dir)
    areas = materialize(geo.with_geojson_geometry(table(spark, tables_dir, "security_areas"), "area", "geometry")
                        .where(F.col("geometry").isNotNull()).select(F.col("id").alias("area_id"), "geometry"))
    return sp.shapes_in_areas(f, areas, "feature_id", "area_id").join(f.select("feature_id", "layer"), "feature_id") \
        .select("feature_id", "area_id", "layer")


def convex_feature_buffers(spark: SparkSession, tables_dir: str, radius: float = 0.1, strict: bool = False, out: str | None = None,
                           view: str = "convex_buffers") -> DataFrame:
    """The convex features with the area of their buffer of ``radius`` degrees.

    The buffers themselves are kept as ``view``. Other features go to ``out``/quarantine, or fail
    the job if ``strict``.
    """
    tested = materialize(sp.with_convexity(valid_features(spark, tables_dir)))
    others = tested.where("NOT convex").drop("convex")
    if strict and (first := others.select("feature_id").first()):
        raise ValueError(f"feature {first[0]} is not convex")
    write_parquet(others, f"{out or run_folder(spark, 'convex_feature_buffers')}/quarantine")
    buffers = materialize(tested.where("convex").select("feature_id", sp.convex_buffer("geometry", radius).alias("geometry")))
    buffers.createOrReplaceTempView(view)
    return buffers.select("feature_id", geo.area("geometry").alias("area"))


def county_metric_inventory(spark: SparkSession, tables_dir: str, epsg: int = 32650, view: str = "metric_features") -> DataFrame:
    """Length and area of the lines and polygons of each county and layer, measured in metres.

    The reprojected features are kept as ``view``.
    """
    shapes = valid_features(spark, tables_dir).where(~F.col("geometry.kind").isin("Point", "MultiPoint"))
    metric = materialize(shapes.withColumn("geometry", reproject_geometry("geometry", 4326, epsg)))
    metric.createOrReplaceTempView(view)
    return metric.groupBy("county", "layer").agg(F.count(F.lit(1)).alias("features"), F.sum(geo.length("geometry")).alias("length_m"),
                                                 F.sum(geo.area("geometry")).alias("area_m2"))


def hazard_map_render(spark: SparkSession, tables_dir: str, width: int = 256, height: int = 256,
                      out: str | None = None) -> DataFrame:
    """Hazard buffers drawn on a raster over their joint extent, in red, with tiles written."""
    buffers = hazard_buffers(spark, tables_dir)
    pixels = rasterize(buffers, "buffer_id", shared_extent(buffers), width, height)
    coloured = constant_colour(pixels, RED).cache()
    out = out or run_folder(spark, "hazard_map_render")
    file = F.expr("concat_ws('/', tile_x, tile_y) || '.png'").alias("file")
    write_images(with_png(render_tiles(coloured)).select(file, "image"), f"{out}/tiles", "file")
    return coloured.select("px", "py", "weight", "argb")


def feature_map_tiles(spark: SparkSession, tables_dir: str, zooms: range = range(9), out: str | None = None) -> DataFrame:
    """The surveyed features as picture tiles of a web map, also written as ``out``/zoom/tile_x/tile_y.png.

    Features with a vertex outside Web Mercator's range are left out.
    """
    shapes = valid_features(spark, tables_dir).select(reproject_geometry("geometry", 4326, 3857).alias("geometry"))
    tiles = materialize(draw_tiles(shapes, zooms))
    file = F.expr("concat_ws('/', zoom, tile_x, tile_y) || '.png'").alias("file")
    write_images(tiles.select(file, "image"), out or run_folder(spark, "feature_map_tiles"), "file")
    return tiles


def geojson_features(df: DataFrame, id_col: str = "feature_id", geom: str = "geometry",
                     skip: tuple[str, ...] = ("wkt",)) -> DataFrame:
    """One GeoJSON Feature line per row: the geometry plus every other column as a property."""
    props = [c for c in df.columns if c not in (geom, *skip)]
    prop_json = F.to_json(F.struct(*[F.col(c) for c in props]), {"dateFormat": "yyyy-MM-dd"})
    value = F.concat(F.lit('{"type":"Feature","geometry":'), geo.geojson_geometry(geom),
                     F.lit(',"properties":'), prop_json, F.lit("}"))
    return df.select(id_col, value.alias("value"))


def features_to_geojson_export(spark: SparkSession, tables_dir: str, out: str | None = None,
                               run_id: str | None = None) -> DataFrame:
    """Write the feature layer as GeoJSON lines under ``<out>/<run id>/``; bad geometries are counted."""
    out = out or run_folder(spark, "features_to_geojson_export")
    run_id = run_id or uuid.uuid4().hex
    f = features(spark, tables_dir)
    lines = geojson_features(f.where(F.col("geometry").isNotNull()))
    write_text(lines, f"{out}/{run_id}", column="value")
    # Rejected geometries (null, EMPTY or malformed WKT) are kept beside the run for counting.
    write_parquet(f.where(F.col("geometry").isNull()).drop("geometry"), f"{out}/{run_id}_rejected")
    return lines


FEATURE_SUMMARY = """
SELECT layer, st_kind(geometry) AS kind, count(*) AS features,
       min(st_xmin(geometry)) AS xmin, min(st_ymin(geometry)) AS ymin,
       max(st_xmax(geometry)) AS xmax, max(st_ymax(geometry)) AS ymax,
       sum(st_npoints(geometry)) AS vertices
FROM (SELECT layer, geometry FROM features UNION ALL SELECT 'security_area', geometry FROM areas)
GROUP BY layer, st_kind(geometry)
"""


def spatial_sql_query(spark: SparkSession, tables_dir: str, sql: str = FEATURE_SUMMARY,
                      view: str = "feature_summary") -> DataFrame:
    """Run SQL with the ``st_*`` functions over the views ``features`` and ``areas``.

    Both views hold the rows with a valid ``geometry``. The default SQL
    gives counts, extent and vertices per layer and kind. The result is
    also registered as ``view``.
    """
    from tidewater.operators.spatial_sql import spatial_sql
    valid_features(spark, tables_dir).createOrReplaceTempView("features")
    areas = geo.with_geojson_geometry(table(spark, tables_dir, "security_areas"), "area", "geometry")
    materialize(areas.where(F.col("geometry").isNotNull())).createOrReplaceTempView("areas")
    return spatial_sql(spark, sql, view=view)


POSITION_AUDIT = """
SELECT feature_id, st_distance(geometry, position) AS distance,
       st_distance(st_convexhull(geometry), position) AS hull_distance,
       st_distance(st_envelope(geometry), position) AS envelope_distance
FROM (SELECT feature_id, geometry, st_point(lng, lat) AS position FROM features
      WHERE abs(lng) < double('Infinity') AND abs(lat) < double('Infinity'))
"""


def feature_position_audit(spark: SparkSession, tables_dir: str, sql: str = POSITION_AUDIT, view: str = "position_audit") -> DataFrame:
    """How far each feature's recorded position lies from its shape, its hull and its bounding rectangle."""
    return spatial_sql_query(spark, tables_dir, sql, view)


_WKT_NUMBERS = """
SELECT feature_id, wkt, layer,
       list_transform(regexp_extract_all(wkt, '[-+]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][-+]?\\d+)?'),
                      lambda t: CAST(t AS DOUBLE)) AS nums
FROM geo_features WHERE wkt IS NOT NULL AND wkt NOT LIKE '%EMPTY%'
"""

POINTS_SPLIT_SQL = f"""
WITH n AS ({_WKT_NUMBERS})
SELECT feature_id, CAST(i AS INTEGER) AS part, nums[2 * i + 1] AS x, nums[2 * i + 2] AS y
FROM n, range(len(nums) // 2) t(i)
WHERE wkt LIKE 'POINT (%' OR wkt LIKE 'MULTIPOINT (%'
"""

ENVELOPES_SQL = f"""
WITH n AS ({_WKT_NUMBERS})
SELECT feature_id,
       list_min(list_transform(range(len(nums) // 2), lambda i: nums[2 * i + 1])) AS xmin,
       list_min(list_transform(range(len(nums) // 2), lambda i: nums[2 * i + 2])) AS ymin,
       list_max(list_transform(range(len(nums) // 2), lambda i: nums[2 * i + 1])) AS xmax,
       list_max(list_transform(range(len(nums) // 2), lambda i: nums[2 * i + 2])) AS ymax
FROM n
"""
