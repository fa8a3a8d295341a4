"""Jobs over stored shapefiles: reading them into one feature table, and publishing them as GeoJSON."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import geometry as geo
from tidewater.functions.projection import epsg_of, reproject_geometry
from tidewater.plans.features import geojson_features
from tidewater.plans.tables import table
from tidewater.session import materialize, run_folder
from tidewater.sinks.files import write_parquet, write_text
from tidewater.sources.shapefile import read_layers, typed_attributes

#: Folders of layers that store latitude before longitude.
LATITUDE_FIRST = r"(^|/)lat_first/"


def layer_features(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The records of all sound shapefiles with typed attributes; broken ones go to ``out``/broken."""
    found = read_layers(table(spark, tables_dir, "layer_files"))
    write_parquet(found.broken, f"{out}/broken")
    return typed_attributes(found.records)


def shapefile_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every shapefile record as one row: where it is stored, its kind, its vertices and its attributes.

    Geometries are as stored, in each layer's own coordinate system, whose code is in ``epsg``.
    """
    f = layer_features(spark, tables_dir, out or run_folder(spark, "shapefile_ingest"))
    rest = [c for c in f.columns if c not in ("layer", "record", "prj", "geometry", "stored")]
    return f.select("layer", "record", F.col("geometry.kind").alias("kind"), F.size(geo.vertices("geometry")).alias("vertices"),
                    epsg_of(F.col("prj")).alias("epsg"), "geometry", *rest)


def shapefile_geojson_publish(spark: SparkSession, tables_dir: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    """Bring all shapefile features to longitude/latitude and write them as GeoJSON lines under ``out``/<run id>/.

    Layers in an unknown coordinate system and broken ones are listed beside it, with the reason.
    """
    out, run_id = out or run_folder(spark, "shapefile_geojson_publish"), run_id or uuid.uuid4().hex
    f = layer_features(spark, tables_dir, f"{out}/{run_id}_rejected").withColumn("epsg", epsg_of(F.col("prj")))
    unknown = f.where("epsg is null").select("layer", F.lit("unknown coordinate system").alias("problem"), "prj").distinct()
    write_parquet(unknown, f"{out}/{run_id}_rejected/unknown")
    shaped = f.where("epsg is not null and geometry is not null")
    # One branch for each system in use, so that each vertex goes through one projection only.
    systems = sorted(tuple(r) for r in shaped.select("epsg", F.col("layer").rlike(LATITUDE_FIRST)).distinct().collect())
    mapped = F.lit(None).cast(f.schema["geometry"].dataType)
    for epsg, flipped in systems:
        own = (F.col("epsg") == epsg) & (F.col("layer").rlike(LATITUDE_FIRST) == F.lit(flipped))
        mapped = F.when(own, reproject_geometry("geometry", epsg, 4326, flipped=flipped)).otherwise(mapped)
    placed = materialize(shaped.withColumn("geometry", mapped))
    if "feature_id" not in placed.columns:
        placed = placed.withColumn("feature_id", F.lit(None).cast("bigint"))
    write_text(geojson_features(placed, skip=("prj", "stored", "epsg")), f"{out}/{run_id}")
    rings = F.array_sort(F.arrays_zip(F.col("stored").alias("at"), F.flatten("geometry.parts").alias("ring")))
    vertices = F.flatten(F.transform(rings, lambda r: r["ring"]))
    return placed.select("layer", "record", "feature_id", F.col("geometry.kind").alias("kind"),
                         F.transform(vertices, lambda v: v[0]).alias("xs"), F.transform(vertices, lambda v: v[1]).alias("ys"))
