"""Spatial functions for SQL steps, registered as SQL-language temporary functions.

The functions work on the geometry struct (see :mod:`tidewater.functions.geometry`)
and expand inline into Catalyst expressions, so SQL that uses them keeps
column pruning and runs in the JVM. Views carry geometry columns built by
:func:`tidewater.functions.geometry.with_wkt_geometry` or ``with_geojson_geometry``. A join
written as ``ON st_contains(...)`` plans as a nested loop; for large inputs
use :func:`tidewater.operators.spatial.points_in_polygons` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.geometry import contains_sql, distance_sql, hull_sql

GEOM = "STRUCT<kind: STRING, parts: ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>>"

#: The corners of a geometry's bounding rectangle, which may be a line or a point.
_CORNERS = ("flatten(transform(array(array_min(transform(flatten(flatten(g.parts)), v -> v[0])), array_max(transform(flatten(flatten(g.parts)), v -> v[0]))), x -> "
            "array(array(x, array_min(transform(flatten(flatten(g.parts)), v -> v[1]))), array(x, array_max(transform(flatten(flatten(g.parts)), v -> v[1]))))))")

FUNCTIONS = {
    "st_kind": (f"g {GEOM}", "STRING", "g.kind"),
    "st_x": (f"g {GEOM}", "DOUBLE", "g.parts[0][0][0][0]"),
    "st_y": (f"g {GEOM}", "DOUBLE", "g.parts[0][0][0][1]"),
    "st_npoints": (f"g {GEOM}", "INT", "size(flatten(flatten(g.parts)))"),
    "st_xmin": (f"g {GEOM}", "DOUBLE", "array_min(transform(flatten(flatten(g.parts)), v -> v[0]))"),
    "st_xmax": (f"g {GEOM}", "DOUBLE", "array_max(transform(flatten(flatten(g.parts)), v -> v[0]))"),
    "st_ymin": (f"g {GEOM}", "DOUBLE", "array_min(transform(flatten(flatten(g.parts)), v -> v[1]))"),
    "st_ymax": (f"g {GEOM}", "DOUBLE", "array_max(transform(flatten(flatten(g.parts)), v -> v[1]))"),
    "st_contains": (f"g {GEOM}, px DOUBLE, py DOUBLE", "BOOLEAN", contains_sql("g.parts", "px", "py")),
    "st_point": ("x DOUBLE, y DOUBLE", GEOM, "IF(x IS NULL OR y IS NULL, NULL, named_struct('kind', 'Point', 'parts', array(array(array(array(x, y))))))"),
    "st_distance": (f"g {GEOM}, h {GEOM}", "DOUBLE", distance_sql("g", "h")),
    "st_convexhull": (f"g {GEOM}", GEOM, f"IF(g IS NULL, NULL, {hull_sql('flatten(flatten(g.parts))')})"),
    "st_envelope": (f"g {GEOM}", GEOM, f"IF(g IS NULL, NULL, {hull_sql(_CORNERS)})"),
}


def register_spatial_functions(spark: SparkSession) -> None:
    """Create (or replace) the ``st_*`` temporary functions in the session."""
    for name, (args, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")


def spatial_sql(spark: SparkSession, sql: str, view: str | None = None, args: dict | None = None) -> DataFrame:
    """Run SQL with the spatial functions in scope; optionally register the result as ``view``."""
    register_spatial_functions(spark)
    df = spark.sql(sql, args=args) if args else spark.sql(sql)
    if view:
        df.createOrReplaceTempView(view)
    return df
