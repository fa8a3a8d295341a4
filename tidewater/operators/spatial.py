"""Spatial operators over geometry columns (see :mod:`tidewater.functions.geometry`).

Joins between points and polygon layers are grid equi-joins: every polygon
is listed under the grid cells its bounding box covers, every point under
the one cell it falls in, and the exact predicate runs only on pairs that
share a cell. A point lies in exactly one cell, so no pair is produced
twice. Polygons spanning too many cells are listed at a coarser grid
level, so every join stays an equi-join.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import geometry as geo
from tidewater.functions.exact import is_convex, lies_within
from tidewater.operators.joins import bounded_broadcast

MAX_CELLS_PER_SHAPE = 4096


def with_envelope(df: DataFrame, geom: str = "geometry") -> DataFrame:
    return df.withColumn("_env", geo.envelope(geom))


def suggest_cell(shapes: DataFrame, geom: str = "geometry") -> float:
    """A grid cell size from the median bounding-box side of the shapes (one small job)."""
    env = shapes.select(geo.envelope(geom).alias("e")).select(
        F.greatest(F.col("e.xmax") - F.col("e.xmin"), F.col("e.ymax") - F.col("e.ymin")).alias("side"))
    med = env.agg(F.percentile_approx("side", 0.5, 1000).alias("m")).first()["m"]
    if med is None or not math.isfinite(med) or med <= 0:
        return 1.0
    return float(med)


def _cells(env: Column, cell: float, pad: float = 0.0) -> Column:
    c = F.lit(cell)
    x0, x1 = F.floor((env["xmin"] - pad) / c), F.floor((env["xmax"] + pad) / c)
    y0, y1 = F.floor((env["ymin"] - pad) / c), F.floor((env["ymax"] + pad) / c)
    return F.flatten(F.transform(F.sequence(x0, x1), lambda i: F.transform(
        F.sequence(y0, y1), lambda j: F.struct(i.alias("cx"), j.alias("cy")))))


def points_in_polygons(points: DataFrame, polygons: DataFrame, point_id: str, shape_id: str,
                       x: str = "x", y: str = "y", geom: str = "geometry", cell: float | None = None,
                       keep_point: tuple[str, ...] = (), keep_shape: tuple[str, ...] = (),
                       predicate=geo.contains_sql, max_broadcast_rows: int = 200_000) -> DataFrame:
    """Every (point, polygon) pair where the polygon strictly contains the point.

    ``points`` has ``point_id, x, y``; ``polygons`` has ``shape_id`` and a
    polygon geometry. Points with a null coordinate and null geometries
    match nothing.

    The grid has levels: level k has cells of side ``cell * 2**k``. Each
    polygon is listed at the finest level where its bounding box covers at
    most ``MAX_CELLS_PER_SHAPE`` cells, each point under its one cell at
    every level in use, and the join is an equi-join on (level, cell), so a
    pair is produced once and no nested loop is needed however large a
    polygon is.
    """
    polys = polygons.where(F.col(geom).isNotNull()).select(
        F.col(shape_id).alias("_sid"), F.col(geom)["parts"].alias("_parts"), geo.envelope(geom).alias("_env"),
        *keep_shape)
    cell = cell or suggest_cell(polygons.where(F.col(geom).isNotNull()), geom)
    side = F.greatest(F.col("_env.xmax") - F.col("_env.xmin"), F.col("_env.ymax") - F.col("_env.ymin"))
    across = side / F.lit(cell) + 2
    level = F.greatest(F.lit(0), F.ceil(F.log2(across / F.lit(math.sqrt(MAX_CELLS_PER_SHAPE))))).cast("int")
    polys = polys.withColumn("_lv", level).withColumn("_cs", F.lit(cell) * F.pow(F.lit(2.0), F.col("_lv")))
    levels = sorted(r["_lv"] for r in polys.select("_lv").distinct().collect()) or [0]
    cells = polys.select("_sid", "_parts", "_env", *keep_shape, "_lv", F.inline(_cells_sized(F.col("_env"), F.col("_cs"))))
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(point_id).alias("_pid"), F.col(x).alias("_x"), F.col(y).alias("_y"), *keep_point)
    per_level = F.array(*[F.struct(F.lit(k).alias("_lv"), F.floor(F.col("_x") / F.lit(cell * 2.0 ** k)).alias("cx"),
                                   F.floor(F.col("_y") / F.lit(cell * 2.0 ** k)).alias("cy")) for k in levels])
    pts_c = pts.select("*", F.inline(per_level))
    test = F.expr(predicate("_parts", "_x", "_y"))
    in_box = ((F.col("_x") >= F.col("_env.xmin")) & (F.col("_x") <= F.col("_env.xmax"))
              & (F.col("_y") >= F.col("_env.ymin")) & (F.col("_y") <= F.col("_env.ymax")))
    joined = pts_c.join(bounded_broadcast(cells, max_broadcast_rows), ["_lv", "cx", "cy"]).where(in_box & test)
    return joined.select(F.col("_pid").alias(point_id), F.col("_sid").alias(shape_id), *keep_point, *keep_shape)


#: Grid cells that the search for the nearest shape may list: for each shape on average, and in any case.
CELLS_PER_SHAPE, LEAST_CELLS = 64, 10_000


def _cells_sized(env: Column, size: Column) -> Column:
    x0, x1 = F.floor(env["xmin"] / size), F.floor(env["xmax"] / size)
    y0, y1 = F.floor(env["ymin"] / size), F.floor(env["ymax"] / size)
    return F.flatten(F.transform(F.sequence(x0, x1), lambda i: F.transform(
        F.sequence(y0, y1), lambda j: F.struct(i.alias("cx"), j.alias("cy")))))


def nearest_shape(spark: SparkSession, points: DataFrame, shapes: DataFrame, point_id: str, shape_id: str,
                  x: str = "x", y: str = "y", geom: str = "geometry", start: float | None = None) -> DataFrame:
    """For every point, the nearest polygon and its planar distance (0 inside or on it).

    Rounds of growing radius R: polygons are listed under the cells of
    their bounding box grown by R (cells of side R), each unresolved point
    is tested against the polygons listed in its cell, and a point whose
    best distance is at most R is final, since every polygon not listed is
    farther than R. The rest go to the next round with R doubled, until no
    point is left, so the work per point stays near its true neighbourhood.
    The first R is at least so large that a few wide polygons among small
    ones do not fill the grid. Ties go to the smallest polygon id. Points
    without finite coordinates are left out.
    """
    from tidewater.session import checkpoint_root
    checkpoint_root(spark)
    polys = shapes.where(F.col(geom).isNotNull()).select(
        F.col(shape_id).alias("_sid"), F.col(geom)["parts"].alias("_parts"), geo.envelope(geom).alias("_env")).cache()
    wide, high = F.expr("_env.xmax - _env.xmin"), F.expr("_env.ymax - _env.ymin")
    count, sides, surface = polys.agg(F.count(F.lit(1)), F.sum(wide + high), F.sum(wide * high)).first()
    pts = points.where((F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))).select(
        F.col(point_id).alias("_pid"), F.col(x).alias("_x"), F.col(y).alias("_y"))
    schema = T.StructType([T.StructField(point_id, pts.schema["_pid"].dataType),
                           T.StructField(shape_id, polys.schema["_sid"].dataType),
                           T.StructField("distance", T.DoubleType())])
    if count == 0:
        return spark.createDataFrame([], schema)
    radius = start or suggest_cell(shapes.where(F.col(geom).isNotNull()), geom)
    dist = F.expr(f"IF({geo.covers_sql('_parts', '_x', '_y')}, 0D, {geo.edge_distance_sql('_parts', '_x', '_y')})")
    while surface / radius ** 2 + 3 * sides / radius > CELLS_PER_SHAPE * count + LEAST_CELLS:
        radius *= 2
    results = []
    todo = pts
    while True:
        cells = polys.select("_sid", "_parts", F.inline(_cells(F.col("_env"), radius, pad=radius)))
        cand = (todo.withColumn("cx", F.floor(F.col("_x") / radius)).withColumn("cy", F.floor(F.col("_y") / radius))
                .join(bounded_broadcast(cells), ["cx", "cy"]).withColumn("_d", dist))
        best = cand.groupBy("_pid", "_x", "_y").agg(F.min_by(F.struct("_sid"), F.struct("_d", "_sid")).alias("_b"),
                                                   F.min("_d").alias("_d"))
        done = best.where(F.col("_d") <= radius)
        results.append(done.select(F.col("_pid").alias(point_id), F.col("_b._sid").alias(shape_id),
                                   F.col("_d").alias("distance")))
        todo = todo.join(done.select("_pid"), "_pid", "left_anti").checkpoint()
        if todo.isEmpty():
            break
        radius *= 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def explode_parts(df: DataFrame, geom: str = "geometry", kinds: tuple[str, ...] = ()) -> DataFrame:
    """One row per part of the given kinds (e.g. Point and MultiPoint), with its index ``part``."""
    picked = df.where(F.col(geom)["kind"].isin(list(kinds))) if kinds else df
    return picked.select("*", F.posexplode(F.col(geom)["parts"]).alias("part", "_part"))


def buffer_point(x: Column, y: Column, radius: float, segments: int = 32) -> tuple[Column, Column]:
    """Closed ring of a regular ``segments``-gon around (x, y): vertex k at angle 2 pi k / segments."""
    ks = F.sequence(F.lit(0), F.lit(segments))
    step = 2 * math.pi / segments
    xs = F.transform(ks, lambda k: x + F.lit(radius) * F.cos((k % segments) * F.lit(step)))
    ys = F.transform(ks, lambda k: y + F.lit(radius) * F.sin((k % segments) * F.lit(step)))
    return xs, ys


def _hull(points):
    """Andrew's monotone chain (1979); returns the hull's corner list, collinear points dropped."""
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return lower[:-1] + upper[:-1]


HULL_TYPE = "struct<kind:string, corners:int, area:double>"


def convex_hull_summary(verts: Column) -> Column:
    """Kind, corner count and area of the convex hull of each vertex list (Arrow batches)."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(HULL_TYPE)
    def hull(vs: pd.Series) -> pd.DataFrame:
        kinds, corners, areas = [], [], []
        for v in vs:
            pts = [(float(p[0]), float(p[1])) for p in v]
            h = _hull(pts)
            if len(h) == 1:
                kinds.append("Point"), corners.append(1), areas.append(0.0)
            elif len(h) == 2:
                kinds.append("LineString"), corners.append(2), areas.append(0.0)
            else:
                a = 0.0
                for (x0, y0), (x1, y1) in zip(h, h[1:] + h[:1]):
                    a += x0 * y1 - x1 * y0
                kinds.append("Polygon"), corners.append(len(h)), areas.append(abs(a) / 2.0)
        return pd.DataFrame({"kind": kinds, "corners": pd.Series(corners, dtype="int32"), "area": areas})

    return hull(verts)


def shapes_in_areas(shapes: DataFrame, areas: DataFrame, shape_id: str, area_id: str, geom: str = "geometry") -> DataFrame:
    """Every (shape, area) pair where the shape, of any kind, lies wholly within the polygons of the area.

    Judged on the decimals as written; see :func:`tidewater.functions.exact.lies_within`. Only
    areas around a shape's first vertex whose box holds the shape's box are tested. Null geometries
    match nothing. Ids should be unique within each side.
    """
    def within(kinds: pa.Array, parts: pa.Array, polygons: pa.Array) -> pa.Array:
        return pa.array([lies_within(*row) for row in zip(kinds.to_pylist(), parts.to_pylist(), polygons.to_pylist())], pa.bool_())

    placed = shapes.where(F.col(geom).isNotNull()).select(
        F.col(shape_id), F.col(geom).alias("_shape"), geo.envelope(geom).alias("_box"), F.expr(f"{geom}.parts[0][0][0][0]").alias("x"), F.expr(f"{geom}.parts[0][0][0][1]").alias("y"))
    near = points_in_polygons(placed, areas.select(area_id, F.col(geom).alias("_area"), F.col(geom)["parts"].alias("_polygons"), geo.envelope(geom).alias("_outer")), shape_id, area_id,
                              geom="_area", keep_point=("_shape", "_box"), keep_shape=("_polygons", "_outer"), predicate=lambda parts, x, y: "true")
    held = near.where("_box.xmin >= _outer.xmin AND _box.xmax <= _outer.xmax AND _box.ymin >= _outer.ymin AND _box.ymax <= _outer.ymax")
    return held.where(F.arrow_udf(within, "boolean")(F.col("_shape.kind"), F.col("_shape.parts"), F.col("_polygons"))).select(shape_id, area_id)


def with_convexity(df: DataFrame, geom: str = "geometry", out: str = "convex") -> DataFrame:
    """Add whether each shape equals its convex hull, judged on the decimals as written."""
    def convex(kinds: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([is_convex(*row) if row[0] else None for row in zip(kinds.to_pylist(), parts.to_pylist())], pa.bool_())

    return df.withColumn(out, F.arrow_udf(convex, "boolean")(F.col(geom)["kind"], F.col(geom)["parts"]))


def convex_buffer(g: str, radius: float, segments: int = 64) -> Column:
    """All places within ``radius`` of the convex shapes in column ``g``, as Polygons; corners are rounded by ``segments`` a full circle.

    A buffer never reaches further than the radius. For other shapes it is the buffer of the hull.
    """
    steps = ", ".join(f"array({radius * math.cos(2 * math.pi * k / segments)!r}D, {radius * math.sin(2 * math.pi * k / segments)!r}D)" for k in range(segments))
    around = f"flatten(transform(flatten(flatten({g}.parts)), v -> transform(array({steps}), s -> array(v[0] + s[0], v[1] + s[1]))))"
    return F.expr(geo.hull_sql(around))
