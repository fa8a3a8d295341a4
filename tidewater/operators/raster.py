"""Rasterization, colouring and tiling of polygon layers.

The extent is one small aggregate read once and passed to every task as
literals. Each polygon is expanded only over the pixel range of its own
bounding box, then each pixel centre is tested exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import geometry as geo

ALPHA_TOP = -16777216  # 0xFF000000 as a signed 32-bit integer


def shared_extent(shapes: DataFrame, geom: str = "geometry") -> tuple[float, float, float, float]:
    """(xmin, ymin, xmax, ymax) over all vertices of all shapes; a unit square if there are none."""
    e = shapes.select(geo.envelope(geom).alias("e")).agg(
        F.min("e.xmin"), F.min("e.ymin"), F.max("e.xmax"), F.max("e.ymax")).first()
    return (0.0, 0.0, 1.0, 1.0) if e[0] is None else tuple(float(v) for v in e)


def rasterize(shapes: DataFrame, shape_id: str, extent: tuple[float, float, float, float],
              width: int = 256, height: int = 256, geom: str = "geometry") -> DataFrame:
    """One row ``(shape_id, px, py)`` per pixel whose centre lies strictly inside the shape.

    Pixel (px, py) has its centre at ``xmin + (px + 0.5) * (xmax - xmin) / width``
    and ``ymax - (py + 0.5) * (ymax - ymin) / height``; row 0 is the top.
    """
    xmin, ymin, xmax, ymax = extent
    sx, sy = xmax - xmin, ymax - ymin
    s = shapes.select(F.col(shape_id), F.col(geom)["parts"].alias("_parts"), geo.envelope(geom).alias("_env"))
    px0 = F.greatest(F.lit(0), F.floor((F.col("_env.xmin") - xmin) / F.lit(sx) * width - 0.5).cast("int") - 1)
    px1 = F.least(F.lit(width - 1), F.ceil((F.col("_env.xmax") - xmin) / F.lit(sx) * width - 0.5).cast("int") + 1)
    py0 = F.greatest(F.lit(0), F.floor((ymax - F.col("_env.ymax")) / F.lit(sy) * height - 0.5).cast("int") - 1)
    py1 = F.least(F.lit(height - 1), F.ceil((ymax - F.col("_env.ymin")) / F.lit(sy) * height - 0.5).cast("int") + 1)
    s = s.select(shape_id, "_parts", F.explode(F.sequence(px0, px1)).alias("px"), py0.alias("_py0"), py1.alias("_py1"))
    s = s.select(shape_id, "_parts", "px", F.explode(F.sequence("_py0", "_py1")).alias("py"))
    cx = F.lit(xmin) + (F.col("px") + F.lit(0.5)) * F.lit(sx) / F.lit(float(width))
    cy = F.lit(ymax) - (F.col("py") + F.lit(0.5)) * F.lit(sy) / F.lit(float(height))
    s = s.withColumn("_cx", cx).withColumn("_cy", cy)
    return s.where(F.expr(geo.contains_sql("_parts", "_cx", "_cy"))).select(
        shape_id, F.col("px").cast("int"), F.col("py").cast("int"))


def pixel_weights(pixels: DataFrame) -> DataFrame:
    """Number of shapes drawing each pixel."""
    return pixels.groupBy("px", "py").agg(F.count(F.lit(1)).alias("weight"))


def colorize(pixels: DataFrame) -> DataFrame:
    """Red by weight relative to the heaviest pixel: red = round(255 * weight / max), halves up."""
    w = pixel_weights(pixels)
    top = w.agg(F.max("weight")).first()[0] or 1
    red = F.floor((F.col("weight") * 510 + F.lit(top)) / F.lit(2 * top)).cast("int")
    return w.select("px", "py", "weight", (F.lit(ALPHA_TOP) + red * F.lit(65536)).cast("int").alias("argb"))


def constant_colour(pixels: DataFrame, argb: int) -> DataFrame:
    """Every drawn pixel with its weight and one fixed colour."""
    return pixel_weights(pixels).withColumn("argb", F.lit(argb).cast("int"))


def render_tiles(coloured: DataFrame, size: int = 64) -> DataFrame:
    """Square tiles of ``size`` x ``size`` pixels, row-major, 0 where nothing was drawn."""
    t = coloured.select((F.col("px") / size).cast("int").alias("tile_x"), (F.col("py") / size).cast("int").alias("tile_y"),
                        ((F.col("py") % size) * size + (F.col("px") % size)).cast("int").alias("_i"), "argb")
    g = t.groupBy("tile_x", "tile_y").agg(F.map_from_entries(F.collect_list(F.struct("_i", "argb"))).alias("_m"))
    return g.select("tile_x", "tile_y", F.transform(F.sequence(F.lit(0), F.lit(size * size - 1)),
                                                    lambda i: F.coalesce(F.element_at("_m", i), F.lit(0))).alias("pixels"))
