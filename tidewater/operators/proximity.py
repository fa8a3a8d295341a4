"""Shapes near each other: distances between any two geometries, and sites of points that lie close.

Distances are found edge by edge. Every edge is listed under the grid cells near it, so a long road
meets only what lies along it, and joins stay equi-joins whatever the shapes' sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geometry import edges, segment_distance_sql
from tidewater.operators.groups import connected_components
from tidewater.operators.spatial import points_in_polygons
from tidewater.session import materialize

#: How much wider than asked edges are listed, so that rounding loses no pair.
SLACK = 1e-9
#: Parts that a cell's side is cut into when two cells are checked for a link.
FINE = 16


def _edge_cells(edge: Column, side: Column | float, reach: float) -> Column:
    """The cells within ``reach`` of an edge; a long edge is followed piece by piece."""
    side = F.lit(side)
    dx, dy = edge["x1"] - edge["x0"], edge["y1"] - edge["y0"]
    pieces = F.greatest(F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / side), F.lit(1))

    def near(k: Column) -> Column:
        def span(start: Column, step: Column) -> Column:
            one, two = start + step * k / pieces, start + step * (k + 1) / pieces
            return F.sequence(F.floor((F.least(one, two) - reach) / side), F.floor((F.greatest(one, two) + reach) / side))

        return F.flatten(F.transform(span(edge["x0"], dx), lambda i: F.transform(
            span(edge["y0"], dy), lambda j: F.struct(i.alias("cx"), j.alias("cy")))))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), near)))


def shapes_within(left: DataFrame, right: DataFrame, distance: float, left_id: str, right_id: str, geom: str = "geometry") -> DataFrame:
    """Every pair of a left and a right shape at most ``distance`` apart, with their distance.

    Shapes are of any kind. Lines count with their whole edges, polygons with what lies inside them,
    but not in their holes; shapes that touch, cross or contain each other are 0 apart. Null
    geometries are near nothing. Ids should be unique within each side.
    """
    l = left.where(F.col(geom).isNotNull()).select(F.col(left_id).alias("_l"), F.col(geom).alias("_g"))
    r = right.where(F.col(geom).isNotNull()).select(F.col(right_id).alias("_r"), F.col(geom).alias("_g"))
    a = l.select("_l", F.explode(edges("_g")).alias("_a"))
    b = r.select("_r", F.explode(edges("_g")).alias("_b"))

    # Cells as wide as an edge usually is: then most edges lie in a few.
    def usual(df: DataFrame, edge: str) -> float:
        return df.agg(F.avg(F.expr(f"greatest(abs({edge}.x1 - {edge}.x0), abs({edge}.y1 - {edge}.y0))"))).first()[0] or 0.0

    side = max(distance, usual(a, "_a"), usual(b, "_b")) or 1.0
    near = a.select("_l", "_a", F.inline(_edge_cells(F.col("_a"), side, distance * (1 + SLACK) + SLACK * side))) \
        .join(b.select("_r", "_b", F.inline(_edge_cells(F.col("_b"), side, 0.0))), ["cx", "cy"]) \
        .select("_l", "_r", F.expr(segment_distance_sql("_a", "_b")).alias("distance")).where(F.col("distance") <= distance)

    # A part whose edges stay clear of a polygon may still lie inside it; any of its vertices tells.
    def inside(shapes: DataFrame, shape: str, points: DataFrame, point: str) -> DataFrame:
        areas = materialize(shapes.where(F.col("_g.kind").isin("Polygon", "MultiPolygon")))
        first = points.select(point, F.explode("_g.parts").alias("_part")).select(point, F.expr("_part[0][0][0]").alias("x"), F.expr("_part[0][0][1]").alias("y"))
        return points_in_polygons(first, areas, point, shape, geom="_g").select("_l", "_r", F.lit(0.0).alias("distance"))

    return near.union(inside(l, "_l", r, "_r")).union(inside(r, "_r", l, "_l")) \
        .groupBy("_l", "_r").agg(F.min("distance").alias("distance")) \
        .select(F.col("_l").alias(left_id), F.col("_r").alias(right_id), "distance")


def _close(distance: float) -> str:
    """SQL: the points (x, y) and (ox, oy) lie at most ``distance`` apart, judged on decimals where doubles are in doubt."""
    square = f"((x - ox) * (x - ox) + (y - oy) * (y - oy))"
    exact = " + ".join(f"CAST(CAST({p} AS DECIMAL(18, 15)) - CAST({q} AS DECIMAL(18, 15)) AS DECIMAL(17, 15)) * "
                       f"CAST(CAST({p} AS DECIMAL(18, 15)) - CAST({q} AS DECIMAL(18, 15)) AS DECIMAL(17, 15))" for p, q in (("x", "ox"), ("y", "oy")))
    limit = distance * distance
    return (f"CASE WHEN {square} < {limit * (1 - 1e-9)!r}D THEN true WHEN {square} > {limit * (1 + 1e-9)!r}D THEN false "
            f"ELSE {exact} <= CAST('{distance!r}' AS DECIMAL(17, 15)) * CAST('{distance!r}' AS DECIMAL(17, 15)) END")


def point_sites(points: DataFrame, distance: float, point_id: str, x: str = "x", y: str = "y") -> DataFrame:
    """Give each point its site: (point_id, site), where a site is its least point id.

    Points at most ``distance`` apart belong to one site, also through other points. ``distance`` is
    below 10 and coordinates are below 1000 with up to 15 decimals, which are taken as written.
    Points without finite coordinates are left out.

    Points in one small cell are close in any case, so only cells have to be linked, and crowded
    places cost no more than others: two cells are first compared by the boxes around their points
    in finer cells, and single points only where that leaves it open.
    """
    side = distance / math.sqrt(2) * (1 - SLACK)
    finite = (F.abs(F.col(x)) < float("inf")) & (F.abs(F.col(y)) < float("inf"))
    placed = materialize(points.where(finite).select(
        F.col(point_id).alias("id"), F.col(x).alias("x"), F.col(y).alias("y"), F.floor(F.col(x) / side).alias("cx"), F.floor(F.col(y) / side).alias("cy"),
        F.floor(F.col(x) / (side / FINE)).alias("fx"), F.floor(F.col(y) / (side / FINE)).alias("fy")))
    cells = placed.groupBy("cx", "cy").agg(F.min("id").alias("cell"))
    boxes = placed.groupBy("cx", "cy", "fx", "fy").agg(*(f(c).alias(f"{c}{n}") for c in ("x", "y") for n, f in ((0, F.min), (1, F.max)))).join(cells, ["cx", "cy"])

    # Each pair of neighbouring cells once: the other one lies further right, or above in the same column.
    steps = [(i, j) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)]
    around = F.array(*[F.struct((F.col("cx") + i).alias("cx"), (F.col("cy") + j).alias("cy")) for i, j in steps])
    names = ("cell", "fx", "fy", "x0", "x1", "y0", "y1")
    other = boxes.select("cx", "cy", *(F.col(n).alias(f"o{n}") for n in names))
    pairs = boxes.select(*names, F.inline(around)).join(other, ["cx", "cy"])
    apart = "hypot(greatest(x0 - ox1, ox0 - x1, 0D), greatest(y0 - oy1, oy0 - y1, 0D))"
    across = "hypot(greatest(x1 - ox0, ox1 - x0), greatest(y1 - oy0, oy1 - y0))"
    pairs = materialize(pairs.where(f"{apart} <= {distance * (1 + SLACK)!r}D").select(
        "cell", "fx", "fy", "ocell", "ofx", "ofy", F.expr(f"{across} <= {distance * (1 - SLACK)!r}D").alias("sure")))
    sure = pairs.where("sure").select("cell", "ocell").distinct()
    unsure = pairs.join(sure, ["cell", "ocell"], "left_anti")
    spots = placed.select("x", "y", "fx", "fy").distinct()
    checked = unsure.join(spots, ["fx", "fy"]).join(spots.select(*(F.col(c).alias(f"o{c}") for c in spots.columns)), ["ofx", "ofy"]) \
        .where(F.expr(_close(distance))).select("cell", "ocell").distinct()
    alone = cells.select("cell", F.col("cell").alias("ocell"))
    site = connected_components(sure.union(checked).union(alone), "cell", "ocell")
    return placed.join(cells, ["cx", "cy"]).join(site, F.col("cell") == F.col("node")).select(F.col("id").alias(point_id), F.col("component").alias("site"))
