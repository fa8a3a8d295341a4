"""Geometry as a Spark column.

A geometry is ``struct<kind: string, parts: array<array<array<array<double>>>>>``:
parts, then rings, then vertices ``[x, y]`` (x is longitude). Points,
lines and polygons and their multi forms share the shape:

* Point / MultiPoint: one part per point, one ring holding one vertex;
* LineString / MultiLineString: one part per line, one ring of vertices;
* Polygon / MultiPolygon: one part per polygon, ring 0 the shell, later rings holes.

Parsing, measures and predicates are Column expressions (regular
expressions, ``from_json`` and higher-order functions), so they run inside
Spark's JVM and scale with the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import one_json_object

KINDS = ("Point", "MultiPoint", "LineString", "MultiLineString", "Polygon", "MultiPolygon")
WKT_NAMES = {k.upper(): k for k in KINDS}

VERTEX = T.ArrayType(T.DoubleType())
RING = T.ArrayType(VERTEX)
PART = T.ArrayType(RING)
PARTS = T.ArrayType(PART)
GEOMETRY = T.StructType([T.StructField("kind", T.StringType()), T.StructField("parts", PARTS)])

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid_parts(kind: Column, parts: Column) -> Column:
    """Shape rules per kind: vertex counts, ring closure and two numbers per vertex."""
    def xy(v):
        return (F.size(v) == 2) & v[0].isNotNull() & v[1].isNotNull()

    def closed(r):
        last = F.element_at(r, -1)
        return (F.size(r) >= 4) & (r[0][0] == last[0]) & (r[0][1] == last[1])

    single = F.forall(parts, lambda p: (F.size(p) == 1) & (F.size(p[0]) == 1))
    lines = F.forall(parts, lambda p: (F.size(p) == 1) & (F.size(p[0]) >= 2))
    polys = F.forall(parts, lambda p: (F.size(p) >= 1) & F.forall(p, closed))
    one = F.size(parts) == 1
    shape = (F.when(kind.isin("Point"), one & single).when(kind == "MultiPoint", single)
             .when(kind == "LineString", one & lines).when(kind == "MultiLineString", lines)
             .when(kind == "Polygon", one & polys).when(kind == "MultiPolygon", polys).otherwise(F.lit(False)))
    return ((F.size(parts) >= 1) & F.forall(parts, lambda p: F.forall(p, lambda r: F.forall(r, xy))) & shape)


def _geometry(kind: Column, parts_json: Column) -> Column:
    parts = F.from_json(parts_json, PARTS)
    return F.when(kind.isNotNull() & parts.isNotNull() & _valid_parts(kind, parts),
                  F.struct(kind.alias("kind"), parts.alias("parts")))


def _stage(df: DataFrame, out: str, kind: Column, parts_json: Column, temp: tuple[str, ...]) -> DataFrame:
    staged = df.withColumn("_gk", kind).withColumn("_gs", parts_json)
    staged = staged.withColumn("_gp", F.from_json("_gs", PARTS))
    k, parts = F.col("_gk"), F.col("_gp")
    geom = F.when(k.isNotNull() & parts.isNotNull() & _valid_parts(k, parts),
                  F.struct(k.alias("kind"), parts.alias("parts")))
    return staged.withColumn(out, geom).drop("_gk", "_gs", "_gp", *temp)


#: Number forms of WKT that JSON lacks: a plus sign, leading zeros, no digit before or after the point.
WKT_NUMBERS = ((r"(?<![0-9.eE])\+(?=[0-9.])", ""), (r"(?<![0-9.eE+-])(-?)0+(?=[0-9])", "$1"),
               (r"(?<![0-9])\.(?=[0-9])", "0."), (r"(?<=[0-9])\.(?![0-9])", ".0"))


def _wkt_form() -> str:
    """The pattern of well-formed WKT. Its loops keep what they took, so they need no stack for long texts."""
    def listed(item: str) -> str:
        return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"

    number = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
    vertex = rf"{number}\s++{number}"
    ring = listed(vertex)
    part = listed(ring)
    return (rf"(?i)^\s*+(?:(?:POINT|LINESTRING|MULTIPOINT)\s*+{ring}|(?:POLYGON|MULTILINESTRING|MULTIPOINT)\s*+{part}"
            rf"|MULTIPOLYGON\s*+{listed(part)})\s*+$")


def _wkt_kind(t: Column) -> Column:
    word = F.upper(F.regexp_extract(t, r"^\s*([A-Za-z]+)\s*\(", 1))
    return F.element_at(F.create_map(*[x for k, v in WKT_NAMES.items() for x in (F.lit(k), F.lit(v))]),
                        F.when(t.rlike(_wkt_form()), word))


def _wkt_parts_json(t: Column, kind: Column) -> Column:
    """WKT coordinates rewritten as JSON nested part > ring > vertex > [x, y]."""
    body = F.regexp_extract(t, r"^\s*[A-Za-z]+\s*(\(.*\))\s*$", 1)
    for form, plain in WKT_NUMBERS:
        body = F.regexp_replace(body, form, plain)
    js = F.regexp_replace(F.translate(F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", "[$1,$2]"), "()", "[]"),
                          r"\s+", "")
    inner = F.expr("substring(_wj, 2, length(_wj) - 2)")
    nested = F.regexp_replace(inner, r"\]\],\[\[", "]]],[[[")
    flat = F.regexp_replace(inner, r"\],\[", "]]],[[[")
    multi_flat = (kind == "MultiPoint") & ~body.rlike(r"^\(\s*\(")
    return (F.when(kind.isin("Point", "LineString"), F.concat(F.lit("[["), F.col("_wj"), F.lit("]]")))
            .when(kind == "Polygon", F.concat(F.lit("["), F.col("_wj"), F.lit("]")))
            .when(kind == "MultiPolygon", F.col("_wj"))
            .when(multi_flat, F.concat(F.lit("[[["), flat, F.lit("]]]")))
            .when(kind.isin("MultiPoint", "MultiLineString"), F.concat(F.lit("[["), nested, F.lit("]]")))), js


def with_wkt_geometry(df: DataFrame, text: str = "wkt", out: str = "geometry") -> DataFrame:
    """Add ``out``: the WKT in ``text`` parsed into the geometry struct.

    Null for null, EMPTY or malformed text. Lines need two vertices and
    polygon rings four with the first repeated last; coordinates are 2D.
    The text is rewritten into one JSON nesting for all kinds and decoded
    once, so the parse stays a small expression wherever it is used.
    """
    t = F.col(text)
    kind = _wkt_kind(t)
    parts_json, js = _wkt_parts_json(t, kind)
    staged = df.withColumn("_wj", F.when(kind.isNotNull(), js))
    return _stage(staged, out, kind, parts_json, ("_wj",))


def with_geojson_geometry(df: DataFrame, text: str = "area", out: str = "geometry",
                          kinds: tuple[str, ...] = ("Polygon", "MultiPolygon")) -> DataFrame:
    """Add ``out``: the GeoJSON geometry in ``text`` parsed into the geometry struct.

    The text must be well-formed JSON whose ``type`` is one of ``kinds``
    (case matters); polygon rings need four positions with the last equal
    to the first. Positions keep their first two numbers. Invalid text
    gives null.
    """
    schema = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])
    staged = df.withColumn("_jj", one_json_object(F.col(text), schema))
    kind = F.when(F.col("_jj.type").isin(list(kinds)), F.col("_jj.type"))
    c = F.col("_jj.coordinates")
    # Normalize positions to their first two numbers after decoding; nest every kind to depth 4.
    parts_json = (F.when(kind.isin("Point"), F.concat(F.lit("[[["), c, F.lit("]]]")))
                  .when(kind == "LineString", F.concat(F.lit("[["), c, F.lit("]]")))
                  .when(kind == "Polygon", F.concat(F.lit("["), c, F.lit("]")))
                  .when(kind == "MultiPolygon", c))
    staged = staged.withColumn("_gk", kind).withColumn(
        "_gr", F.from_json(parts_json, T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))))
    trimmed = F.transform("_gr", lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.when(F.size(v) >= 2, F.slice(v, 1, 2)).otherwise(v))))
    k = F.col("_gk")
    staged = staged.withColumn("_gp", trimmed)
    geom = F.when(k.isNotNull() & F.col("_gp").isNotNull() & _valid_parts(k, F.col("_gp")),
                  F.struct(k.alias("kind"), F.col("_gp").alias("parts")))
    return staged.withColumn(out, geom).drop("_jj", "_gk", "_gr", "_gp")


def vertices(g: Column | str) -> Column:
    """All vertices of all parts and rings, in order."""
    return F.flatten(F.flatten(_c(g)["parts"]))


def envelope(g: Column | str) -> Column:
    """``struct(xmin, ymin, xmax, ymax)`` of a geometry, in one pass over its vertices."""
    inf = float("inf")
    start = F.struct(F.lit(inf).alias("xmin"), F.lit(inf).alias("ymin"),
                     F.lit(-inf).alias("xmax"), F.lit(-inf).alias("ymax"))
    return F.aggregate(vertices(g), start, lambda a, v: F.struct(
        F.least(a["xmin"], v[0]).alias("xmin"), F.least(a["ymin"], v[1]).alias("ymin"),
        F.greatest(a["xmax"], v[0]).alias("xmax"), F.greatest(a["ymax"], v[1]).alias("ymax")))


def point(x: Column | str, y: Column | str) -> Column:
    """A Point geometry from two coordinate columns (null if either is null)."""
    x, y = _c(x), _c(y)
    return F.when(x.isNotNull() & y.isNotNull(),
                  F.struct(F.lit("Point").alias("kind"), F.array(F.array(F.array(x, y))).alias("parts")))


def polygon_from_ring(xs: Column, ys: Column) -> Column:
    """A Polygon geometry from closed vertex coordinate arrays."""
    ring = F.transform(F.arrays_zip(xs.alias("x"), ys.alias("y")), lambda v: F.array(v["x"], v["y"]))
    return F.struct(F.lit("Polygon").alias("kind"), F.array(F.array(ring)).alias("parts"))


def _num(v: float | str) -> str:
    return repr(float(v)) if not isinstance(v, str) else v


def to_wkt(g: Column | str) -> Column:
    """WKT text of a geometry, x before y."""
    g = _c(g)

    def coords(r):
        return F.array_join(F.transform(r, lambda v: F.concat_ws(" ", v[0].cast("string"), v[1].cast("string"))), ", ")

    def rings(p):
        return F.array_join(F.transform(p, lambda r: F.concat(F.lit("("), coords(r), F.lit(")"))), ", ")

    parts = g["parts"]
    one = parts[0]
    body = (F.when(g["kind"] == "Point", F.concat(F.lit("("), coords(one[0]), F.lit(")")))
            .when(g["kind"] == "LineString", F.concat(F.lit("("), coords(one[0]), F.lit(")")))
            .when(g["kind"] == "Polygon", F.concat(F.lit("("), rings(one), F.lit(")")))
            .when(g["kind"] == "MultiPoint", F.concat(F.lit("("), F.array_join(
                F.transform(parts, lambda p: F.concat(F.lit("("), coords(p[0]), F.lit(")"))), ", "), F.lit(")")))
            .when(g["kind"] == "MultiLineString", F.concat(F.lit("("), F.array_join(
                F.transform(parts, lambda p: F.concat(F.lit("("), coords(p[0]), F.lit(")"))), ", "), F.lit(")")))
            .when(g["kind"] == "MultiPolygon", F.concat(F.lit("("), F.array_join(
                F.transform(parts, lambda p: F.concat(F.lit("("), rings(p), F.lit(")"))), ", "), F.lit(")"))))
    return F.when(g.isNotNull(), F.concat(F.upper(g["kind"]), F.lit(" "), body))


def geojson_geometry(g: Column | str) -> Column:
    """GeoJSON geometry object (as a struct ready for ``to_json``) of a geometry."""
    g = _c(g)
    parts = g["parts"]
    kind = g["kind"]
    # Coordinates nest differently per kind; carry them as JSON text and splice.
    pt = F.to_json(parts[0][0][0])
    line = F.to_json(parts[0][0])
    poly = F.to_json(parts[0])
    mpt = F.to_json(F.transform(parts, lambda p: p[0][0]))
    mline = F.to_json(F.transform(parts, lambda p: p[0]))
    mpoly = F.to_json(parts)
    coords = (F.when(kind == "Point", pt).when(kind == "LineString", line).when(kind == "Polygon", poly)
              .when(kind == "MultiPoint", mpt).when(kind == "MultiLineString", mline).otherwise(mpoly))
    return F.concat(F.lit('{"type":"'), kind, F.lit('","coordinates":'), coords, F.lit("}"))


# ---- predicates and measures as SQL text over a geometry's parts ------------------------


def _edges(r: str) -> str:
    return f"IF(size({r}) < 2, array(), sequence(0, size({r}) - 2))"


def _crossings_odd(r: str, px: str, py: str, i: str) -> str:
    """Even-odd ray test (edges count half-open in y)."""
    return (f"(aggregate({_edges(r)}, 0, (acc_{i}, {i}) -> acc_{i} + IF("
            f"(({r}[{i}][1] > {py}) <> ({r}[{i} + 1][1] > {py})) AND "
            f"({px} < ({r}[{i} + 1][0] - {r}[{i}][0]) * ({py} - {r}[{i}][1]) / ({r}[{i} + 1][1] - {r}[{i}][1]) + {r}[{i}][0]),"
            f" 1, 0)) % 2 = 1)")


def _on_edge(r: str, px: str, py: str, i: str) -> str:
    a0, a1, b0, b1 = f"{r}[{i}][0]", f"{r}[{i}][1]", f"{r}[{i} + 1][0]", f"{r}[{i} + 1][1]"
    return (f"exists({_edges(r)}, {i} -> ({b0} - {a0}) * ({py} - {a1}) - ({b1} - {a1}) * ({px} - {a0}) = 0 "
            f"AND {px} >= least({a0}, {b0}) AND {px} <= greatest({a0}, {b0}) "
            f"AND {py} >= least({a1}, {b1}) AND {py} <= greatest({a1}, {b1}))")


def contains_sql(parts: str, px: str, py: str) -> str:
    """SQL: the point lies strictly inside a polygon part, outside its holes, off every edge."""
    shell = f"_p[0]"
    holes = "slice(_p, 2, greatest(size(_p) - 1, 0))"
    return (f"exists({parts}, _p -> {_crossings_odd(shell, px, py, '_i')} AND NOT {_on_edge(shell, px, py, '_j')} "
            f"AND forall({holes}, _h -> NOT {_crossings_odd('_h', px, py, '_k')} AND NOT {_on_edge('_h', px, py, '_l')}))")


def covers_sql(parts: str, px: str, py: str) -> str:
    """SQL: the point lies inside or on a polygon part and not strictly inside a hole."""
    shell = f"_p[0]"
    holes = "slice(_p, 2, greatest(size(_p) - 1, 0))"
    return (f"exists({parts}, _p -> ({_crossings_odd(shell, px, py, '_i')} OR {_on_edge(shell, px, py, '_j')}) "
            f"AND forall({holes}, _h -> NOT {_crossings_odd('_h', px, py, '_k')} OR {_on_edge('_h', px, py, '_l')}))")


def edge_distance_sql(parts: str, px: str, py: str) -> str:
    """SQL: least planar distance from the point to any edge of any ring."""
    a0, a1, b0, b1 = "_r[_i][0]", "_r[_i][1]", "_r[_i + 1][0]", "_r[_i + 1][1]"
    dx, dy = f"({b0} - {a0})", f"({b1} - {a1})"
    t = (f"IF({dx} * {dx} + {dy} * {dy} = 0, 0D, least(1D, greatest(0D, "
         f"(({px} - {a0}) * {dx} + ({py} - {a1}) * {dy}) / ({dx} * {dx} + {dy} * {dy}))))")
    seg = f"hypot({px} - ({a0} + {t} * {dx}), {py} - ({a1} + {t} * {dy}))"
    return (f"array_min(flatten(transform(flatten({parts}), _r -> "
            f"transform({_edges('_r')}, _i -> {seg}))))")


def edges_sql(parts: str) -> str:
    """SQL: all edges of all rings as structs x0, y0, x1, y1; a point is an edge of no length."""
    return (f"flatten(transform(flatten({parts}), _r -> transform(sequence(0, greatest(size(_r) - 2, 0)), _i -> "
            f"named_struct('x0', _r[_i][0], 'y0', _r[_i][1], 'x1', _r[least(_i + 1, size(_r) - 1)][0], "
            f"'y1', _r[least(_i + 1, size(_r) - 1)][1]))))")


def edges(g: str) -> Column:
    """The edges of the geometry column ``g``."""
    return F.expr(edges_sql(f"{g}.parts"))


def segment_distance_sql(a: str, b: str) -> str:
    """SQL: least planar distance between two edges given as structs x0, y0, x1, y1; 0 where they cross."""
    def side(s: str, px: str, py: str) -> str:
        return f"signum(({s}.x1 - {s}.x0) * ({py} - {s}.y0) - ({s}.y1 - {s}.y0) * ({px} - {s}.x0))"

    def away(s: str, px: str, py: str) -> str:
        dx, dy = f"({s}.x1 - {s}.x0)", f"({s}.y1 - {s}.y0)"
        t = (f"IF({dx} = 0 AND {dy} = 0, 0D, least(1D, greatest(0D, coalesce(try_divide("
             f"({px} - {s}.x0) * {dx} + ({py} - {s}.y0) * {dy}, {dx} * {dx} + {dy} * {dy}), 0D))))")
        return f"hypot({px} - ({s}.x0 + {t} * {dx}), {py} - ({s}.y0 + {t} * {dy}))"

    cross = (f"{side(a, f'{b}.x0', f'{b}.y0')} * {side(a, f'{b}.x1', f'{b}.y1')} < 0 AND "
             f"{side(b, f'{a}.x0', f'{a}.y0')} * {side(b, f'{a}.x1', f'{a}.y1')} < 0")
    return (f"IF({cross}, 0D, least({away(a, f'{b}.x0', f'{b}.y0')}, {away(a, f'{b}.x1', f'{b}.y1')}, "
            f"{away(b, f'{a}.x0', f'{a}.y0')}, {away(b, f'{a}.x1', f'{a}.y1')}))")


def distance_sql(g: str, h: str) -> str:
    """SQL: least planar distance between two geometries of any kind, 0 where one lies in the other."""
    def inside(area: str, other: str, part: str) -> str:
        return (f"({area}.kind IN ('Polygon', 'MultiPolygon') AND exists({other}.parts, {part} -> "
                f"{contains_sql(f'{area}.parts', f'{part}[0][0][0]', f'{part}[0][0][1]')}))")

    return (f"IF({inside(g, h, '_u')} OR {inside(h, g, '_v')}, 0D, array_min(transform({edges_sql(f'{g}.parts')}, _s -> "
            f"array_min(transform({edges_sql(f'{h}.parts')}, _t -> {segment_distance_sql('_s', '_t')})))))")


def hull_sql(points: str) -> str:
    """SQL: the convex hull of an array of vertices as a Point, LineString or Polygon, without corners on straight edges.

    Each half of the outline goes through the sorted points; a point first cuts off all corners that
    it makes superfluous (Andrew, 1979).
    """
    turn = "(h[k - 1][0] - h[k - 2][0]) * (p[1] - h[k - 2][1]) - (h[k - 1][1] - h[k - 2][1]) * (p[0] - h[k - 2][0])"
    stay = f"IF(size(h) < 2, size(h), coalesce(array_max(filter(sequence(2, size(h)), k -> {turn} > 0)), 1))"

    def half(order: str) -> str:
        found = f"aggregate({order}, slice(o, 1, 0), (h, p) -> concat(slice(h, 1, {stay}), array(p)))"
        return f"transform(array({found}), h -> slice(h, 1, greatest(size(h) - 1, 0)))[0]"

    corners = f"transform(array(array_sort(array_distinct({points}))), o -> IF(size(o) < 2, o, concat({half('o')}, {half('reverse(o)')})))"
    return (f"transform({corners}, c -> named_struct('kind', IF(size(c) > 2, 'Polygon', IF(size(c) = 2, 'LineString', 'Point')), "
            f"'parts', array(array(IF(size(c) > 2, concat(c, slice(c, 1, 1)), c)))))[0]")


def convex_hull(g: str) -> Column:
    """The convex hull of the geometry column ``g`` as a geometry."""
    return F.expr(hull_sql(f"flatten(flatten({g}.parts))"))


def contains(parts: Column | str, px: Column | str, py: Column | str) -> Column:
    """Column form of :func:`contains_sql` for named columns."""
    return F.expr(contains_sql(_name(parts), _name(px), _name(py)))


def _name(c) -> str:
    if isinstance(c, str):
        return f"`{c}`" if "." not in c and "`" not in c else c
    raise TypeError("pass column names to SQL-text predicates")


def winding_inside(ring: list[tuple[float, float]], px: Column, py: Column) -> Column:
    """Non-zero winding test of a fixed ring, with half-open edges.

    The ring closes itself. A point on the ring counts as inside exactly
    when points just to its right are inside, or, on a horizontal edge, when
    points just above are. Fewer than three vertices contain nothing.
    """
    if len(ring) < 3:
        return F.lit(False)
    total = F.lit(0)
    for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1]):
        if y0 == y1:
            continue
        lo, hi = min(y0, y1), max(y0, y1)
        xcut = F.lit(float(x0)) + (py - F.lit(float(y0))) * F.lit(float(x1 - x0)) / F.lit(float(y1 - y0))
        hit = (py >= F.lit(float(lo))) & (py < F.lit(float(hi))) & (px < xcut)
        total = total + F.when(hit, F.lit(1 if y1 > y0 else -1)).otherwise(F.lit(0))
    xs, ys = [x for x, _ in ring], [y for _, y in ring]
    in_box = (px >= min(xs)) & (px <= max(xs)) & (py >= min(ys)) & (py <= max(ys))
    return in_box & (total != 0)


def length(g: str) -> Column:
    """The planar length of all lines and rings of the geometry column ``g``; 0 for points."""
    return F.expr(f"aggregate({edges_sql(f'{g}.parts')}, 0D, (total, e) -> total + hypot(e.x1 - e.x0, e.y1 - e.y0))")


def area(g: str) -> Column:
    """The planar area of the polygons of the geometry column ``g`` without their holes; 0 for other kinds."""
    # Coordinates relative to the ring's first vertex keep large offsets out of the products.
    ring = ("abs(aggregate(sequence(0, greatest(size(r) - 2, 0)), 0D, (total, i) -> total + (r[i][0] - r[0][0]) * (r[least(i + 1, size(r) - 1)][1] - r[0][1])"
            " - (r[least(i + 1, size(r) - 1)][0] - r[0][0]) * (r[i][1] - r[0][1]))) / 2")
    return F.expr(f"IF({g}.kind IN ('Polygon', 'MultiPolygon'), aggregate({g}.parts, 0D, (sum, p) -> sum + "
                  f"aggregate(transform(p, (r, k) -> IF(k = 0, 1, -1) * {ring}), 0D, (part, a) -> part + a)), 0D)")
