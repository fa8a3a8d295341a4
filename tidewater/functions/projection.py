"""Closed-form map projections on WGS 84 as Column expressions.

Supported: EPSG 4326 (longitude/latitude), EPSG 3857 (Web Mercator) and the
WGS 84 UTM zones EPSG 32601-32660 (north) and 32701-32760 (south), the
latter by the sixth-order Kruger series of Karney (2011), accurate to
nanometres within thousands of kilometres of the central meridian. Each
of them can be mapped to each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid and the Web Mercator sphere radius.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WEB_MERCATOR_R = 6378137.0
WEB_MERCATOR_MAX_LAT = 85.06
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def web_mercator(lon: Column, lat: Column, strict: bool = False) -> tuple[Column, Column]:
    """(x, y) in EPSG 3857; out-of-range input gives null (or fails when ``strict``)."""
    ok = (F.abs(lat) <= WEB_MERCATOR_MAX_LAT) & (F.abs(lon) <= 180)
    x = F.lit(WEB_MERCATOR_R) * lon * F.lit(math.pi / 180)
    y = F.lit(WEB_MERCATOR_R) * F.log(F.tan(F.lit(math.pi / 4) + lat * F.lit(math.pi / 360)))
    return _guard(ok, x, strict), _guard(ok, y, strict)


def _guard(ok: Column, v: Column, strict: bool) -> Column:
    if strict:
        return F.when(ok, v).otherwise(F.raise_error(F.lit("coordinate outside the projection's range")))
    return F.when(ok, v)


def _kruger_alpha(n: float) -> list[float]:
    """Coefficients of the forward Kruger series (Karney 2011, eq. 35)."""
    return [
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288 + 7891 * n**6 / 37800,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630 - 1983433 * n**6 / 1935360,
        61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880 + 167603 * n**6 / 181440,
        49561 * n**4 / 161280 - 179 * n**5 / 168 + 6601661 * n**6 / 7257600,
        34729 * n**5 / 80640 - 3418889 * n**6 / 1995840,
        212378941 * n**6 / 319334400,
    ]


def transverse_mercator(lon: Column, lat: Column, lon0: float, k0: float = UTM_K0,
                        false_easting: float = UTM_FALSE_EASTING, false_northing: float = 0.0) -> tuple[Column, Column]:
    """(easting, northing) of the ellipsoidal transverse Mercator projection on WGS 84."""
    f = WGS84_F
    n = f / (2 - f)
    e = math.sqrt(f * (2 - f))
    big_a = WGS84_A / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    alpha = _kruger_alpha(n)
    phi = F.radians(lat)
    lam = F.radians(lon) - F.lit(math.radians(lon0))
    s = F.sin(phi)
    t = F.sinh(F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    east, north = eta, xi
    for j, a in enumerate(alpha, start=1):
        east = east + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north = north + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    return (F.lit(false_easting) + F.lit(k0 * big_a) * east,
            F.lit(false_northing) + F.lit(k0 * big_a) * north)


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, also inside a lambda."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def inverse_web_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees of a point in EPSG 3857."""
    return F.degrees(x / F.lit(WEB_MERCATOR_R)), F.degrees(F.atan(F.sinh(y / F.lit(WEB_MERCATOR_R))))


def inverse_transverse_mercator(east: Column, north: Column, lon0: float, k0: float = UTM_K0, false_easting: float = UTM_FALSE_EASTING,
                                false_northing: float = 0.0) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees of a point in the transverse Mercator projection on WGS 84."""
    n = WGS84_F / (2 - WGS84_F)
    radius = WGS84_A / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256) * k0
    # Coefficients of the inverse Kruger series, and of the latitude as a series in the conformal latitude.
    beta = [n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360 - 81 * n**5 / 512 + 96199 * n**6 / 604800,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440 + 46 * n**5 / 105 - 1118711 * n**6 / 3870720,
            17 * n**3 / 480 - 37 * n**4 / 840 - 209 * n**5 / 4480 + 5569 * n**6 / 90720,
            4397 * n**4 / 161280 - 11 * n**5 / 504 - 830251 * n**6 / 7257600,
            4583 * n**5 / 161280 - 108847 * n**6 / 3991680, 20648693 * n**6 / 638668800]
    delta = [2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45 + 26 * n**5 / 45 - 2854 * n**6 / 675,
             7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45 + 2704 * n**5 / 315 + 2323 * n**6 / 945,
             56 * n**3 / 15 - 136 * n**4 / 35 - 1262 * n**5 / 105 + 73814 * n**6 / 2835,
             4279 * n**4 / 630 - 332 * n**5 / 35 - 399572 * n**6 / 14175, 4174 * n**5 / 315 - 144838 * n**6 / 6237, 601676 * n**6 / 22275]

    def sphere(p: Column) -> Column:
        xi, eta = p["xi"], p["eta"]
        for j, b in enumerate(beta, start=1):
            xi = xi - F.lit(b) * F.sin(F.lit(2.0 * j) * p["xi"]) * F.cosh(F.lit(2.0 * j) * p["eta"])
            eta = eta - F.lit(b) * F.cos(F.lit(2.0 * j) * p["xi"]) * F.sinh(F.lit(2.0 * j) * p["eta"])
        return F.struct(xi.alias("xi"), eta.alias("eta"))

    def latitude(chi: Column) -> Column:
        total = chi
        for j, d in enumerate(delta, start=1):
            total = total + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
        return F.degrees(total)

    plane = F.struct(((north - F.lit(false_northing)) / F.lit(radius)).alias("xi"), ((east - F.lit(false_easting)) / F.lit(radius)).alias("eta"))
    found = _let(_let(plane, sphere), lambda p: F.struct(
        (F.lit(lon0) + F.degrees(F.atan2(F.sinh(p["eta"]), F.cos(p["xi"])))).alias("lon"),
        _let(F.atan2(F.sin(p["xi"]), F.hypot(F.sinh(p["eta"]), F.cos(p["xi"]))), latitude).alias("lat")))
    return found["lon"], found["lat"]


def utm_zone(epsg: int) -> tuple[float, float]:
    """(central meridian, false northing) of a WGS 84 UTM EPSG code."""
    if 32601 <= epsg <= 32660:
        zone, fn = epsg - 32600, 0.0
    elif 32701 <= epsg <= 32760:
        zone, fn = epsg - 32700, UTM_FALSE_NORTHING_SOUTH
    else:
        raise ValueError(f"EPSG {epsg} is not a WGS 84 UTM zone")
    return zone * 6 - 183.0, fn


def reproject_xy(x: Column, y: Column, source: int, target: int, strict: bool = False) -> tuple[Column, Column]:
    """Reproject coordinates between any two of the supported systems, by way of longitude and latitude.

    What lies outside the target's range gives null, or fails if ``strict``.
    """
    if source == target:
        return x, y
    if source == 3857:
        x, y = inverse_web_mercator(x, y)
    elif source != 4326:
        lon0, fn = utm_zone(source)
        x, y = inverse_transverse_mercator(x, y, lon0, false_northing=fn)
    if target == 4326:
        return x, y
    if target == 3857:
        return web_mercator(x, y, strict)
    lon0, fn = utm_zone(target)
    ok = (F.abs(y) <= 90) & (F.abs(x) <= 180)
    e, n = transverse_mercator(x, y, lon0, false_northing=fn)
    return _guard(ok, e, strict), _guard(ok, n, strict)


def reproject_geometry(g: Column | str, source: int, target: int, strict: bool = False, flipped: bool = False) -> Column:
    """A geometry with every vertex reprojected; null if one lies outside the target's range.

    ``flipped`` says that the source stores latitude before longitude (or y before x).
    """
    g = F.col(g) if isinstance(g, str) else g
    one, two = (1, 0) if flipped else (0, 1)
    parts = F.transform(g["parts"], lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: _let(F.struct(v[one].alias("x"), v[two].alias("y")), lambda q: F.array(*reproject_xy(q["x"], q["y"], source, target, strict))))))
    mapped = _let(parts, lambda ps: F.when(F.forall(F.flatten(F.flatten(ps)), lambda v: v[0].isNotNull() & v[1].isNotNull()), ps))
    return F.when(mapped.isNotNull(), F.struct(g["kind"].alias("kind"), mapped.alias("parts")))


def epsg_of(prj: Column) -> Column:
    """The EPSG code that the text of a ``.prj`` file stands for: longitude/latitude if there is none, null if it isn't supported."""
    zone = F.regexp_extract(prj, r"^\s*PROJCS\[\"WGS_1984_UTM_Zone_([0-9]{1,2})([NS])\"", 1).try_cast("int")
    south = F.regexp_extract(prj, r"^\s*PROJCS\[\"WGS_1984_UTM_Zone_[0-9]{1,2}([NS])\"", 1) == "S"
    return F.when(prj.isNull() | F.ltrim(prj).startswith("GEOGCS"), 4326) \
        .when(F.ltrim(prj).startswith('PROJCS["WGS_1984_Web_Mercator_Auxiliary_Sphere"'), 3857) \
        .when(zone.between(1, 60), F.when(south, 32700).otherwise(32600) + zone)
