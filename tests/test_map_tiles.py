"""Picture tiles: pixels worked out by hand, and the picture files read back."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tidewater.functions.geometry import with_wkt_geometry
from tidewater.operators.map_tiles import HALF, draw_tiles, enclosed, touched
from tidewater.plans.features import feature_map_tiles
from tidewater.sinks.images import png


def decoded(image: bytes) -> np.ndarray:
    """The pixels of an unfiltered picture with four bytes each."""
    width, height = struct.unpack(">II", image[16:24])
    size = struct.unpack(">I", image[33:37])[0]
    return np.frombuffer(zlib.decompress(image[41:41 + size]), np.uint8).reshape(height, -1)[:, 1:].reshape(height, width, 4)


def test_png_round_trip():
    pixels = np.random.default_rng(1).integers(0, 256, (5, 7, 4), np.uint8)
    assert (decoded(png(pixels)) == pixels).all()


def test_lines_touch_every_pixel_that_they_cross():
    def pixels(*points):
        return [tuple(map(int, p)) for p in np.argwhere(touched(np.array(points, float), 0, 0, 4, 4))]

    assert pixels((1.5, 2.5)) == [(2, 1)]
    assert pixels((1, 2)) == [(2, 1)]
    assert pixels((0.5, 0.5), (3.5, 0.5)) == [(0, 0), (0, 1), (0, 2), (0, 3)]
    assert pixels((2.5, 3.5), (2.5, 1.5)) == [(1, 2), (2, 2), (3, 2)]
    assert pixels((0.5, 0.9), (1.5, 1.2)) == [(0, 0), (1, 0), (1, 1)]
    assert pixels((-5, 0.5), (9, 0.5), (9, 9)) == [(0, 0), (0, 1), (0, 2), (0, 3)]


def test_rings_enclose_centres():
    ring = np.array([(0.6, 0.2), (3.4, 0.2), (3.4, 2.6), (0.6, 2.6), (0.6, 0.2)])
    assert np.argwhere(enclosed(ring, 0, 0, 4, 4)).tolist() == [[0, 1], [0, 2], [1, 1], [1, 2], [2, 1], [2, 2]]
    assert np.argwhere(enclosed(ring, 1, 2, 2, 2)).tolist() == [[0, 0], [1, 0]]


def test_shapes_on_tiles(spark):
    """Shapes given in pixels of zoom 1, whose four tiles meet at (256, 256)."""
    def metres(x, y):
        return f"{x / 256 * HALF - HALF!r} {HALF - y / 256 * HALF!r}"

    def wkt(kind, *points):
        return f"{kind} (" + ", ".join(metres(*p) for p in points) + ")"

    square = [(250.5, 10.5), (260.5, 10.5), (260.5, 20.5), (250.5, 20.5), (250.5, 10.5)]
    hole = [(252.5, 12.5), (258.5, 12.5), (258.5, 18.5), (252.5, 18.5), (252.5, 12.5)]
    polygon = "POLYGON ((" + "), (".join(", ".join(metres(*p) for p in r) for r in (square, hole)) + "))"
    rows = [(wkt("POINT", (3.5, 300.5)),), (wkt("LINESTRING", (1.5, 300.5), (4.5, 300.5)),), (polygon,), (None,)]
    shapes = with_wkt_geometry(spark.createDataFrame(rows, "wkt string"))
    got = {(r.tile_x, r.tile_y): r for r in draw_tiles(shapes, range(1, 2)).collect()}
    assert set(got) == {(0, 1), (0, 0), (1, 0)}
    assert (got[0, 1].features, got[0, 1].drawn) == (2, [44 * 256 + x for x in range(1, 5)])

    # The hole reaches from pixel 252 to 258; what lies wholly inside it stays free.
    filled = {(y, x) for y in range(10, 21) for x in range(250, 261)} - {(y, x) for y in range(13, 18) for x in range(253, 258)}
    found = {(p // 256, p % 256 + 256 * t) for t in (0, 1) for p in got[t, 0].drawn}
    assert found == filled and got[0, 0].features == got[1, 0].features == 1
    image = decoded(got[0, 0].image)
    assert np.flatnonzero(image[..., 3].ravel()).tolist() == got[0, 0].drawn and set(map(tuple, image.reshape(-1, 4))) == {(0, 0, 0, 0), (255, 0, 0, 255)}


def test_tiles_of_the_feature_layer(spark, small_dir, scratch):
    tiles = feature_map_tiles(spark, small_dir, out=scratch).collect()
    top = [t for t in tiles if t.zoom == 0]
    assert len(top) == 1 and top[0].drawn == sorted(set(top[0].drawn))
    for t in tiles[:50]:
        with open(f"{scratch}/{t.zoom}/{t.tile_x}/{t.tile_y}.png", "rb") as f:
            assert f.read() == t.image
