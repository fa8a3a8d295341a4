"""Picture tiles of a web map, drawn on the executors at every zoom level.

A task draws its own shapes tile by tile into bitmaps and joins those of one tile before they are
shuffled, so a tile that every shape touches costs one bitmap for each task. Long or wide shapes are
drawn in blocks of a few tiles, which bounds the memory whatever their size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.sinks.images import png

SIDE = 256
#: Half the width of the map's square, in Web Mercator metres.
HALF = 6378137 * math.pi
#: Tiles next to each other that are drawn at a time.
BLOCK = 16
#: Bitmaps that a task holds before it hands them on.
HELD = 1024
_KEY = ["zoom", "tile_x", "tile_y"]
_RED = np.array([255, 0, 0, 255], np.uint8)

Part = tuple[bool, list[np.ndarray]]


def touched(ring: np.ndarray, top: int, left: int, height: int, width: int) -> np.ndarray:
    """The pixels of a window that hold any place on a line of vertices (x, y), given in pixels.

    A pixel includes its upper and left edges.
    """
    a, b = (ring[:-1], ring[1:]) if len(ring) > 1 else (ring, ring)
    a, b = np.where((a[:, 1] <= b[:, 1])[:, None], a, b), np.where((a[:, 1] <= b[:, 1])[:, None], b, a)
    first = np.maximum(np.floor(a[:, 1]), top).astype(np.int64)
    rows = np.maximum(np.minimum(np.floor(b[:, 1]), top + height - 1).astype(np.int64) - first + 1, 0)
    edge = np.repeat(np.arange(len(a)), rows)
    row = np.arange(len(edge)) - np.repeat(np.cumsum(rows) - rows, rows) + first[edge]
    a, b = a[edge], b[edge]
    rise = b[:, 1] - a[:, 1]
    slope = np.divide(b[:, 0] - a[:, 0], rise, out=np.zeros(len(a)), where=rise > 0)
    # Where the edge enters and leaves each row of pixels; its own ends are taken as they are.
    enters = np.where(a[:, 1] >= row, a[:, 0], a[:, 0] + (row - a[:, 1]) * slope)
    leaves = np.where(b[:, 1] <= row + 1, b[:, 0], a[:, 0] + (row + 1 - a[:, 1]) * slope)
    low = np.floor(np.minimum(enters, leaves)).astype(np.int64) - left
    high = np.floor(np.maximum(enters, leaves)).astype(np.int64) - left
    seen = (high >= 0) & (low < width)
    steps = np.zeros((height, width + 1), np.int32)
    np.add.at(steps, (row[seen] - top, np.maximum(low[seen], 0)), 1)
    np.add.at(steps, (row[seen] - top, np.minimum(high[seen] + 1, width)), -1)
    return np.cumsum(steps[:, :-1], 1) > 0


def enclosed(ring: np.ndarray, top: int, left: int, height: int, width: int) -> np.ndarray:
    """The pixels of a window whose centre a closed ring surrounds, by the even-odd rule."""
    a, b = ring[:-1], ring[1:]
    low, high = np.minimum(a[:, 1], b[:, 1]), np.maximum(a[:, 1], b[:, 1])
    first = np.maximum(np.ceil(low - 0.5), top).astype(np.int64)
    rows = np.maximum(np.minimum(np.ceil(high - 0.5), top + height).astype(np.int64) - first, 0)
    edge = np.repeat(np.arange(len(a)), rows)
    row = np.arange(len(edge)) - np.repeat(np.cumsum(rows) - rows, rows) + first[edge]
    a, b = a[edge], b[edge]
    x = a[:, 0] + (row + 0.5 - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1])
    turns = np.zeros((height, width + 1), np.int32)
    np.add.at(turns, (row - top, np.clip(np.ceil(x - 0.5).astype(np.int64) - left, 0, width)), 1)
    return np.cumsum(turns[:, :-1], 1) % 2 == 1


def _drawn(parts: list[Part], zoom: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(tile_x, tile_y, pixels) of each tile that a shape touches; pixels count from the top left."""
    size = SIDE << zoom
    scaled = [(filled, [ring * size for ring in rings]) for filled, rings in parts]
    # A hole may leave its shell in a faulty polygon, so all rings count for the box.
    boxes = [(np.floor(np.min([r.min(0) for r in rings], 0)), np.floor(np.max([r.max(0) for r in rings], 0))) for _, rings in scaled]
    low = np.maximum(np.min([b[0] for b in boxes], 0), 0).astype(np.int64)
    high = np.minimum(np.max([b[1] for b in boxes], 0), size - 1).astype(np.int64)
    for ty in range(low[1] // SIDE, high[1] // SIDE + 1):
        top, bottom = max(low[1], ty * SIDE), min(high[1], ty * SIDE + SIDE - 1)
        for tx in range(low[0] // SIDE, high[0] // SIDE + 1, BLOCK):
            left, right = max(low[0], tx * SIDE), min(high[0], (tx + BLOCK) * SIDE - 1)
            window = top, left, bottom - top + 1, right - left + 1
            pixels = np.zeros(window[2:], bool)
            for (filled, rings), (least, most) in zip(scaled, boxes):
                if least[0] > right or most[0] < left or least[1] > bottom or most[1] < top:
                    continue
                if filled:
                    inside = enclosed(rings[0], *window)
                    for hole in rings[1:]:
                        inside &= ~enclosed(hole, *window)
                    pixels |= inside
                for ring in rings:
                    pixels |= touched(ring, *window)
            y, x = np.nonzero(pixels)
            x += left
            places = (y + top - ty * SIDE) * SIDE + x % SIDE
            for own in np.unique(x // SIDE):
                yield int(own), ty, places[x // SIDE == own]


def draw_tiles(shapes: DataFrame, zooms: range, geom: str = "geometry") -> DataFrame:
    """Draw shapes in Web Mercator metres on the tiles of a web map.

    Returns one row per tile that holds a drawn pixel: zoom, tile_x (from the west), tile_y (from the
    north), features (shapes drawing in it), drawn (its drawn pixels in ascending order, as
    ``row * 256 + column``) and image (a PNG file, drawn pixels red, others transparent). A shape
    draws every pixel that holds any place on it, polygons are filled except for holes. Null
    geometries and what lies outside the map's square draw nothing.
    """
    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int, int], list] = {}

        def handed() -> pa.RecordBatch:
            keys = [pa.array(k, pa.int32()) for k in zip(*held)]
            counts, maps = pa.array([n for n, _ in held.values()]), pa.array([np.packbits(m).tobytes() for _, m in held.values()])
            return pa.RecordBatch.from_arrays([*keys, counts, maps], [*_KEY, "features", "bits"])

        for b in batches:
            for kind, parts in zip(b[0].to_pylist(), b[1].to_pylist()):
                flat = [(kind.endswith("Polygon"), [(np.array(ring) * (1, -1) + HALF) / (2 * HALF) for ring in part]) for part in parts]
                for zoom in zooms:
                    for x, y, places in _drawn(flat, zoom):
                        tile = held.setdefault((zoom, x, y), [0, np.zeros(SIDE * SIDE, bool)])
                        tile[0] += 1
                        tile[1][places] = True
                        if len(held) == HELD:
                            yield handed()
                            held.clear()
        if held:
            yield handed()

    given = shapes.where(shapes[geom].isNotNull()).select(f"{geom}.kind", f"{geom}.parts")
    return given.mapInArrow(draw, "zoom int, tile_x int, tile_y int, features long, bits binary") \
        .repartition(*_KEY).sortWithinPartitions(*_KEY) \
        .mapInArrow(_pictures, "zoom int, tile_x int, tile_y int, features long, drawn array<int>, image binary")


def _pictures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the bitmaps of each tile, which follow each other, into its picture."""
    def picture(key: tuple, features: int, bits: np.ndarray) -> pa.RecordBatch:
        seen = np.unpackbits(bits).astype(bool)
        pixels = np.zeros((SIDE, SIDE, 4), np.uint8)
        pixels.reshape(-1, 4)[seen] = _RED
        columns = [*(pa.array([k], pa.int32()) for k in key), pa.array([features], pa.int64()),
                   pa.array([np.flatnonzero(seen)], pa.list_(pa.int32())), pa.array([png(pixels)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, [*_KEY, "features", "drawn", "image"])

    last, features, bits = None, 0, None
    for b in batches:
        for *key, n, body in zip(*(c.to_pylist() for c in b.columns)):
            own = np.frombuffer(body, np.uint8)
            if key == last:
                features, bits = features + n, bits | own
                continue
            if last:
                yield picture(last, features, bits)
            last, features, bits = key, n, own
    if last:
        yield picture(last, features, bits)
