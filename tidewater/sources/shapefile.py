"""Shapefile source: folders of shapefiles decoded on the executors.

A shapefile is several files that differ only in their extension: ``.shp`` holds the shapes,
``.dbf`` the attributes and ``.prj`` the coordinate system. Spark brings the files of each one
together, cuts the shapes into pieces of about a megabyte and deals the pieces out again, so one
large file keeps many tasks busy. A file that is damaged anywhere is reported as a whole.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize

PIECE_BYTES = 1 << 20
_PIECE = "layer string, prj string, problem string, first int, shapes binary, fields binary, records binary"
_RECORD = ("layer string, prj string, record int, geometry struct<kind:string, parts:array<array<array<array<double>>>>>, "
           "stored array<int>, attributes map<string,string>, fields array<struct<name:string, type:string, decimals:int>>")
_PARTS = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
_ARROW = pa.schema([
    ("layer", pa.string()), ("prj", pa.string()), ("record", pa.int32()), ("geometry", pa.struct([("kind", pa.string()), ("parts", _PARTS)])),
    ("stored", pa.list_(pa.int32())), ("attributes", pa.map_(pa.string(), pa.string())),
    ("fields", pa.list_(pa.struct([("name", pa.string()), ("type", pa.string()), ("decimals", pa.int32())])))])
#: Bytes of a point in each shape type (x and y, then perhaps z and a measure), for points and for all others.
_SINGLE = {1: 16, 11: 32, 21: 24}
_MULTI = {3, 5, 8, 13, 15, 18, 23, 25, 28}


class Layers(NamedTuple):
    """Shape records of all sound shapefiles, and one row (layer, problem) for each other one."""

    records: DataFrame
    broken: DataFrame


def _problem(body: bytes) -> str | None:
    """What is wrong with the content of one shape record, if anything."""
    if len(body) < 4:
        return "a record without a shape type"
    kind = struct.unpack_from("<i", body)[0]
    if kind == 0:
        return None
    if kind in _SINGLE:
        return None if len(body) >= 4 + _SINGLE[kind] else "a point cut short"
    if kind not in _MULTI:
        return f"unknown shape type {kind}"
    if kind % 10 == 8:
        need = 40 + 16 * struct.unpack_from("<i", body, 36)[0] if len(body) >= 40 else 40
    else:
        parts, points = struct.unpack_from("<2i", body, 36) if len(body) >= 44 else (0, 0)
        starts = struct.unpack_from(f"<{parts}i", body, 44) if 0 < parts and len(body) >= 44 + 4 * parts else ()
        if not starts or starts[0] != 0 or any(a >= b for a, b in zip(starts, (*starts[1:], points))):
            return "a shape with wrong parts"
        need = 44 + 4 * parts + 16 * points
    return None if len(body) >= need else "a shape cut short"


def shape_pieces(shp: bytes | None, size: int = PIECE_BYTES) -> list[tuple[int, int, int, int]]:
    """First record, number of records, first byte and end of each piece of a ``.shp`` file; fails if it is damaged."""
    if shp is None:
        raise ValueError("no shp file")
    if len(shp) < 100 or struct.unpack_from(">i", shp)[0] != 9994:
        raise ValueError("no shapefile header")
    if 2 * struct.unpack_from(">i", shp, 24)[0] != len(shp):
        raise ValueError("length differs from the one in the header")
    pieces, start, first, number, at = [], 100, 0, 0, 100
    while at < len(shp):
        end = at + 8 + 2 * struct.unpack_from(">i", shp, at + 4)[0] if at + 8 <= len(shp) else len(shp) + 1
        problem = "a record beyond the end" if end > len(shp) else _problem(shp[at + 8:end])
        if problem:
            raise ValueError(problem)
        at, number = end, number + 1
        if at - start >= size:
            pieces.append((first, number - first, start, at))
            start, first = at, number
    return pieces + ([(first, number - first, start, at)] if at > start else [])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shapefile in pieces, with the attribute records that belong to them."""
    def row(*values) -> pa.RecordBatch:
        kinds = (pa.string(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], [f.split()[0] for f in _PIECE.split(", ")])

    for batch in batches:
        for layer, shp, dbf, prj in zip(*(c.to_pylist() for c in batch.columns)):
            prj = prj.decode("utf-8", "replace") if prj is not None else None
            try:
                header, length = struct.unpack_from("<HH", dbf, 8) if dbf else (0, 0)
                if dbf and len(dbf) < header + length * struct.unpack_from("<I", dbf, 4)[0]:
                    raise ValueError("dbf file cut short")
                pieces = shape_pieces(shp)
            except (ValueError, struct.error) as e:
                yield row(layer, prj, str(e), None, None, None, None)
                continue
            for first, count, a, b in pieces:
                own = dbf[header + first * length:header + (first + count) * length] if dbf else None
                yield row(layer, prj, None, first, shp[a:b], dbf[:header] if dbf else None, own)


def _inside(x: float, y: float, ring: list[list[float]]) -> bool:
    odd = False
    for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
        if (y0 > y) != (y1 > y) and x < (x1 - x0) * (y - y0) / (y1 - y0) + x0:
            odd = not odd
    return odd


def polygons(rings: list[list[list[float]]]) -> tuple[list[list[int]], list[list[list[list[float]]]]]:
    """Rings as polygons, and the place of each ring in the file: clockwise rings are shells, the others holes.

    A hole belongs to the smallest shell around it, wherever it is stored; one without a shell is a
    polygon of its own.
    """
    turn = [sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(r, r[1:])) for r in rings]
    shells = [i for i, t in enumerate(turn) if t <= 0] or [0]
    members = {i: [i] for i in shells}
    for i, ring in enumerate(rings):
        if i not in members or i not in shells:
            around = [s for s in shells if any(_inside(x, y, rings[s]) for x, y in ring)]
            members.setdefault(min(around, key=lambda s: abs(turn[s]), default=i), []).append(i)
    return list(members.values()), [[rings[i] for i in own] for own in members.values()]


def decode_shape(body: bytes) -> tuple[str, list, list[int]] | None:
    """Kind, parts and the stored place of each ring of one shape, in two dimensions; None for a null shape."""
    kind = struct.unpack_from("<i", body)[0] % 10
    if kind == 0:
        return None
    if kind == 1:
        return "Point", [[[list(struct.unpack_from("<2d", body, 4))]]], [0]

    def points(at: int, n: int) -> list[list[float]]:
        values = struct.unpack_from(f"<{2 * n}d", body, at)
        return [list(p) for p in zip(values[::2], values[1::2])]

    if kind == 8:
        found = points(40, struct.unpack_from("<i", body, 36)[0])
        return "MultiPoint", [[[p]] for p in found], list(range(len(found)))
    n_parts, n_points = struct.unpack_from("<2i", body, 36)
    starts, found = struct.unpack_from(f"<{n_parts}i", body, 44), points(44 + 4 * n_parts, n_points)
    rings = [found[a:b] for a, b in zip(starts, (*starts[1:], n_points))]
    if kind == 3:
        return "MultiLineString" if len(rings) > 1 else "LineString", [[r] for r in rings], list(range(len(rings)))
    members, parts = polygons(rings)
    return "MultiPolygon" if len(parts) > 1 else "Polygon", parts, [i for own in members for i in own]


def decode_attributes(fields: bytes | None, records: bytes | None) -> tuple[list[dict], list[dict | None]]:
    """Field descriptions and the records of a ``.dbf`` file, as text; blank is None, and so is a deleted record."""
    if not fields:
        return [], []
    found, at = [], 32
    while at < len(fields) and fields[at] != 0x0D:
        name = fields[at:at + 11].split(b"\x00")[0].decode("utf-8", "replace")
        found.append((name, chr(fields[at + 11]), fields[at + 16], fields[at + 17]))
        at += 32
    out, length = [], struct.unpack_from("<H", fields, 10)[0]
    for start in range(0, len(records or b"") - length + 1, length):
        at, values = start + 1, {}
        for name, kind, size, _ in found:
            text = records[at:at + size].decode("utf-8", "replace").strip(" \x00" if kind != "C" else "\x00").rstrip()
            values[name.lower()] = text or None
            at += size
        out.append(None if records[start:start + 1] == b"*" else values)
    return [{"name": n.lower(), "type": t, "decimals": d} for n, t, _, d in found], out


def _decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in batch.to_pylist():
            fields, records = decode_attributes(piece["fields"], piece["records"])
            rows, at, shapes = [], 0, piece["shapes"]
            while at < len(shapes):
                number, words = struct.unpack_from(">2i", shapes, at)
                place = len(rows)
                shape = decode_shape(shapes[at + 8:at + 8 + 2 * words])
                rows.append(((records[place] if place < len(records) else {}), {
                    "layer": piece["layer"], "prj": piece["prj"], "record": piece["first"] + place + 1,
                    "geometry": shape and {"kind": shape[0], "parts": shape[1]}, "stored": shape and shape[2], "fields": fields}))
                at += 8 + 2 * words
            yield pa.RecordBatch.from_pylist([{**row, "attributes": list(own.items())} for own, row in rows if own is not None], _ARROW)


def read_layers(files: DataFrame) -> Layers:
    """The shape records in a table of files (``path``, ``content``).

    Extensions may be in any case. Each record has its ``layer`` (the path without the extension),
    its number ``record`` in the file from 1, its ``geometry`` (null for a null shape; without z and
    measures), ``stored`` (the place in the file of each ring, in the geometry's order), the text of
    ``prj``, and its attributes as text. A shapefile without ``.dbf`` has no attributes; a record
    that is marked as deleted there is left out. A layer is broken if its ``.shp`` is missing, cut
    short or malformed, or its ``.dbf`` cut short.
    """
    extension = F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))
    parts = files.select(F.regexp_replace("path", r"\.[^./]*$", "").alias("layer"), extension.alias("extension"), "content") \
        .where(F.col("extension").isin("shp", "shx", "dbf", "prj"))
    whole = parts.groupBy("layer").agg(*(F.max(F.when(F.col("extension") == e, F.col("content"))).alias(e) for e in ("shp", "dbf", "prj")))
    pieces = materialize(whole.mapInArrow(_cut, _PIECE))
    sound = pieces.where("problem is null")
    many = max(1, min(sound.count(), int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return Layers(sound.repartition(many).mapInArrow(_decoded, _RECORD), pieces.where("problem is not null").select("layer", "problem"))


def _column(name: str, kinds: set[tuple[str, bool]]) -> Column:
    """An attribute under one type that holds the values of all layers that have it."""
    raw = F.try_element_at("attributes", F.lit(name))
    letters = {k for k, _ in kinds}
    if letters <= {"N", "F"}:
        return raw.try_cast("double" if "F" in letters or any(d for _, d in kinds) else "bigint")
    if letters == {"D"}:
        return F.try_to_date(raw, "yyyyMMdd")
    if letters == {"L"}:
        return F.when(F.upper(raw).isin("T", "Y"), True).when(F.upper(raw).isin("F", "N"), False)
    return raw


def typed_attributes(records: DataFrame) -> DataFrame:
    """The records with one typed column for each attribute instead of the map.

    Names are in lower case, so layers that write one differently share a column. Its type follows
    the field descriptions of all layers: whole numbers, decimals, dates, truth values, or text
    where they disagree. An attribute named like another column gets ``_attribute`` behind its name.
    """
    records = materialize(records)
    kinds: dict[str, set[tuple[str, bool]]] = {}
    for f in records.select(F.explode("fields").alias("f")).select("f.*").distinct().collect():
        kinds.setdefault(f["name"], set()).add((f["type"], f["decimals"] > 0))
    kept = [c for c in records.columns if c not in ("attributes", "fields")]
    return records.select(*kept, *(_column(n, k).alias(f"{n}_attribute" if n in kept else n) for n, k in sorted(kinds.items())))


def read_shapefiles(spark: SparkSession, path: str) -> Layers:
    """All shapefiles in a folder and those below it, with typed attributes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    found = read_layers(files)
    return Layers(typed_attributes(found.records), found.broken)
