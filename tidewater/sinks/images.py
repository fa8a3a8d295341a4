"""Pictures: PNG encoding on the executors, and one file per picture."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def png(pixels: np.ndarray) -> bytes:
    """An image of shape (height, width, 4), red, green, blue and alpha as bytes, as a PNG file."""
    height, width, _ = pixels.shape
    lines = np.zeros((height, 1 + 4 * width), np.uint8)  # the first byte of a line says that it isn't filtered
    lines[:, 1:] = pixels.reshape(height, -1)

    def part(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    head = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + part(b"IHDR", head) + part(b"IDAT", zlib.compress(lines.tobytes())) + part(b"IEND", b"")


def with_png(tiles: DataFrame, pixels: str = "pixels", size: int = 64, out: str = "image") -> DataFrame:
    """Add the PNG file of each square tile, given as ``size * size`` signed 32-bit ARGB values by row."""
    columns = [c for c in tiles.columns if c != out]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            argb = b[pixels].flatten().to_numpy().astype(">i4").view(np.uint8).reshape(-1, size, size, 4)
            images = pa.array([png(tile[..., [1, 2, 3, 0]]) for tile in argb], pa.binary())
            yield pa.RecordBatch.from_arrays([*(b[c] for c in columns), images], [*columns, out])

    plain = tiles.select(columns)
    return plain.mapInArrow(encode, plain.withColumn(out, F.lit(None).cast("binary")).schema)


def write_images(images: DataFrame, folder: str, name: str, image: str = "image") -> int:
    """Write each row's picture to ``folder``/``name`` and return how many there were.

    Executors write the files themselves. A repeated task writes the same files again, so a lost
    executor leaves no other result. ``folder`` is a path or address that Arrow can write to.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        made = set()
        for b in batches:
            for path, body in zip(b[0].to_pylist(), b[1].to_pylist()):
                target = f"{root}/{path}"
                if (parent := target.rpartition("/")[0]) not in made:
                    files.create_dir(parent, recursive=True)
                    made.add(parent)
                with files.open_output_stream(target) as f:
                    f.write(body)
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"])

    return images.select(name, image).mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0
