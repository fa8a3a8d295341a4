"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of every ``window`` consecutive grams of ``length`` bytes, the one with the least hash is kept, the
rightmost among equals, along with its position. So two texts that share a passage of
``window + length - 1`` bytes always share a print, and no shorter match than ``length`` bytes
counts. Each text is worked through on its own, so nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from tidewater.llm.texts import byte_symbols, chunks, ranges, spans_hashed

LOW = np.uint64(0xFFFFFFFF)
#: Hexadecimal digits of a print: eight for the hash, eight for the position.
DIGITS = 16
#: Bytes of text worked on at a time: few enough for the processor's cache.
CACHED_BYTES = 1 << 17


def fingerprint(text: Column, length: int = 16, window: int = 48) -> Column:
    """The fingerprint of a text: its prints in order, 16 hexadecimal digits each.

    The first eight digits are the hash of a gram, the last eight its first byte, from 0. Texts are
    compared as they are; bring case and white space into one form beforehand if they don't matter.
    A text of at least one byte has a print: one shorter than a gram is a gram as a whole, and one
    with fewer grams than a window makes one window. Null and empty texts have the empty fingerprint.
    """
    if length < 1 or window < 1:
        raise ValueError("length and window have to be at least 1")

    def printed(texts: pa.Array) -> pa.Array:
        found = []
        for c in chunks([pa.RecordBatch.from_arrays([pa.array(np.arange(len(texts))), texts], ["id", "text"])], CACHED_BYTES):
            count, prints = winnowed(c.data, c.bounds, length, window)
            digits, ends = prints.astype(">u8").tobytes().hex().encode(), np.append(0, np.cumsum(count)) * DIGITS
            found.append(pa.StringArray.from_buffers(len(count), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(digits)))
        return pa.concat_arrays(found) if found else pa.array([], pa.string())

    return F.arrow_udf(printed, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints have in common, from 0 to 1: shared hashes among all distinct ones.

    Positions don't matter. Two empty fingerprints are alike (1), an empty and another one aren't
    (0). Null counts as empty.
    """
    a, b = (F.array_distinct(F.regexp_extract_all(F.coalesce(p, F.lit("")), F.lit("(.{8}).{8}"), 1)) for p in (one, other))
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(1.0))


def winnowed(data: np.ndarray, bounds: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For the texts ``data[bounds[i]:bounds[i + 1]]``: how many prints each has, and all prints in order."""
    sizes = np.diff(bounds)
    grams = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), grams)
    if not len(text):
        return grams, np.zeros(0, np.uint64)
    starts = ranges(bounds[:-1], grams)
    hashes = spans_hashed(byte_symbols(data), starts, np.minimum(starts + length, bounds[text + 1])) >> np.uint64(32)
    # The least value is the least hash, and among equal ones the one furthest to the right.
    values = hashes << np.uint64(32) | LOW - (starts - bounds[text]).astype(np.uint64)

    first = np.cumsum(grams) - grams
    windows = np.where(grams > 0, np.maximum(grams - window + 1, 1), 0)
    at, of = ranges(first, windows), np.repeat(np.arange(len(sizes)), windows)
    least, span = values, 1
    while 2 * span <= window:
        least = np.minimum(least, np.append(least[span:], np.full(min(span, len(least)), ~np.uint64(0)))[:len(least)])
        span *= 2
    chosen = np.minimum(least[at], least[np.minimum(at + window - span, len(least) - 1)])
    full = grams > 0
    short = full & (grams < window)
    chosen[short[of]] = np.minimum.reduceat(values, first[full])[short[full]]

    fresh = np.append(True, (chosen[1:] != chosen[:-1]) | (of[1:] != of[:-1]))
    chosen, of = chosen[fresh], of[fresh]
    return np.bincount(of, minlength=len(sizes)), chosen & ~LOW | LOW - (chosen & LOW)
