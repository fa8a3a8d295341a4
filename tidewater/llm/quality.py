"""A text quality classifier: kernel ridge regression on document statistics, calibrated.

Random Fourier features approximate a Gaussian kernel over some twenty statistics of a text. Each
partition sums its part of the normal equations, Spark adds the parts up, and the driver solves one
small system. Isotonic regression on labels that the fit did not see turns values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.texts import NOT_SPACE, Chunk, byte_symbols, byte_table, chunks, spans_hashed, words

FEATURES = 384
RIDGE = 1.0
#: Steps between the values that calibration tells apart.
STEPS = 500
_SENTENCE = byte_table(*(range(ord(c), ord(c) + 1) for c in ".,;:!?'\"-"))
_CLASSES = {
    "letter": byte_table(range(0x61, 0x7B), range(0x80, 0x100)), "upper": byte_table(range(0x41, 0x5B)), "digit": byte_table(range(0x30, 0x3A)),
    "space": ~NOT_SPACE, "line": byte_table(range(0x0A, 0x0B)), "sentence": _SENTENCE,
    "sign": byte_table(range(0x21, 0x7F)) & ~byte_table(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B)) & ~_SENTENCE, "control": byte_table(range(0, 9), range(0x7F, 0x80)),
}


class Model(NamedTuple):
    """What scoring needs: the statistics' scale, the ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]


def statistics(chunk: Chunk) -> np.ndarray:
    """One row of statistics for each document; an empty text has zeros."""
    n, size = len(chunk.ids), np.maximum(np.diff(chunk.bounds), 1)
    shares = []
    for table in _CLASSES.values():
        shares.append(np.diff(np.append(0, np.cumsum(table[chunk.data], dtype=np.int32))[chunk.bounds]) / size)
    found = words(chunk, NOT_SPACE)
    count = np.diff(found.bounds)
    doc = np.repeat(np.arange(n), count)
    some = np.maximum(count, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc, values, n) / some

    length = (found.ends - found.starts).astype(float)
    average = mean(length)
    one = spans_hashed(byte_symbols(chunk.data), found.starts, found.ends)
    follows = np.append(False, doc[1:] == doc[:-1]) if len(doc) else np.zeros(0, bool)
    again = follows & np.append(False, one[1:] == one[:-1]) if len(doc) else follows

    def distinct(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        marked = np.unique(of.astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24))
        return np.bincount((marked >> np.uint64(40)).astype(np.int64), minlength=n)

    pair = np.flatnonzero(follows)
    last = chunk.data[found.ends - 1] if len(doc) else np.zeros(0, np.uint8)
    alone = length == 1
    return np.column_stack([
        *shares, np.log1p(count), average, np.sqrt(np.maximum(mean(length ** 2) - average ** 2, 0)), np.minimum(mean(length ** 3) ** (1 / 3), 100),
        mean(again), distinct(one, doc) / some, distinct(one[pair] * np.uint64(3) + one[pair - 1], doc[pair]) / some,
        mean(_CLASSES["sign"][last]), mean(alone & _CLASSES["sign"][last]), mean(_SENTENCE[last]), mean(length > 20),
    ])


def _signals(rows: np.ndarray, model: Model) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    rng = np.random.default_rng(rows.shape[1])
    width = np.sqrt(rows.shape[1])
    directions, phase = rng.standard_normal((rows.shape[1], FEATURES)) / width, rng.uniform(0, 2 * np.pi, FEATURES)
    rows = np.clip((rows - model.mean) / model.scale, -6, 6)
    return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(rows @ directions + phase), np.ones(len(rows))])


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for c in chunks(batches):
        rows = statistics(c)
        yield pa.RecordBatch.from_arrays([pa.array(c.ids), _lists(rows)], ["id", "stats"])


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Model:
    """Learn from the labelled documents; 1 marks a good text.

    Three quarters of the labels fit the weights, the rest the calibration. Rows without an id or a
    label teach nothing. Without any labels every text scores 0.5.
    """
    known = labels.select(labels[id_column].cast("long").alias("id"), labels[label_column].cast("double").alias("label")).where("id is not null and label is not null")
    stats = docs.select(docs[id_column].cast("long"), docs[text_column]).mapInArrow(_statistics, "id long, stats array<double>")
    rows = stats.join(known, "id").withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(4))).select("stats", "label", "fold").checkpoint()

    width = len(statistics(Chunk(np.zeros(1, np.int64), np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0])
    sums = rows.agg(F.count("*"), *(f(F.col("stats")[i]) for i in range(width) for f in (F.avg, F.stddev_pop))).first()
    if not sums[0]:
        return Model(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), (np.zeros(1), np.full(1, 0.5)))
    moments = np.array(sums[1:]).reshape(width, 2)
    model = Model(moments[:, 0], np.maximum(moments[:, 1], 1e-6), np.zeros(FEATURES + 1), (np.zeros(1), np.zeros(1)))

    summed = rows.where("fold > 0").mapInArrow(partial(_equations, model=model), "line int, terms array<double>")
    lines = summed.repartition("line").groupBy("line").applyInArrow(_added, "line int, terms array<double>").toArrow().sort_by("line")
    if lines.num_rows:
        system = _matrix(lines["terms"].combine_chunks())
        ridge = np.diag(np.append(np.full(FEATURES, RIDGE), 1e-9))
        model = model._replace(weights=np.linalg.solve(system[:, :-1] + ridge, system[:, -1]))
    steps = rows.where("fold = 0").mapInArrow(partial(_steps, model=model), "step int, label double") \
        .groupBy("step").agg(F.count("*").alias("n"), F.avg("label").alias("share")).orderBy("step").collect()
    return model._replace(curve=isotonic(np.array([r.step / STEPS for r in steps]), np.array([r.share for r in steps]), np.array([r.n for r in steps], float)))


def _equations(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """This partition's sums of the normal equations, one line of the system in each row."""
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for b in batches:
        if b.num_rows:
            signals = _signals(_matrix(b["stats"]), model)
            total += signals.T @ np.column_stack([signals, b["label"].to_numpy()])
    if total.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), _lists(total)], ["line", "terms"])


def _added(table: pa.Table) -> pa.Table:
    total = _matrix(table["terms"].combine_chunks()).sum(0)
    return pa.table({"line": table["line"][:1], "terms": _lists(total[None])})


def _steps(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for b in batches:
        if b.num_rows:
            value = np.clip(_signals(_matrix(b["stats"]), model) @ model.weights, -0.5, 1.5)
            yield pa.RecordBatch.from_arrays([pa.array(np.rint(value * STEPS).astype(np.int32)), b["label"]], ["step", "label"])


def isotonic(at: np.ndarray, share: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest ascending curve, by pooling neighbours that descend; points between are interpolated."""
    pools: list[list[float]] = []
    for x, y, w in zip(at, share, weight):
        pools.append([x * w, y * w, w])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    sums = np.array(pools)
    # One good and one bad text more in each pool keep small pools from claiming certainty.
    return sums[:, 0] / sums[:, 2], np.maximum.accumulate((sums[:, 1] + 0.5) / (sums[:, 2] + 1))


def score(docs: DataFrame, model: Model, text_column: str = "text", name: str = "score") -> DataFrame:
    """The documents with their probability of being good; a column of that name is replaced.

    Only the text counts. A null text scores as an empty one. Nothing is shuffled.
    """
    own = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(_scored(texts, own.value))

    return docs.select(*(c for c in docs.columns if c != name), F.arrow_udf(scored, "double")(F.col(text_column)).alias(name))


def _scored(texts: pa.Array, model: Model) -> np.ndarray:
    narrow = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(texts), np.int64)), texts], ["id", "text"])
    values = [_signals(statistics(c), model) @ model.weights for c in chunks([narrow])]
    value = np.concatenate(values) if values else np.zeros(0)
    # A trace of the raw value keeps the order within a level of the curve.
    trace = 1e-6 * (np.clip(value, 0, 1) - 0.5) if model.weights.any() else 0
    return np.clip(np.interp(value, *model.curve) + trace, 0, 1)
