"""Vectors and statistics: densifying vector records and the correlation matrix."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Of two components x and y: vectors holding both, entries that aren't finite, sums, least and greatest values.
_MOMENTS = ("n", "odd", "x", "y", "xx", "yy", "xy", "least_i", "most_i", "least_j", "most_j")


def to_vectors(df: DataFrame, values: str = "values", length: str = "vector_length",
               indices: str = "indices", keep=("vec_id",)) -> tuple[DataFrame, DataFrame]:
    """(dense vectors, rejected records) from dense or sparse vector records.

    A record is dense when ``length`` is null or -1 and its values are the
    vector. Otherwise it is sparse of that length: entry ``indices[p]`` is
    ``values[p]`` and the rest are 0.0. Records whose indices fall outside
    the length, or whose indices and values differ in size, are rejected.
    """
    n = F.col(length)
    dense = n.isNull() | (n == -1)
    idx, val = F.col(indices), F.col(values)
    ok_sparse = ((n >= 0) & idx.isNotNull() & val.isNotNull() & (F.size(idx) == F.size(val))
                 & F.forall(idx, lambda i: (i >= 0) & (i < n)))
    sparse_vec = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.when(F.array_position(idx, i) > 0,
                         F.element_at(val, F.array_position(idx, i).cast("int"))).otherwise(F.lit(0.0)))
    vec = F.when(dense, val).when(n == 0, F.array().cast("array<double>")).otherwise(sparse_vec)
    good = dense | F.coalesce(ok_sparse, F.lit(False))
    staged = df.select(*keep, values, length, indices, good.alias("_ok"))
    rows = staged.where("_ok").select(*keep, F.when(dense, val).when(n == 0, F.array().cast("array<double>"))
                                      .otherwise(sparse_vec).alias("vec"))
    rejects = staged.where(~F.col("_ok")).drop("_ok")
    return rows, rejects


def component_stats(vectors: DataFrame, vec: str = "vec") -> DataFrame:
    """Count, mean, population spread and extremes of each vector component."""
    e = vectors.select(F.posexplode(vec).alias("component", "x"))
    return (e.groupBy("component")
            .agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("stddev"),
                 F.min("x").alias("min_value"), F.max("x").alias("max_value"))
            .select(F.col("component").cast("int").alias("component"), "n", "mean", "stddev",
                    "min_value", "max_value"))


def correlation_matrix(spark: SparkSession, vectors: DataFrame, width: int, vec: str = "vec") -> DataFrame:
    """Pearson correlation of every ordered component pair, as rows ``(i, j, corr)``.

    Each pair is taken over the vectors that hold both components: those long enough, with no null
    there. The diagonal is 1.0. A pair is NaN if one of the two is constant over these vectors, if
    fewer than two vectors hold both or if an entry isn't finite. Tasks sum moments about a common
    mean, so only ``width * width`` rows from each task are shuffled.
    """
    means = vectors.agg(*(F.avg(F.when(F.abs(F.get(vec, F.lit(i))) < float("inf"), F.get(vec, F.lit(i)))) for i in range(width))).first()
    moments = vectors.where(F.col(vec).isNotNull()).select(F.col(vec).cast("array<double>")) \
        .mapInArrow(partial(_moments, means=np.array([m or 0.0 for m in means])), ", ".join(["i int", "j int", *(f"{m} double" for m in _MOMENTS)]))
    grid = spark.range(width * width).select((F.col("id") / width).cast("int").alias("i"), (F.col("id") % width).cast("int").alias("j"))
    total = grid.unionByName(moments, allowMissingColumns=True).groupBy("i", "j").agg(
        *((F.min if m.startswith("least") else F.max if m.startswith("most") else F.sum)(m).alias(m) for m in _MOMENTS))
    varied = (F.col("odd") == 0) & (F.col("least_i") < F.col("most_i")) & (F.col("least_j") < F.col("most_j"))
    corr = F.expr("(n * xy - x * y) / (sqrt(n * xx - x * x) * sqrt(n * yy - y * y))")
    return total.select("i", "j", F.when(F.col("i") == F.col("j"), 1.0).when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
                        .otherwise(float("nan")).alias("corr"))


def _moments(batches: Iterable[pa.RecordBatch], means: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums, least and greatest values of each pair of components over the vectors that hold both."""
    width = len(means)
    total = None
    for b in batches:
        lists = b.column(0)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        entries = lists.flatten()
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        own = (place < width) & entries.is_valid().to_numpy(zero_copy_only=False)
        held, x = np.zeros((len(sizes), width)), np.zeros((len(sizes), width))
        held[row[own], place[own]] = 1
        x[row[own], place[own]] = entries.to_numpy(zero_copy_only=False)[own]
        odd = (~np.isfinite(x)).astype(float)
        x = np.where(odd > 0, 0, x - means) * held
        low, high = np.full((width, width), np.inf), np.full((width, width), -np.inf)
        for j in range(width):
            both = (held * held[:, j:j + 1]) > 0
            low[:, j], high[:, j] = np.where(both, x, np.inf).min(0, initial=np.inf), np.where(both, x, -np.inf).max(0, initial=-np.inf)
        sums = np.array([held.T @ held, odd.T @ held + held.T @ odd, x.T @ held, held.T @ x, (x * x).T @ held, held.T @ (x * x), x.T @ x])
        if total is None:
            total = sums, low, high
        else:
            total = total[0] + sums, np.minimum(total[1], low), np.maximum(total[2], high)
    if total:
        sums, low, high = total
        i, j = np.divmod(np.arange(width * width, dtype=np.int32), np.int32(width))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (i, j, *(m.ravel() for m in (*sums, low, high, low.T, high.T)))], ["i", "j", *_MOMENTS])
