"""Vector links against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewater.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + rng.standard_normal(16) * 0.12).astype(np.float32).tolist(), i % 3, None) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0, None) for i in range(3)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, []]
    rows += [(500 + i, v, 1, None) for i, v in enumerate(odd)] + [(600, rows[0][1], None, None)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)

    good = [r for r in rows if r[0] < 500]
    unit = np.array([r[1] for r in good], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(len(good))
    for i, j in zip(*np.nonzero(near)):
        root[root == max(root[i], root[j])] = min(root[i], root[j])
    for i, r in enumerate(good):
        own = got[r[0]]
        assert (own.n_links, own.component_id, own.kept) == (near[i].sum() - 1, good[root[i]][0], root[i] == i)
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in rows if r[0] >= 500)


def test_isolated_pairs_in_a_large_group(spark):
    """Pairs at the threshold, with nothing else near them, are found but for the stated chance."""
    rng, n = np.random.default_rng(3), 20_000
    one, way = rng.standard_normal((2, n, 32))
    one /= np.linalg.norm(one, axis=1)[:, None]
    way -= (way * one).sum(1)[:, None] * one
    way /= np.linalg.norm(way, axis=1)[:, None]
    vectors = np.concatenate([one, 0.9301 * one + np.sqrt(1 - 0.9301 ** 2) * way])
    table = pa.table({"vec_id": np.arange(2 * n), "embedding": list(vectors), "label": np.zeros(2 * n, np.int32)})
    got = near_vectors(spark.createDataFrame(table), missed=1e-4).where(f"vec_id >= {n} and n_links = 1 and component_id = vec_id - {n} and not kept")
    assert got.count() >= n - 10


def test_close_vectors_in_a_large_group(spark):
    """One component that no hyperplane parts is compared in blocks."""
    rng = np.random.default_rng(4)
    vectors = 1 + 0.05 * rng.standard_normal((5000, 8))
    table = pa.table({"vec_id": np.arange(5000), "embedding": list(vectors), "label": np.zeros(5000, np.int32)})
    got = near_vectors(spark.createDataFrame(table))
    assert got.where("n_links = 4999 and component_id = 0").count() == 5000


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
