"""Periodic runs against a comparison of all words at all distances, over rows that the tests make up."""

from __future__ import annotations

import random

import numpy as np

from tidewater.llm.periodic_runs import periodic_runs, runs


def plain_runs(items: list, least: int) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of each run, by start and period."""
    found = {}
    for period in range(1, len(items) // 2 + 1):
        i = 0
        while i + period < len(items):
            start = i
            while i + period < len(items) and items[i] == items[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random) -> list[int]:
    items = [rng.randrange(rng.choice([1, 2, 2, 3, 5, 30])) for _ in range(rng.choice([0, 1, 5, 13, 40, 100, 300]))]
    if items and rng.random() < 0.7:
        part = items[:rng.randrange(1, len(items) + 1)]
        items = items[:rng.randrange(len(items))] + part * rng.randrange(1, 8) + items[:rng.randrange(len(items))]
    return items


def test_all_runs_are_found():
    rng = random.Random(1)
    for case in range(600):
        least = 8 + case % 7
        texts = [looping(rng) for _ in range(rng.randrange(1, 5))]
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        got = runs(np.array([w for t in texts for w in t], np.uint64), bounds, least)
        want = [(s + b, e + b, p) for t, b in zip(texts, bounds.tolist()) for s, e, p in plain_runs(t, least)]
        assert list(zip(*(c.tolist() for c in got))) == want


def test_texts_are_collapsed(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "ein Wort", "la " * 500, "ä b\tc\n" * 40 + "end", *(" ".join(f"w{i}" for i in looping(rng)) for _ in range(60))]
    rows = [(i if i % 7 else None, t, 1) for i, t in enumerate(texts)]
    got = periodic_runs(spark.createDataFrame(rows, "key int, text string, n_words int").coalesce(1), id_column="key").collect()
    assert [r.key for r in got] == [r[0] for r in rows]
    for row, text in zip(got, texts):
        words = (text or "").split()
        want = plain_runs(words, 12)
        gone = {i for s, e, p in want for i in range(s + p, e)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), [(s, e - s, p) for s, e, p in want])
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_no_texts(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
