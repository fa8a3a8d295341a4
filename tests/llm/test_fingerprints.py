"""Fingerprints against a plain version of winnowing, over rows that the tests make up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm.fingerprints import fingerprint, likeness

rng = random.Random(3)
WORDS = [f"wörd{i}" for i in range(50)]
TEXTS = [None, "", "a", "short", "x" * 200, " ".join(WORDS), " ".join(WORDS), "é" * 40,
         *(" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 80))) for _ in range(40)), " ".join(WORDS * 60)]


def prints(text: str) -> list[tuple[str, int]]:
    return [(text[i:i + 8], int(text[i + 8:i + 16], 16)) for i in range(0, len(text), 16)]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").repartition(3)


@pytest.mark.parametrize("length,window", [(5, 7), (16, 48), (3, 1), (4, 8)])
def test_least_hash_of_each_window_stays_the_rightmost_of_equals(texts, length, window):
    got = texts.select("text", fingerprint(F.col("text"), length, window).alias("some"), fingerprint(F.col("text"), length, 1).alias("all")).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        grams = prints(row["all"])
        size = len((row.text or "").encode())
        assert [p for _, p in grams] == list(range(max(size - length + 1, min(size, 1))))
        kept = []
        for start in range(max(len(grams) - window + 1, min(len(grams), 1))):
            best = min(grams[start:start + window], key=lambda g: (g[0], -g[1]))
            if best not in kept:
                kept.append(best)
        assert prints(row.some) == kept


def test_a_long_enough_shared_passage_shares_a_print(spark):
    shared = "".join(rng.choice("abcdef ") for _ in range(16 + 48 - 1))
    rows = [("".join(rng.choice("uvwxyz ") for _ in range(rng.randrange(200))) + shared + "z" * i, "q" * i + shared) for i in range(30)]
    alike = likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))
    assert all(r[0] > 0 for r in spark.createDataFrame(rows, "a string, b string").select(alike).collect())


def test_likeness(spark):
    one, two, three = "0000000a00000000", "0000000b00000005", "0000000a00000009"
    rows = [("", "", 1.0), (None, "", 1.0), (None, one, 0.0), (one, three, 1.0), (one + two, three, 0.5), (one + three + two, two, 0.5), (two, one, 0.0)]
    df = spark.createDataFrame(rows, "a string, b string, want double").coalesce(1)
    assert all(got == want for got, want in df.select(likeness(F.col("a"), F.col("b")), "want").collect())
    assert df.limit(0).select(likeness(F.col("a"), F.col("b"))).count() == 0
