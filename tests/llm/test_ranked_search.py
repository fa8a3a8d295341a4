"""Ranked search against a plain version that scores every document, over rows that the tests make up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidewater.llm import ranked_search as module
from tidewater.llm.ranked_search import ranked_search


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    holding = Counter(t for _, c in counts for t in c)
    many, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    out = []
    for item in {i for i, _ in items}:
        own = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * many // total
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score:
                scores.append((-score, -1 if doc is None else doc, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Texts with rare and common words, ties, repeated rows and ids, a null id, empty texts and a long one."""
    rng = random.Random(8)
    vocabulary = [f"{'Wö' if i % 3 else 'B'}{i}" for i in range(300)]

    def text(n: int) -> str:
        return " ".join(vocabulary[min(int(rng.paretovariate(0.5)) - 1, 299)] for _ in range(n))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(400)]
    docs += docs[:30] + [(1000 + i, docs[i][1]) for i in range(30)] + [(None, text(20)), (2000, None), (2001, ""), (2002, "?!"), (2003, text(5000))]
    return docs, [(i, text(12)) for i in range(25)] + [(3, text(5)), (50, None), (51, "!"), (52, "unseen"), (53, vocabulary[0])]


@pytest.mark.parametrize("bundle_terms", [1 << 17, 40])
def test_same_as_scoring_every_document(spark, rows, monkeypatch, bundle_terms):
    monkeypatch.setattr(module, "BUNDLE_TERMS", bundle_terms)
    docs, items = rows
    items = items if bundle_terms > 1000 else items[:8]
    found = ranked_search(spark.createDataFrame(docs, "doc_id int, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == ranked(docs, items, 7)


def test_nothing_to_search(spark, rows):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string")
    items = spark.createDataFrame(rows[1], "item_id string, text string")
    assert ranked_search(docs.limit(0), items).collect() == []
    assert ranked_search(docs, items.limit(0)).collect() == []
