"""Connected components against a plain union-find."""

import random

import pytest

from tidewater.llm import links


def smallest_reachable(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("task_links", [1 << 20, 40])
def test_components(spark, monkeypatch, task_links):
    monkeypatch.setattr(links, "TASK_LINKS", task_links)
    draw = random.Random(3)
    pairs = [(draw.randrange(400), draw.randrange(400)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1060)]
    pairs = [p for p in pairs if p[0] != p[1]]
    table = spark.createDataFrame(pairs + pairs[:5] + [(None, 5), (7, None), (2000, 2000)], "a long, b long")
    found = links.components(table).collect()
    assert {r.node: r.component for r in found} == smallest_reachable(pairs)
    assert len(found) == len({r.node for r in found})


def test_no_links(spark):
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0
