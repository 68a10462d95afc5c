"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm.negatives import hard_negatives, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain_search(rows: list[tuple]) -> list[tuple]:
    """Every anchor (id divisible by 10) against every row."""
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    vectors = [[math.floor(256 * float(np.float32(x))) for x in r[2]] for r in usable]
    out = []
    for a, anchor in enumerate(usable):
        if anchor[0] % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vectors[a], v)), r[0], r[1], i) for i, (r, v) in enumerate(zip(usable, vectors)))
        for score, positive, *_ in [s for s in scored if s[2] == anchor[1] and s[3] != a][:5]:
            near = [s for s in scored if s[2] != anchor[1] and -30 * score <= -100 * s[0] <= -90 * score][:10]
            out += [(anchor[0], positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame([(*r, "other column") for r in rows], SCHEMA)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).select(*columns).collect())


def vectors(kind: str, n: int = 3000, width: int = 8) -> list[tuple]:
    rng = np.random.default_rng(5)
    points = rng.normal(size=(n, width)) / width**0.5
    if kind == "clusters":
        points = points[rng.integers(0, 12, n)] + 0.02 * points
    return [(i, int(rng.integers(0, 4)), list(map(float, p))) for i, p in enumerate(points.astype(np.float32))]


@pytest.mark.parametrize("kind", ["scattered", "clusters"])
def test_mined_rows_equal_a_plain_search(spark, kind):
    rows = vectors(kind)
    assert mined(spark, rows) == plain_search(rows)


def test_odd_rows(spark):
    """Missing and non-finite values, a short vector, a zero vector, ties of many equal vectors and a repeated row."""
    nan, inf = float("nan"), float("inf")
    some = [0.5, 0.25, -0.125]
    rows = [(i, i % 2, some) for i in range(1, 60)] + [(i, i % 3, [0.3, 0.1 * (i % 7), 0.2]) for i in range(60, 120)]
    rows += [(None, 1, some), (130, None, some), (140, 1, None), (150, 1, [1.0, None, 1.0]), (160, 1, [nan, 0.0, 0.0]), (170, 0, [inf, 0.0, 0.0])]
    rows += [(180, 1, [0.5, 0.25]), (190, 1, [0.0, 0.0, 0.0]), (200, 1, []), (61, 1, [0.3, 0.1, 0.2]), (210, 9, some)]
    assert mined(spark, rows) == plain_search(rows)
    assert mined(spark, []) == []


def test_tree_puts_parents_first_and_is_least():
    points = np.random.default_rng(1).normal(size=(60, 3)) + 5
    order, parent = spanning_tree(points)
    assert sorted(order) == list(range(60)) and all(p < i for i, p in enumerate(parent))
    placed = points[order]
    edges = [np.linalg.norm(placed[i] - (placed[p] if p >= 0 else 0)) for i, p in enumerate(parent)]
    every = np.vstack([np.zeros(3), points])
    inside, total = {0}, 0.0
    while len(inside) < 61:
        away, new = min((np.linalg.norm(every[i] - every[j]), j) for i in inside for j in range(61) if j not in inside)
        inside.add(new)
        total += away
    assert sum(edges) == pytest.approx(total)
