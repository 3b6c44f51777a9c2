"""Hard negatives of invented vectors, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from transit_lakehouse.llm import hard_negatives as hard

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int, windows int"


def _rows(n: int) -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + 0.4 * rng.normal(size=8)).tolist()) for i in range(n)]
    rows += [(n + i, i % 3, [0.5, -0.25, 1.0]) for i in range(150)]  # one vector many times, and shorter than the others
    rows += [(2000, 1, None), (2001, None, [1.0] * 8), (2002, 1, [1.0, None]), (2003, 1, [float("nan")] * 8),
             (2004, 1, [float("inf")] * 8), (None, 1, [1.0] * 8), (2010, 3, []), (2020, 2, [0.0] * 8)]
    return [(*row, "x", 1, 2) for row in rows]


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = {i: (label, np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 8 - len(v)))))
              for i, label, v, *_ in rows
              if None not in (i, label, v) and None not in v and np.isfinite(v).all()}
    result = []
    for anchor in (i for i in usable if i % every == 0):
        label, vector = usable[anchor]
        scores = sorted((-int(vector @ v), i, other) for i, (other, v) in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            found = [(s, i) for s, i, other in scores if other != label and -50 * score <= -100 * s <= -95 * score]
            result += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(found[:3], 1)]
    return sorted(result)


@pytest.mark.parametrize("leaf_sample, block_rows, block_anchors", [(128, 16384, 2048), (8, 40, 5)])
def test_equals_all_pairs(spark, monkeypatch, leaf_sample, block_rows, block_anchors):
    monkeypatch.setattr(hard, "LEAF_SAMPLE", leaf_sample)
    monkeypatch.setattr(hard, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard, "BLOCK_ANCHORS", block_anchors)
    rows = _rows(500)
    found = hard.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    expected = _expected(rows, 10)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected


def test_far_leaves_are_left_out():
    """Vectors in tight, distant groups: an anchor's narrow window reaches only a few leaves."""
    rng = np.random.default_rng(1)
    centres = 1000 * rng.normal(size=(20, 4))
    vectors = np.floor(centres[np.arange(2000) % 20] + rng.normal(size=(2000, 4)))
    tree = hard.Tree(float(np.sqrt((vectors ** 2).sum(axis=1).max())))
    hard._grow(tree, hard._on_sphere(vectors, tree.radius))
    for points in tree.points:
        tree.low.append(np.full((len(points), len(points)), np.inf))
        tree.high.append(np.full((len(points), len(points)), -np.inf))
    leaf_of = np.zeros(len(vectors), int)
    for place, rows, distances, nearest in hard._walk(tree, hard._on_sphere(vectors, tree.radius)):
        if distances is None:
            leaf_of[rows] = -1 - place
        else:
            for j in np.unique(nearest):
                tree.low[place][:, j] = distances[nearest == j].min(axis=0)
                tree.high[place][:, j] = distances[nearest == j].max(axis=0)
    best = np.sort(vectors @ vectors[0])[-5]
    leaves = hard._reachable(tree, vectors[0], np.array([best]), np.array([np.inf]))
    assert set(leaf_of[vectors @ vectors[0] >= best]) <= set(leaves)
    assert len(leaves) < tree.leaves / 2


def test_no_rows(spark):
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
