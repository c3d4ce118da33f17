import math

import numpy as np
import pytest

from ledgerlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def expected(rows, anchors):
    def usable(vec_id, vector, label):
        return None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector)

    def vector_of(vector):
        return [math.floor(256 * float(np.float32(x))) for x in vector]

    kept = [(i, vector_of(v), label) for i, v, label in rows if usable(i, v, label)]
    out = []
    for anchor in sorted(i for i, *_ in kept if i in anchors):
        own, label = next((v, lab) for i, v, lab in kept if i == anchor)
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, lab) for i, v, lab in kept if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(i, -s) for s, i, lab in scored if lab != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(anchor, positive, rank + 1, i, -minus, score) for rank, (i, score) in enumerate(fitting[:3])]
    return sorted(out)


@pytest.mark.parametrize("leaf, block, crowd", [(4_000, 8_000, 4_000), (30, 12, 7)])
def test_equals_comparing_all(spark, monkeypatch, leaf, block, crowd):
    monkeypatch.setattr(hn, "LEAF_ROWS", leaf)
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    monkeypatch.setattr(hn, "BLOCK_ASKED", crowd)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(10, 6))
    points = centres[rng.integers(0, 10, 300)] + rng.normal(size=(300, 6)) * 0.3
    rows = [(i, [float(x) for x in p], int(rng.integers(0, 4))) for i, p in enumerate(points)]
    rows += [(1000 + i, rows[20][1], i % 2) for i in range(50)]
    odd = [None, [], [0.0] * 6, [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [1.0, -2.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)
    anchors = {i for i, *_ in rows if i is not None and (i % 20 == 0 or i >= 2000)}
    asked = table.where("vec_id % 20 = 0 or vec_id >= 2000")
    assert sorted(map(tuple, hn.hard_negatives(table, asked.unionByName(asked)).collect())) == expected(rows, anchors)


def test_far_groups_are_ruled_out(monkeypatch):
    monkeypatch.setattr(hn, "LEAF_ROWS", 20)
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(16, 5)) * 1000, 25, axis=0) + rng.normal(size=(400, 5))
    rows = hn.of_equal_length(points, (points**2).sum(axis=1).max())
    tree = hn.Tree(rows, len(rows))
    ranges = {i: np.stack([np.full((8, 8), np.inf), np.full((8, 8), -np.inf)]) for i in range(len(tree.points))}
    for node, _, away, taken in tree.walk(rows):
        for branch in np.unique(taken):
            ranges[node][:, :, branch] = away[taken == branch].min(axis=0), away[taken == branch].max(axis=0)
    away = hn.distances(rows, rows)
    near, far = np.full(400, 2.0), np.full(400, 10.0)
    reached, leaf = tree.reached(rows, near, far, ranges), tree.leaf_of(rows)
    inside = (away >= 2) & (away <= 10)
    assert all(reached[i, leaf[j]] for i, j in zip(*np.nonzero(inside)))
    assert reached.mean() < 0.3


def test_empty_tables(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(table, table).collect() == []
