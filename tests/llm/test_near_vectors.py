import math

import numpy as np
import pytest

from ledgerlens.llm import near_vectors as nv


def expected(rows, least):
    def fit(v, label):
        return v is not None and label is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    vectors = [np.array(v, np.float32).astype(float) if fit(v, label) else None for _, v, label in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors):
            if i == j or a is None or b is None or rows[i][2] != rows[j][2] or len(a) != len(b):
                continue
            if a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) >= least:
                links[i] += 1
                if group[i] != group[j]:
                    group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for g, (vec_id, _, _) in zip(group, rows):
        smallest[g] = min(smallest.get(g, vec_id), vec_id)
    return sorted((r[0], n, smallest[g], smallest[g] == r[0]) for r, n, g in zip(rows, links, group))


@pytest.mark.parametrize("cell, block", [(20_000, 2_000), (40, 15)])
def test_links_match_comparing_every_two(spark, monkeypatch, cell, block):
    monkeypatch.setattr(nv, "CELL_VECTORS", cell)
    monkeypatch.setattr(nv, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(0, 12, 260)] + rng.normal(size=(260, 8)) * rng.choice([0.05, 0.3, 0.6], (260, 1))
    rows = [(1000 - i, [float(x) for x in np.float32(p)], int(i % 2)) for i, p in enumerate(points)]
    rows += [(2000 + i, rows[3][1], 1) for i in range(30)] + [(3000, [2.0 * x for x in rows[3][1]], 1)]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [1e-30] * 8, [1e30] * 8]
    rows += [(4000 + i, v, 1) for i, v in enumerate(odd)] + [(5000 + i, rows[3][1], None) for i in range(2)]
    table = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<float>, label int, copies int")
    out = [tuple(r) for r in nv.near_vectors(table, 0.93).collect()]
    assert sorted(out) == expected(rows, 0.93)


def test_empty_table(spark):
    assert nv.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.93).collect() == []
