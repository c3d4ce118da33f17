import numpy as np
import pytest

from ledgerlens.llm import nearest_vectors as nv


def brute_force(rows, queries, number):
    out = {}
    for query_id, point in queries:
        distances = sorted(
            (float(np.sqrt(((np.float64(v) - np.float64(point)) ** 2).sum())), i)
            for i, v in rows
            if i != query_id and len(v) == len(point)
        )
        out[query_id] = distances[:number]
    return out


@pytest.mark.parametrize("block", [8_192, 300])
def test_recall_and_exact_scores(spark, monkeypatch, block):
    monkeypatch.setattr(nv, "VECTOR_BLOCK", block)
    monkeypatch.setattr(nv, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(6)
    points = np.float32(rng.normal(size=(1500, 32)) + 2)
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(2000 + i, rows[40][1]) for i in range(25)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [1.0, None] + [1.0] * 30, [1.0, 2.0], [3.0, 4.0]]
    odd = [(3000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, rank int")
    asked = table.where("vec_id % 40 = 0 or vec_id >= 3000")
    out = {}
    for r in nv.nearest_vectors(table, asked, 10).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    usable = rows + odd[-2:]
    expected = brute_force(usable, [r for r in usable if r[0] % 40 == 0 or r[0] >= 3000], 10)
    assert set(out) == set(expected)
    hits = sum(len({v for _, v in out[q]} & {v for _, v in expected[q]}) for q in expected)
    assert hits >= 0.98 * sum(map(len, expected.values()))
    assert [v for _, v in out[40]] == list(range(2000, 2010))
    for query_id, found in out.items():
        exact = dict((v, s) for s, v in brute_force(usable, [(query_id, dict(usable)[query_id])], len(usable))[query_id])
        assert all(s == pytest.approx(exact[v], abs=1e-12) for s, v in found)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nv.nearest_vectors(table, table, 10).collect() == []
