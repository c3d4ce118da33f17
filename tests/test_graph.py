"""Graph operators on two triangles joined by a bridge, plus brute-force checks."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import baskets, graph

TRIANGLES = [("a", "b", 3), ("a", "c", 3), ("b", "c", 3), ("d", "e", 3), ("d", "f", 3), ("e", "f", 3), ("c", "d", 1)]


@pytest.fixture(scope="module")
def bridge(spark):
    return spark.createDataFrame(TRIANGLES, "ProductA string, ProductB string, Weight bigint").cache()


def by_code(df, col):
    return {r["StockCode"]: r[col] for r in df.collect()}


def test_degrees(bridge):
    deg = {r["StockCode"]: (r["Degree"], r["WeightedDegree"]) for r in graph.node_degrees(bridge).collect()}
    assert deg["a"] == (2, 6) and deg["c"] == (3, 7)


def test_pagerank_converged(bridge):
    pr = by_code(graph.pagerank(bridge), "PageRank")
    assert sum(pr.values()) == pytest.approx(1.0, abs=1e-6)
    assert pr["a"] == pytest.approx(0.158904, abs=1e-5)
    assert pr["c"] == pytest.approx(0.182192, abs=1e-5)


def test_betweenness(bridge):
    bc = by_code(graph.betweenness(bridge), "Betweenness")
    assert bc["a"] == pytest.approx(0.0) and bc["c"] == pytest.approx(0.6)


def test_clustering_and_summary(bridge):
    cl = by_code(graph.clustering(bridge), "Clustering")
    assert cl["a"] == pytest.approx(1.0) and cl["c"] == pytest.approx(1 / 3)
    s = graph.graph_summary(bridge).first()
    assert s["GiantDensity"] == pytest.approx(0.466667, abs=1e-6)
    assert s["GiantMeanClustering"] == pytest.approx(0.777778, abs=1e-6)


def test_louvain_finds_the_two_triangles(bridge):
    comm = by_code(graph.louvain(bridge), "Community")
    assert comm["a"] == comm["b"] == comm["c"]
    assert comm["d"] == comm["e"] == comm["f"]
    assert comm["a"] != comm["d"]
    mem = graph.louvain(bridge)
    q = graph.modularity(bridge, mem).first()
    assert q["Modularity"] == pytest.approx(0.447368, abs=1e-6)


def test_spectrum(bridge):
    values = [r["Eigenvalue"] for r in graph.laplacian_spectrum(graph.normalized_laplacian(bridge), 6).orderBy("Position").collect()]
    expected = [0, 0.092122, 1.357143, 1.5, 1.5, 1.550735]
    assert values == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("share, directions", [(0.03, 60), (1.0, 400)], ids=["sparse", "complete"])
def test_spectrum_matches_numpy(spark, monkeypatch, share, directions):
    monkeypatch.setattr(graph, "MOST_DIRECTIONS", directions)
    rng, n = np.random.default_rng(4), 200
    weights = np.triu(rng.integers(100, 900, (n, n)) * (rng.random((n, n)) < share), 1)
    weights[np.arange(n - 1), np.arange(1, n)] += 100  # in one piece
    if share == 1:
        weights = np.triu(np.ones((n, n)), 1)  # one eigenvalue n - 1 times
    edges = [(f"p{a:03}", f"p{b:03}", int(weights[a, b])) for a, b in zip(*np.nonzero(weights))]
    both = weights + weights.T
    root = np.sqrt(both.sum(axis=1))
    expected = np.linalg.eigvalsh(np.eye(n) - both / root / root[:, None])[:6]
    found = graph.laplacian_spectrum(graph.normalized_laplacian(spark.createDataFrame(edges, "ProductA string, ProductB string, Weight long")), 6)
    assert [r["Eigenvalue"] for r in found.orderBy("Position").collect()] == pytest.approx(expected, abs=1e-9)


def test_dense_graphs_take_no_joins_of_neighbours(spark, monkeypatch):
    rng, n = np.random.default_rng(8), 60
    edges = [(f"p{a:02}", f"p{b:02}", 100) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.4]
    table = spark.createDataFrame(edges, "ProductA string, ProductB string, Weight long")
    joined = sorted(map(tuple, graph.triangles_by_joins(table).collect()))
    searched = dict(map(tuple, graph.betweenness_by_joins(table).collect()))
    monkeypatch.setattr(graph, "_brandes", None)
    monkeypatch.setattr(graph, "triangles_by_joins", None)
    assert sorted(map(tuple, graph.triangles(table).collect())) == joined
    assert dict(map(tuple, graph.betweenness(table).collect())) == pytest.approx(searched)


def test_components_with_a_separate_edge(spark):
    edges = spark.createDataFrame(TRIANGLES + [("x", "y", 5)], "ProductA string, ProductB string, Weight bigint")
    comp = {r["StockCode"]: (r["Component"], r["ComponentSize"], r["ComponentRank"]) for r in graph.component_table(edges).collect()}
    assert comp["f"] == ("a", 6, 1) and comp["y"] == ("x", 2, 2)
    giant = graph.giant_component(edges)
    assert giant.count() == 7


def test_components_of_a_long_path(spark):
    n = 40
    edges = spark.createDataFrame(
        [(f"n{i:03d}", f"n{i + 1:03d}", 1) for i in range(n - 1)], "ProductA string, ProductB string, Weight bigint"
    )
    comp = graph.connected_components(edges)
    assert comp.select("Component").distinct().collect()[0][0] == "n000"
    assert comp.count() == n


def test_pair_counts_split_large_baskets_like_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for inv in range(30):
        size = rng.choice([1, 2, 3, 5, 9, 14])
        for code in rng.sample([f"P{i:02d}" for i in range(20)], size):
            rows.append((f"I{inv}", code, None))
    df = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string")
    expected = {}
    by_inv = {}
    for inv, code, _ in rows:
        by_inv.setdefault(inv, set()).add(code)
    for codes in by_inv.values():
        for a, b in itertools.combinations(sorted(codes), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    for block in (2, 4, 512):
        got = {(r["ProductA"], r["ProductB"]): r["Weight"] for r in baskets.pair_counts(df, block=block).collect()}
        assert got == expected


def test_equal_baskets_of_a_task_leave_only_sums():
    baskets_of = pa.array([[0, 1, 2]] * 1000 + [[1, 2]], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([pa.array([0] * 1001, pa.int32()), baskets_of], names=["_block", "_codes"])
    rows = [row for out in baskets._pair_counter(3, 3)(iter([batch])) for row in out.to_pylist()]
    assert rows == [{"a": 0, "b": [1, 2], "n": [1000, 1000]}, {"a": 1, "b": [2], "n": [1001]}]


def test_betweenness_by_joins_matches_the_broadcast_path(spark, bridge):
    rng = np.random.default_rng(4)
    n = 10
    edges = sorted({tuple(sorted((int(a), int(b)))) for a, b in rng.integers(0, n, size=(22, 2)) if a != b})
    df = spark.createDataFrame([(f"v{a:02d}", f"v{b:02d}", 1) for a, b in edges], "ProductA string, ProductB string, Weight bigint")
    broadcast = by_code(graph.betweenness(df), "Betweenness")
    joined = by_code(graph.betweenness_by_joins(df), "Betweenness")
    assert joined.keys() == broadcast.keys()
    for k in broadcast:
        assert joined[k] == pytest.approx(broadcast[k], abs=1e-12)
    small_batches = by_code(graph.betweenness_by_joins(bridge, sources_per_batch=4), "Betweenness")
    assert small_batches["c"] == pytest.approx(0.6) and small_batches["a"] == pytest.approx(0.0)


def test_betweenness_matches_brute_force_on_a_random_graph(spark):
    rng = np.random.default_rng(3)
    n = 12
    edges = sorted({tuple(sorted((int(a), int(b)))) for a, b in rng.integers(0, n, size=(30, 2)) if a != b})
    names = [f"v{i:02d}" for i in range(n)]
    df = spark.createDataFrame([(names[a], names[b], 1) for a, b in edges], "ProductA string, ProductB string, Weight bigint")
    got = by_code(graph.betweenness(df), "Betweenness")
    nodes = sorted({v for e in edges for v in e})
    adj = {v: set() for v in nodes}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)

    def bfs(s):
        dist = {s: 0}
        sigma = {s: 1}
        frontier = [s]
        while frontier:
            nxt = []
            for u in frontier:
                for w in adj[u]:
                    if w not in dist:
                        dist[w] = dist[u] + 1
                        sigma[w] = 0
                        nxt.append(w)
                    if dist[w] == dist[u] + 1:
                        sigma[w] += sigma[u]
            frontier = nxt
        return dist, sigma

    info = {s: bfs(s) for s in nodes}
    k = len(nodes)
    for v in nodes:
        total = 0.0
        for s, t in itertools.combinations(nodes, 2):
            if v in (s, t):
                continue
            ds, ss = info[s]
            dv, sv = info[v]
            if t in ds and v in ds and t in dv and ds[v] + dv[t] == ds[t]:
                total += ss[v] * sv[t] / ss[t]
        assert got[names[v]] == pytest.approx(total / ((k - 1) * (k - 2) / 2), abs=1e-9)


def test_modularity_of_planted_cliques(spark):
    # A ring of five 4-cliques joined by single light edges.
    rows = []
    for c in range(5):
        members = [f"c{c}n{i}" for i in range(4)]
        rows += [(a, b, 5) for a, b in itertools.combinations(members, 2)]
        rows.append((f"c{c}n0", f"c{(c + 1) % 5}n1", 1))
    rows = [(min(a, b), max(a, b), w) for a, b, w in rows]
    edges = spark.createDataFrame(rows, "ProductA string, ProductB string, Weight bigint")
    comm = graph.louvain(edges)
    assert comm.select("Community").distinct().count() == 5
    q = graph.modularity(edges, comm).first()["Modularity"]
    assert q > 0.7
    assert comm.where(F.col("Community").isNull()).count() == 0
