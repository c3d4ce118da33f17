"""The product-graph report on a shop whose graph is known: two groups of three products, tied by one edge."""

import datetime as dt

import pytest

from ledgerlens.operators import graph
from ledgerlens.plans import products
from ledgerlens.schema import RAW_LINES

TIES = {("A1", "A2"): 9, ("A1", "A3"): 8, ("A2", "A3"): 7, ("A3", "B1"): 3, ("B1", "B2"): 6, ("B1", "B3"): 6, ("B2", "B3"): 5}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    root, rows, day = f"file:{tmp_path_factory.mktemp('shop')}", [], dt.datetime(2024, 1, 2, 9)
    for pair, number in TIES.items():
        for i in range(number):
            rows += [(f"{pair[0]}{pair[1]}{i}", code, f"name {code}", 1, day, 1.0, 1, "Spain") for code in pair]
    spark.createDataFrame(rows, RAW_LINES).write.parquet(f"{root}/invoice_lines.parquet")
    return products.product_graph_report(spark, root, threshold=3)


def test_centrality_table(report):
    rows = {r["StockCode"]: r for r in report["nodes"].collect()}
    assert set(rows) == {"A1", "A2", "A3", "B1", "B2", "B3"}
    assert {c: (r["Degree"], r["WeightedDegree"]) for c, r in rows.items()} == {
        "A1": (2, 17), "A2": (2, 16), "A3": (3, 18), "B1": (3, 15), "B2": (2, 11), "B3": (2, 11)
    }
    # All paths between the groups, three by two for each end of the tie.
    assert {c: r["Betweenness"] for c, r in rows.items()} == pytest.approx({"A1": 0, "A2": 0, "A3": 0.6, "B1": 0.6, "B2": 0, "B3": 0})
    assert {c: r["Clustering"] for c, r in rows.items()} == pytest.approx({"A1": 1, "A2": 1, "A3": 1 / 3, "B1": 1 / 3, "B2": 1, "B3": 1})
    assert sum(r["PageRank"] for r in rows.values()) == pytest.approx(1)
    assert all(r["Description"] == f"name {c}" for c, r in rows.items())
    groups = {r["Community"] for c, r in rows.items() if c[0] == "A"}, {r["Community"] for c, r in rows.items() if c[0] == "B"}
    assert len(groups[0]) == len(groups[1]) == 1 and groups[0] != groups[1]


def test_other_tables_of_the_report(report):
    assert all(r["Passed"] for r in report["validation"].collect())
    assert report["strongest_pairs"].orderBy("Rank").first()["Weight"] == 9
    assert report["community_graph"].count() >= 1
    smallest = report["spectrum"].orderBy("Position").first()
    assert smallest["Eigenvalue"] == pytest.approx(0, abs=1e-8)


def test_community_summary(spark):
    edges = spark.createDataFrame([(*pair, weight) for pair, weight in TIES.items()], "ProductA string, ProductB string, Weight long")
    members = spark.createDataFrame([(c, c[0]) for c in ("A1", "A2", "A3", "B1", "B2", "B3")] + [("C1", "C")], "StockCode string, Community string")
    scores = spark.createDataFrame([("A1", 0.1), ("A2", 0.3), ("A3", 0.3), ("B1", 0.2), ("B2", 0.05)], "StockCode string, PageRank double")
    labels = spark.createDataFrame([("A2", "mug"), ("B1", "plate")], "StockCode string, Label string")
    out = sorted(map(tuple, graph.community_summary(edges, members, scores, labels, top=2).collect()))
    assert out == [("A", 3, 3, 24, "A2: mug | A3: "), ("B", 3, 3, 17, "B1: plate | B2: "), ("C", 1, 0, 0, "C1: ")]


def test_graphs_too_large_to_share_are_refused(spark, monkeypatch):
    monkeypatch.setattr(graph, "MOST_SHARED_EDGES", 2)
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "d", 1)], "ProductA string, ProductB string, Weight long")
    with pytest.raises(ValueError, match="betweenness_by_joins"):
        graph.betweenness(edges)


def test_community_summary_reads_the_lines_once(spark, small_dir, monkeypatch):
    reads, read = [], products.lines_with_copies
    monkeypatch.setattr(products, "lines_with_copies", lambda *args: reads.append(args) or read(*args))
    products.community_summary(spark, small_dir)
    assert len(reads) == 1
