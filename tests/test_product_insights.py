"""Frequent sets and rules, price periods, and the depth of products in their graph."""

import itertools
import os

import numpy as np
import pytest

from helpers import assert_query_matches_sql, assert_same_rows, duck, spark_rows
from ledgerlens.operators import graph, product_sets
from ledgerlens.plans import products


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_periods_match_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_query_matches_sql(products.price_periods(spark, root), root, products.PRICE_PERIODS_SQL)


def test_rules_of_pairs_match_reference_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    rules = products.product_rules(spark, root).where("size(Antecedent) = 1")
    assert_same_rows(spark_rows(rules), duck(root, products.PRODUCT_PAIR_RULES_SQL))
    assert rules.count() > 0


def test_sets_and_rules_match_counting_every_subset(spark):
    rng = np.random.default_rng(9)
    likely = np.array([0.7, 0.6, 0.6, 0.5, 0.4, 0.3, 0.2, 0.05])
    baskets = {f"I{i}": frozenset(f"p{k}" for k in np.flatnonzero(rng.random(8) < likely)) for i in range(400)}
    baskets = {k: b for k, b in baskets.items() if b}
    least = max(30, -(-len(baskets) * 90 // 1000))
    counts = {}
    for size in range(1, 9):
        for some in itertools.combinations([f"p{k}" for k in range(8)], size):
            number = sum(b.issuperset(some) for b in baskets.values())
            if number >= least:
                counts[some] = number
    rows = [(i, p) for i, b in baskets.items() for p in b]
    found = product_sets.frequent_sets(spark.createDataFrame(rows, "InvoiceNo string, StockCode string"), 30, 90)
    assert {tuple(r["Products"]): r["Invoices"] for r in found.sets.collect()} == counts
    assert max(map(len, counts)) > 3 and found.invoices == len(baskets)

    rules = {(tuple(r["Antecedent"]), r["Consequent"]): tuple(r)[2:] for r in product_sets.product_rules(found).collect()}
    expected = {}
    for some, number in counts.items():
        for product in some if len(some) > 1 else ():
            others = tuple(p for p in some if p != product)
            confidence = number / counts[others]
            expected[others, product] = (number, confidence, confidence * len(baskets) / counts[(product,)])
    assert rules.keys() == expected.keys()
    assert all(rules[k] == pytest.approx(expected[k]) for k in rules)


def test_growth_sees_only_baskets_with_products_that_are_all_partners(spark, monkeypatch):
    """Four products that pair in a ring have two partners each, but no three of them are a frequent set."""
    seen = []

    class Watched(product_sets.FPGrowth):
        def fit(self, held):
            seen.extend(held.collect())
            return super().fit(held)

    monkeypatch.setattr(product_sets, "FPGrowth", Watched)
    rows = [(f"{a}{b}{i}", p) for a, b in ("ab", "bc", "cd", "ad") for i in range(30) for p in (a, b)]
    rows += [("all", p) for p in "abcd"]
    found = product_sets.frequent_sets(spark.createDataFrame(rows, "InvoiceNo string, StockCode string"), 30, 1)
    assert seen == []
    assert {tuple(r["Products"]): r["Invoices"] for r in found.sets.where("Size > 1").collect()} == {tuple(p): 31 for p in ("ab", "bc", "cd", "ad")}


def test_growth_sees_only_products_with_two_frequent_partners(spark, monkeypatch):
    """Common products that rarely meet would make the search for sets large for nothing."""
    seen = []

    class Watched(product_sets.FPGrowth):
        def fit(self, held):
            seen.extend(p for r in held.collect() for p in r["items"])
            return super().fit(held)

    monkeypatch.setattr(product_sets, "FPGrowth", Watched)
    rows = [(f"I{i}", p) for i in range(90) for p in (("a", "b", "c") if i < 30 else (f"common{i % 2}", f"other{i}", f"more{i}"))]
    found = product_sets.frequent_sets(spark.createDataFrame(rows, "InvoiceNo string, StockCode string"), 30, 1)
    assert set(seen) == {"a", "b", "c"}
    sets = {tuple(r["Products"]): r["Invoices"] for r in found.sets.collect()}
    assert sets["a", "b", "c"] == 30 and sets["common0",] == 30 and len(sets) == 9


def test_no_sets_without_baskets(spark):
    found = product_sets.frequent_sets(spark.createDataFrame([], "InvoiceNo string, StockCode string"))
    assert found.sets.collect() == [] and product_sets.product_rules(found).collect() == []


def peeled(edges):
    """Take off the product with the fewest neighbours left, again and again."""
    around = {}
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    out, depth = {}, 0
    degrees = {n: len(v) for n, v in around.items()}
    while around:
        node = min(around, key=lambda n: len(around[n]))
        depth = max(depth, len(around[node]))
        out[node] = (depth, degrees[node])
        for other in around.pop(node):
            around[other].discard(node)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_cores_match_plain_peeling(spark, seed):
    rng = np.random.default_rng(seed)
    edges = {tuple(sorted(map(str, rng.choice(40, 2, replace=False, p=np.arange(1, 41) / 820)))) for _ in range(60 * seed)}
    edges |= {("x1", "x2"), ("x2", "x3"), ("x1", "x3"), ("x3", "x4")}
    table = spark.createDataFrame([(*e, 5) for e in edges], "ProductA string, ProductB string, Weight long")
    assert {r[0]: (r[1], r[2]) for r in graph.core_numbers(table).collect()} == peeled(edges)


def test_no_cores_without_edges(spark):
    assert graph.core_numbers(spark.createDataFrame([], "ProductA string, ProductB string, Weight long")).collect() == []
