"""What follows from customers' purchases: traced cancellations, recommendations, chances to buy again."""

import datetime
import os
from collections import defaultdict

import numpy as np
import pytest

from helpers import assert_query_matches_sql
from ledgerlens.operators import cancellations, recommendations, repurchase
from ledgerlens.plans import customers, products

START = datetime.datetime(2024, 1, 1)
LINES = "InvoiceNo string, InvoiceDate timestamp_ntz, StockCode string, CustomerID long, Quantity long, TransactionType string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (customers.cancelled_sales, customers.CANCELLED_SALES_SQL),
        (products.customer_recommendations, products.CUSTOMER_RECOMMENDATIONS_SQL),
    ],
    ids=["cancelled_sales", "customer_recommendations"],
)
def test_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_query_matches_sql(job(spark, root), root, sql)


def test_cancellations_match_trying_every_earlier_sale(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        customer = None if rng.random() < 0.1 else int(rng.integers(1, 4))
        moment = START + datetime.timedelta(minutes=int(rng.integers(0, 400)))
        code, cancels = str(rng.choice(["a1", " A1", "B2"])), rng.random() < 0.3
        units = int(rng.integers(1, 30)) * (-1 if cancels and rng.random() < 0.95 else 1)
        rows.append((f"{'C' * cancels}{rng.integers(0, 900)}", moment, code, customer, units, "Cancellation" if cancels else "Sale"))
    rows += rows[:50] + [("9", START, "A1", 1, 5, "Adjustment")]

    expected = []
    for invoice, moment, code, customer, units, kind in rows:
        if kind != "Cancellation":
            continue
        code = code.strip().upper()
        fits = [
            (START - m, i, m)
            for i, m, c, who, number, k in rows
            if k == "Sale" and who == customer is not None and c.strip().upper() == code and m <= moment and number >= -units > 0
        ]
        expected.append((invoice, moment, code, customer, units, *(min(fits)[1:] if fits else (None, None))))
    out = [tuple(r) for r in cancellations.cancelled_sales(spark.createDataFrame(rows, LINES)).collect()]
    assert sorted(out, key=str) == sorted(expected, key=str)


def test_recommendations_match_adding_up_every_edge(spark):
    rng = np.random.default_rng(6)
    codes = [f"P{i:02}" for i in range(30)]
    edges = [(a, b, int(rng.integers(100, 110))) for i, a in enumerate(codes[:25]) for b in codes[i + 1 : 25] if rng.random() < 0.3]
    bought = {(c, codes[int(k)]) for c in range(40) for k in rng.integers(0, 30, rng.integers(1, 20))} | {(99, c) for c in codes}
    expected = []
    for customer in {c for c, _ in bought}:
        own, scores = {p for c, p in bought if c == customer}, defaultdict(int)
        for a, b, weight in edges:
            for one, other in ((a, b), (b, a)):
                if one in own and other not in own:
                    scores[other] += weight
        best = sorted(scores, key=lambda p: (-scores[p], p))[:4]
        expected += [(customer, i + 1, p, f"name {p}" if p != "P03" else "", scores[p]) for i, p in enumerate(best)]
    out = recommendations.recommend_products(
        spark.createDataFrame(sorted(bought), "CustomerID long, StockCode string"),
        spark.createDataFrame(edges, "ProductA string, ProductB string, Weight long"),
        spark.createDataFrame([(c, f"name {c}") for c in codes if c != "P03"], "StockCode string, Label string"),
        n=4,
    )
    assert sorted(map(tuple, out.collect())) == sorted(expected)


def test_recommendations_of_blocks_equal_those_of_one_table(spark, monkeypatch):
    codes = [f"P{i:02}" for i in range(20)]
    edges = spark.createDataFrame([(a, b, 100 + i) for i, a in enumerate(codes) for b in codes[i + 1 :]], "ProductA string, ProductB string, Weight long")
    bought = spark.createDataFrame([(c, codes[(c * k) % 20]) for c in range(60) for k in range(1, 6)], "CustomerID long, StockCode string").distinct()
    labels = spark.createDataFrame([(c, c) for c in codes], "StockCode string, Label string")

    def found():
        return sorted(map(tuple, recommendations.recommend_products(bought, edges, labels, 3).collect()))

    whole = found()
    monkeypatch.setattr(recommendations, "COUNTED_CELLS", 20 * 6)
    monkeypatch.setattr(recommendations, "CUSTOMERS_PER_TASK", 25)
    assert found() == whole and len(whole) == 180



def newton(features, outcomes):
    x, w = np.column_stack([np.ones(len(features)), np.log1p(features)]), np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (outcomes - p))
    return w


def sales(spark, rows):
    return spark.createDataFrame(rows, "InvoiceNo string, InvoiceDate timestamp_ntz, CustomerID long, TotalAmount double")


def frequent_buyers(number=400, days=240):
    """Customers who each buy at a steady rate of their own, so that past frequency tells about the future."""
    rng = np.random.default_rng(7)
    rows = []
    for customer in range(number):
        rate, day = rng.choice([0.004, 0.02, 0.08]), 0.0
        while (day := day + rng.exponential(1 / rate)) < days:
            moment = START + datetime.timedelta(days=int(day), hours=9)
            rows += [(f"{customer}-{int(day)}", moment, customer, float(rng.integers(5, 50)))] * int(rng.integers(1, 3))
    return rows


def by_hand(rows, until):
    """Recency, frequency and monetary value of each customer from sales up to a day."""
    known = defaultdict(list)
    for invoice, moment, customer, amount in rows:
        if moment.date() <= until:
            known[customer].append((moment.date(), invoice, amount))
    return {c: ((until - max(r)[0]).days + 1, len({i for _, i, _ in r}), sum(a for *_, a in r)) for c, r in known.items()}


def test_probabilities_match_numpy(spark):
    rows = frequent_buyers()
    last = max(r[1] for r in rows).date()
    cutoff = last - datetime.timedelta(days=56)
    known, buyers = by_hand(rows, cutoff), {r[2] for r in rows if r[1].date() > cutoff}
    weights = newton(np.array(list(known.values()), float), np.array([float(c in buyers) for c in known]))
    present = by_hand(rows, last)
    out = repurchase.repurchase_scores(sales(spark, rows)).collect()
    assert {r[0]: tuple(r)[1:4] for r in out} == {c: pytest.approx(v) for c, v in present.items()}
    for r in out:
        score = weights @ [1, *np.log1p(r[1:4])]
        assert r["Probability"] == pytest.approx(1 / (1 + np.exp(-score)), abs=1e-7)


def test_held_out_score_tells_buyers_from_others(spark):
    rows = frequent_buyers()
    score = repurchase.held_out_score(sales(spark, rows)).first()
    last = max(r[1] for r in rows).date()
    cutoff, earlier = (last - datetime.timedelta(days=d) for d in (56, 112))
    before, known = by_hand(rows, earlier), by_hand(rows, cutoff)
    bought = {r[2] for r in rows if earlier < r[1].date() <= cutoff}
    weights = newton(np.array(list(before.values()), float), np.array([float(c in bought) for c in before]))
    buyers = {r[2] for r in rows if r[1].date() > cutoff}
    chance = {c: 1 / (1 + np.exp(-weights @ [1, *np.log1p(v)])) for c, v in known.items()}
    wins = [(chance[b] > chance[o]) + (chance[b] == chance[o]) / 2 for b in chance if b in buyers for o in chance if o not in buyers]
    assert (score["Customers"], score["Buyers"]) == (len(known), len(buyers & set(known)))
    assert score["AUC"] == pytest.approx(np.mean(wins), abs=2e-3) and score["AUC"] > 0.7
    assert score["LogLoss"] == pytest.approx(-np.mean([np.log(p if c in buyers else 1 - p) for c, p in chance.items()]), rel=1e-6)
    assert score["LogLoss"] < score["BaseLogLoss"]
    assert score["Brier"] == pytest.approx(np.mean([(p - (c in buyers)) ** 2 for c, p in chance.items()]), rel=1e-6)


def test_no_probability_without_two_outcomes(spark):
    day = datetime.timedelta(days=1)
    rows = [("1", START, 1, 5.0), ("2", START + day, 2, 5.0)]
    assert [r["Probability"] for r in repurchase.repurchase_scores(sales(spark, rows)).collect()] == [None, None]
    rows += [("3", START + 80 * day, 1, 5.0), ("4", START + 80 * day, 2, 5.0)]
    assert [r["Probability"] for r in repurchase.repurchase_scores(sales(spark, rows)).collect()] == [None, None]
    assert repurchase.repurchase_scores(sales(spark, [])).collect() == []
    assert repurchase.held_out_score(sales(spark, [])).first()["Customers"] == 0


def test_separated_outcomes_still_give_probabilities(spark):
    day = datetime.timedelta(days=1)
    rows = [(str(i), START + (i % 3) * day, i % 10, 5.0) for i in range(60)]
    rows += [(str(100 + i), START + 70 * day, i, 5.0) for i in range(5)] + [("x", START, 50, 5.0)]
    out = repurchase.repurchase_scores(sales(spark, rows)).collect()
    assert len(out) == 11 and all(0 <= r["Probability"] <= 1 for r in out)


def test_stored_scores(spark, sf_dir, tmp_path):
    out = customers.repurchase_scores(spark, sf_dir, f"file:{tmp_path}/scores")
    assert out.columns == ["CustomerID", "Recency", "Frequency", "Monetary", "Probability"]
    assert spark.read.parquet(f"file:{tmp_path}/scores/customers").count() == out.count() == customers.sale_rfm(spark, sf_dir).count()
    score = spark.read.parquet(f"file:{tmp_path}/scores/held_out").first()
    assert score["Customers"] > score["Buyers"] > 0 and score["LogLoss"] < score["BaseLogLoss"]
