"""Days on which the demand for a product changed."""

import datetime as dt

import numpy as np
import pytest

from ledgerlens.operators import level_shifts as ls
from ledgerlens.plans import products


def total_cost(held, baskets, segments, penalty):
    cost = 0.0
    for a, b in segments:
        x, n = held[a:b].sum(), baskets[a:b].sum()
        cost += penalty - 2 * sum(k * np.log(k / n) for k in (x, n - x) if k)
    return cost


@pytest.mark.parametrize("seed", range(5))
def test_pruned_search_equals_the_whole_one(seed):
    rng = np.random.default_rng(seed)
    baskets = rng.integers(1, 60, 90)
    held = rng.binomial(baskets, np.repeat(rng.choice([0, 0.05, 0.3, 0.9], 6), 15))
    costs = [total_cost(held, baskets, ls.best_segments(held, baskets, 5.0, prune), 5.0) for prune in (True, False)]
    assert costs[0] == pytest.approx(costs[1], abs=1e-6)


def test_planted_shifts_are_found(spark):
    rows, days = [], []
    for i in range(60):
        for k in range(20):
            days.append((f"{i}-{k}", dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=i + (i >= 30))))
            rows.append((f"{i}-{k}", "steady"))
            rows += [(f"{i}-{k}", "launched")] * (i >= 20 and k < 8) + [(f"{i}-{k}", "rises")] * (k < (2 if i < 45 else 15))
    out = ls.sales_level_shifts(
        spark.createDataFrame(rows, "InvoiceNo string, StockCode string"), spark.createDataFrame(days, "InvoiceNo string, InvoiceDate timestamp_ntz")
    )
    found = {(r["StockCode"], (r["FirstDate"] - dt.date(2024, 1, 1)).days): (r["Baskets"], r["Invoices"]) for r in out.collect()}
    assert found == {
        ("steady", 0): (1200, 1200),
        ("launched", 0): (400, 0),
        ("launched", 20): (800, 320),
        ("rises", 0): (900, 90),
        ("rises", 46): (300, 225),
    }


def test_segments_cover_every_day_once(spark, sf_dir):
    out = products.sales_level_shifts(spark, sf_dir).toPandas()
    sold = products.merchandise_baskets(spark, sf_dir).groupBy("StockCode").count().toPandas()
    per_product = out.groupby("StockCode")
    assert per_product["Invoices"].sum().to_dict() == dict(zip(sold["StockCode"], sold["count"]))
    assert per_product["Baskets"].sum().nunique() == 1 and out["FirstDate"].min() == per_product["FirstDate"].min().max()
