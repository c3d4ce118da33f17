"""Country forecasts that add up to the shop's."""

import datetime as dt

import numpy as np
import pytest

from ledgerlens.operators import reconcile
from ledgerlens.plans import arrivals


def closest(base, variances, whole, whole_variance):
    """The multiple of the variances at which all adds up, by halving an interval."""
    low, high = -1e6, 1e6
    for _ in range(200):
        middle = (low + high) / 2
        total = np.maximum(0, base + middle * variances).sum() + middle * whole_variance
        low, high = (low, middle) if total > whole else (middle, high)
    return np.maximum(0, base + low * variances)


def test_closest_forecasts_that_add_up(spark):
    rng, rows, expected = np.random.default_rng(13), [], {}
    for i in range(30):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        base = rng.choice([0.0, 0.3, 5.0, 40.0], 6) * rng.random(6) * (i > 0)
        variances, whole, whole_variance = 1 + rng.random(6) * 20, float(rng.choice([0.0, 2.0, 60.0])) * (i > 0), 1 + rng.random() * 50
        rows += [(False, f"c{k}", day, float(b), float(v)) for k, (b, v) in enumerate(zip(base, variances))]
        rows.append((True, "", day, whole, float(whole_variance)))
        expected[day] = closest(base, variances, whole, whole_variance)
    table = spark.createDataFrame(rows, "IsWhole boolean, Part string, Date date, BaseForecast double, ErrorVariance double")
    for r in reconcile.reconciled(table).collect():
        assert r["ReconciledForecast"] == pytest.approx(expected[r["Date"]][int(r["Part"][1])], abs=1e-9)
        assert r["WholeReconciledForecast"] == pytest.approx(expected[r["Date"]].sum(), abs=1e-9)


def test_stored_forecasts_and_scores(spark, sf_dir, tmp_path):
    out = arrivals.reconciled_country_forecasts(spark, sf_dir, f"file:{tmp_path}/report").toPandas()
    assert not out.duplicated(["Country", "Date"]).any() and out["Date"].nunique() == 56
    days = out.groupby("Date")
    assert np.allclose(days["ReconciledForecast"].sum(), days["ShopReconciledForecast"].first())
    assert (out[["BaseForecast", "ReconciledForecast"]] >= 0).all().all() and (out["ErrorVariance"] >= 1).all()
    shop = arrivals.daily_invoice_forecast(spark, sf_dir).toPandas().set_index("Date")
    assert np.allclose(days["Actual"].sum(), shop["Actual"].sort_index())
    assert np.allclose(days["ShopBaseForecast"].first(), shop["SarimaForecast"].sort_index())
    scores = spark.read.parquet(f"file:{tmp_path}/report/scores").toPandas()
    assert len(scores) == 2 * (out["Country"].nunique() + 1)
    one = out[out["Country"] == out["Country"].iloc[0]]
    row = scores[(scores["Part"] == one["Country"].iloc[0]) & (scores["Forecast"] == "Reconciled")].iloc[0]
    assert row["MAE"] == pytest.approx((one["Actual"] - one["ReconciledForecast"]).abs().mean())
