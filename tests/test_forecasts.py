"""Choosing and applying a seasonal model, scoring it, and the Poisson check of daily counts."""

import datetime as dt
import math

import numpy as np
import pytest

from ledgerlens.operators import arrivals, forecast, sarima

MONDAY = dt.date(2024, 1, 1)


def series(spark, counts, key="a"):
    rows = [(key, MONDAY + dt.timedelta(days=i), int(n), i % 7) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "Shop string, Date date, Invoices long, WeekdayNumber int")


def test_the_lowest_criterion_without_an_error_is_chosen(spark):
    rows = [("a", 0, 12.0, None), ("a", 1, 10.0, None), ("a", 2, 10.0, None), ("a", 3, 1.0, "failed"), ("b", 0, None, "failed"), ("b", 1, None, "failed")]
    fitted = spark.createDataFrame(rows, "Shop string, Candidate int, AIC double, Error string")
    chosen = sarima.select_candidates(fitted, ["Shop"]).where("Selected").collect()
    assert [(r["Shop"], r["Candidate"]) for r in chosen] == [("a", 1)]


def test_forecasts_are_counts_and_closed_days_get_none(spark):
    split = forecast.holdout_split(series(spark, range(80)), ["Shop"], test_days=7, min_days=64)
    logs = [math.log(11), -5.0, *[math.log(4)] * 5]
    selected = spark.createDataFrame([("a", True, logs), ("a", False, [9.0] * 7)], "Shop string, Selected boolean, ForecastLog array<double>")
    out = {r["Date"].weekday(): r["SarimaForecast"] for r in sarima.selected_forecast(selected, split, ["Shop"]).collect()}
    first = (MONDAY + dt.timedelta(days=73)).weekday()
    expected = dict.fromkeys(range(7), 3.0) | {first: 10.0, (first + 1) % 7: 0.0, 5: 0.0}
    assert out == pytest.approx(expected)
    nothing = sarima.selected_forecast(selected.where("not Selected"), split, ["Shop"]).collect()
    assert len(nothing) == 7 and all(r["SarimaForecast"] is None for r in nothing)


def test_a_known_model_is_forecast_better_than_by_last_week(spark):
    """Logarithms of counts that keep a weekly pattern, with shocks that one day hands on to the next."""
    rng = np.random.default_rng(11)
    days, level = 420, np.tile([5.0, 5.2, 5.1, 5.3, 5.5, 4.0, 4.5], 60)
    shocks, carried = rng.normal(size=days) * 0.25, np.zeros(days)
    for i in range(1, days):
        carried[i] = 0.5 * carried[i - 1] + shocks[i]
    split = forecast.holdout_split(series(spark, np.rint(np.expm1(level + carried))), ["Shop"])
    fitted = sarima.select_candidates(sarima.fit_candidates(split, ["Shop"]).cache(), ["Shop"])
    rows = {r["Candidate"]: r for r in fitted.collect()}
    assert len(rows) == len(sarima.CANDIDATES) and all(r["Error"] is None for r in rows.values())
    # The pattern never drifts, which takes a seasonal average: the models without one fit worse.
    best = next(r for r in rows.values() if r["Selected"])
    assert best["AIC"] == min(r["AIC"] for r in rows.values())
    assert sarima.CANDIDATES[best["Candidate"]][1][2] == 1

    model = sarima.selected_forecast(fitted, split, ["Shop"], closed_weekdays=()).withColumnRenamed("SarimaForecast", "Forecast")
    naive = forecast.seasonal_naive(split, ["Shop"])
    scores = [forecast.forecast_metrics(f, ["Shop"]) for f in (naive, naive.drop("Forecast").join(model, ["Shop", "Date"]))]
    gain = forecast.forecast_improvement(*scores, ["Shop"]).first()
    assert gain["ImprovementMAE"] > 10 and gain["ImprovementRMSE"] > 10
    assert gain["ImprovementMAE"] == pytest.approx(100 * (gain["BaselineMAE"] - gain["ModelMAE"]) / gain["BaselineMAE"])


def test_improvement_over_a_perfect_baseline_is_not_defined(spark):
    scores = [spark.createDataFrame([s], "MAE double, RMSE double") for s in ((0.0, 4.0), (1.0, 5.0))]
    row = forecast.forecast_improvement(*scores).first()
    assert row["ImprovementMAE"] is None and row["ImprovementRMSE"] == -25.0


def test_poisson_check_matches_numpy(spark):
    counts = np.random.default_rng(12).poisson([3, 4, 5, 6, 7, 9, 0], size=(9, 7)).ravel()[:62]
    row = arrivals.poisson_fit(series(spark, counts)).first()
    weekday = np.arange(62) % 7
    is_open = weekday != 5
    means = np.array([counts[weekday == w].mean() for w in range(7)])[weekday]
    busy = is_open & (means > 0)
    square = ((counts - means)[busy] ** 2 / means[busy]).sum()
    freedom = is_open.sum() - 6
    assert (row["Days"], row["Df"], row["ObservedZeroDays"]) == (is_open.sum(), freedom, (counts[is_open] == 0).sum())
    assert row["ChiSquare"] == pytest.approx(square) and row["DispersionRatio"] == pytest.approx(square / freedom)
    assert row["ExpectedZeroDays"] == pytest.approx(np.exp(-means[is_open]).sum())
    # The tail by adding up the density.
    x = np.linspace(square, square + 400, 2_000_001)
    density = np.exp((freedom / 2 - 1) * np.log(x) - x / 2 - freedom / 2 * math.log(2) - math.lgamma(freedom / 2))
    assert row["PValue"] == pytest.approx(np.trapezoid(density, x), rel=1e-6)
