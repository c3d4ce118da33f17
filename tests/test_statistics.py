"""Small numeric cases with known answers, planted structures and invariants."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.stats import chi2_sf
from ledgerlens.operators import arrivals, forecast, markov, profiling, sarima, segmentation


def series(spark, values, start=dt.date(2024, 1, 1), key=None):
    rows = [((key,) if key else ()) + (start + dt.timedelta(days=i), int(v)) for i, v in enumerate(values)]
    schema = ("Country string, " if key else "") + "Date date, Invoices bigint"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("WeekdayNumber", F.weekday("Date"))


def test_chi_square_tail():
    assert chi2_sf(17.714301, 7) == pytest.approx(0.013328, abs=1e-6)
    assert chi2_sf(36.875312, 14) == pytest.approx(0.000770, abs=1e-6)
    assert chi2_sf(3.0, 4) == pytest.approx(math.exp(-1.5) * 2.5, rel=1e-10)


def test_population_deviation_scaling(spark):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0, 1, 4, 6])], "CustomerID long, x double")
    out = segmentation.standardize(df, {"x": "z"}).orderBy("CustomerID").collect()
    assert out[0]["z"] == pytest.approx((0 - 2.75) / 2.384848, abs=1e-6)


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(4)], "CustomerID long, x double")
    assert {r["z"] for r in segmentation.standardize(df, {"x": "z"}).collect()} == {0.0}


def test_silhouette_is_euclidean(spark):
    pts = spark.createDataFrame(
        [(i, float(x), 0.0, 0.0, lab) for i, (x, lab) in enumerate([(0, 0), (1, 0), (4, 1), (6, 1)])],
        "CustomerID long, ScaledRecency double, ScaledFrequency double, ScaledMonetary double, Segment int",
    )
    row = segmentation.silhouette(pts, pts.select("CustomerID", "Segment"), block_size=2).first()
    assert row["Silhouette"] == pytest.approx(0.653734, abs=1e-6)
    assert (row["Points"], row["Clusters"]) == (4, 2)


def test_exact_percentiles(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 4, 8, 9, 20]], "x double")
    row = profiling.describe_numeric(df, ["x"], (1 / 3, 0.5, 0.9)).first()
    assert [row[1 + 4], row[1 + 5], row[1 + 6]] == pytest.approx([3.333333, 6.0, 14.5], abs=1e-6)


def test_autocorrelation_and_ljung_box(spark):
    s = series(spark, [1, 3, 2, 5, 4, 6])
    ac = {r["Lag"]: r["Autocorrelation"] for r in arrivals.autocorrelations(s, lags=(1,)).collect()}
    assert ac[1] == pytest.approx(0.3, abs=1e-9)
    resid = s.select("Date", F.col("Invoices").cast("double").alias("Residual"))
    lb = forecast.ljung_box(resid, lags=(1,), skip=0).first()
    assert lb["Q"] == pytest.approx(0.096, abs=1e-9)


def test_constant_series_has_no_autocorrelation(spark):
    ac = arrivals.autocorrelations(series(spark, [4] * 10), lags=(1, 2)).collect()
    assert all(r["Autocorrelation"] is None for r in ac)


def test_forecast_metrics(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, 12.0), (20.0, 15.0)], "Actual double, Forecast double")
    row = forecast.forecast_metrics(df).first()
    assert (row["MAE"], row["RMSE"], row["SMAPE"]) == pytest.approx((2.333333, 3.109126, 23.376623), abs=1e-6)


def test_holdout_needs_more_than_63_days(spark):
    assert forecast.holdout_split(series(spark, [1] * 63)).count() == 0
    split = forecast.holdout_split(series(spark, [1] * 64))
    assert split.where("Split = 'train'").count() == 8
    assert split.where("Split = 'test'").agg(F.max("Step")).first()[0] == 56


def test_seasonal_naive_repeats_last_training_week(spark):
    values = list(range(1, 65))
    naive = forecast.seasonal_naive(forecast.holdout_split(series(spark, values))).orderBy("Date").collect()
    assert [r["Forecast"] for r in naive[:8]] == [2, 3, 4, 5, 6, 7, 8, 2]


def test_published_markov_figures(spark):
    counts = {
        ("Low", "Low"): 64, ("Low", "Medium"): 34, ("Low", "High"): 8,
        ("Medium", "Low"): 34, ("Medium", "Medium"): 52, ("Medium", "High"): 21,
        ("High", "Low"): 9, ("High", "Medium"): 21, ("High", "High"): 77,
    }
    rows = [(a, b) for (a, b), n in counts.items() for _ in range(n)]
    trans = spark.createDataFrame(rows, "FromState string, ToState string")
    stats = markov.transition_statistics(markov.transition_matrix(trans)).first()
    assert stats["Transitions"] == 320
    assert stats["Persistence"] == pytest.approx(0.603125)
    assert stats["ChiSquare"] == pytest.approx(132.19962624, abs=1e-7)
    assert (stats["PiLow"], stats["PiMedium"], stats["PiHigh"]) == pytest.approx(
        (0.33836218, 0.33562157, 0.32601624), abs=1e-8
    )


def test_states_are_cut_at_terciles(spark):
    s = series(spark, [1, 2, 4, 8, 9, 20, 7] * 6).where(F.col("WeekdayNumber") != 5)
    states = markov.activity_states(s).collect()
    assert {r["State"] for r in states} <= {"Low", "Medium", "High"}
    q1 = states[0]["Q1"]
    assert all((r["State"] == "Low") == (round(r["ActivityRatio"], 9) <= round(q1, 9)) for r in states)


def test_keyed_run_equals_separate_runs(spark):
    a = series(spark, [3, 0, 5, 1, 7, 2, 0, 4], key="A")
    b = series(spark, [1, 1, 9, 0, 0, 2], start=dt.date(2024, 2, 1), key="B")
    keyed = {r["Country"]: r for r in arrivals.dispersion_statistics(a.unionByName(b), ["Country"]).collect()}
    for name, part in (("A", a), ("B", b)):
        alone = arrivals.dispersion_statistics(part.drop("Country")).first()
        for col in ["Days", "ZeroDays", "Mean", "Variance", "Median", "Max"]:
            assert keyed[name][col] == pytest.approx(alone[col])


def test_kmeans_recovers_planted_blobs(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0, 0], [6, 0, 0], [0, 6, 6]], dtype=float)
    rows = []
    for c, centre in enumerate(centres):
        for _ in range(60):
            p = centre + rng.normal(0, 0.4, 3)
            rows.append((len(rows), float(p[0]), float(p[1]), float(p[2]), c))
    pts = spark.createDataFrame(rows, "CustomerID long, ScaledRecency double, ScaledFrequency double, ScaledMonetary double, truth int")
    rfm = pts.select("CustomerID", F.col("truth").alias("Recency"), F.lit(1.0).alias("Monetary"))
    seg = segmentation.kmeans_segments(pts, rfm, k=3, starts=5, seed=42)
    pairs = seg.join(pts, "CustomerID").select("Segment", "truth").distinct().collect()
    assert len(pairs) == 3
    assert sorted(r["Segment"] for r in pairs) == [0, 1, 2]


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3)) @ np.array([[2.0, 0.5, 0.0], [0.0, 1.0, 0.3], [0.0, 0.0, 0.2]])
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "CustomerID long, a double, b double, c double")
    _, comps, ratios = segmentation.pca_fit(df, ["a", "b", "c"], 2)
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    assert ratios == pytest.approx(vals[order][:2] / vals.sum(), abs=1e-9)
    for k in range(2):
        assert abs(float(np.dot(comps[:, k], vecs[:, order[k]]))) == pytest.approx(1.0, abs=1e-9)
        assert comps[np.argmax(np.abs(comps[:, k])), k] > 0


def test_sarima_candidate_criteria_and_recovery():
    rng = np.random.default_rng(11)
    n = 400
    z = np.zeros(n)
    e = rng.normal(0, 0.3, n)
    for t in range(8, n):
        z[t] = 0.6 * z[t - 1] + e[t]
    y = np.concatenate([np.full(7, 2.0), np.zeros(n - 7)])
    for t in range(7, n):
        y[t] = y[t - 7] + z[t]
    res = sarima.fit_candidate(y, (1, 0, 0), (1, 1, 0), 56)
    k = 4
    n_eff = n - (7 + max(1 + 7, 0 + 1))
    assert res["BIC"] - res["AIC"] == pytest.approx(k * (math.log(n_eff) - 2), abs=1e-9)
    assert len(res["forecast"]) == 56 and np.all(np.isfinite(res["forecast"]))
    const, phi, seasonal_phi = res["params"]
    assert phi == pytest.approx(0.6, abs=0.1)
    assert seasonal_phi == pytest.approx(0.0, abs=0.12)


def test_exact_percentiles_span_partitions(spark):
    rng = np.random.default_rng(9)
    big = rng.exponential(50.0, 5000).round(2)
    small = np.array([3.0, 1.0, 2.0])
    rows = [("big", float(x)) for x in big] + [("small", float(x)) for x in small]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    out = {r["g"]: r for r in profiling.exact_percentiles(df, "x", ["g"], probs, [f"q{i}" for i in range(6)]).collect()}
    for name, values in (("big", big), ("small", small)):
        expected = np.percentile(values, [p * 100 for p in probs])
        got = [out[name][f"q{i}"] for i in range(6)]
        assert got == pytest.approx(list(expected), abs=1e-9)
