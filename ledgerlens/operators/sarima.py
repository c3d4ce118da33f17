"""Seasonal ARIMA candidates fitted per series, in parallel over (series, candidate) groups.

Each group holds one series of daily counts (bounded by the calendar, not by
the number of lines) and one candidate order. The fit runs in NumPy inside
``applyInPandas``: y = ln(1 + count) is seasonally differenced once, and the
ARMA part with a constant is fitted by conditional sum of squares with a
Nelder-Mead search, with no stationarity or invertibility constraint. A
failed fit is a row with an error message, never an exception, so one bad
series cannot fail the job.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.forecast import TEST_DAYS

SEASON = 7

# The six candidate orders: (p, d, q) and seasonal (P, D, Q), all with period 7.
CANDIDATES = [
    ((1, 0, 0), (1, 1, 0)),
    ((1, 0, 1), (1, 1, 0)),
    ((1, 0, 0), (0, 1, 1)),
    ((1, 0, 1), (0, 1, 1)),
    ((2, 0, 1), (1, 1, 0)),
    ((1, 0, 1), (1, 1, 1)),
]


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.convolve(a, b)


def _lag_polys(params: np.ndarray, p: int, q: int, P: int, Q: int):
    """Expanded AR and MA lag polynomials of φ(B)Φ(B^7) and θ(B)Θ(B^7)."""
    i = 1
    phi = params[i : i + p]
    i += p
    theta = params[i : i + q]
    i += q
    sphi = params[i : i + P]
    i += P
    stheta = params[i : i + Q]
    ar = np.concatenate(([1.0], -phi))
    sar = np.zeros(SEASON * P + 1)
    sar[0] = 1.0
    for j in range(P):
        sar[SEASON * (j + 1)] = -sphi[j]
    ma = np.concatenate(([1.0], theta))
    sma = np.zeros(SEASON * Q + 1)
    sma[0] = 1.0
    for j in range(Q):
        sma[SEASON * (j + 1)] = stheta[j]
    return _poly_mul(ar, sar), _poly_mul(ma, sma)


def _residuals(params: np.ndarray, z: np.ndarray, order) -> tuple[np.ndarray, int]:
    """One-step errors of the differenced series, and from where on they count.

    Errors before that depend on values ahead of the series: as many as the
    longest lag of either polynomial, and one more for moving averages.
    """
    p, q, P, Q = order
    ar, ma = _lag_polys(params, p, q, P, Q)
    c = params[0]
    ar_terms = [(k, -ar[k]) for k in range(1, len(ar)) if ar[k] != 0.0]
    ma_terms = [(k, ma[k]) for k in range(1, len(ma)) if ma[k] != 0.0]
    first = len(ar) - 1
    start = max(first, len(ma))
    zl = z.tolist()
    e = [0.0] * len(zl)
    for t in range(first, len(zl)):
        s = zl[t] - c
        for k, a in ar_terms:
            s -= a * zl[t - k]
        for k, b in ma_terms:
            s -= b * e[t - k]
        if not math.isfinite(s) or abs(s) > 1e12:
            return np.full(len(zl), np.nan), start
        e[t] = s
    return np.array(e), start


def _css(params: np.ndarray, z: np.ndarray, order) -> float:
    e, start = _residuals(params, z, order)
    tail = e[start:]
    if tail.size == 0 or not np.all(np.isfinite(tail)):
        return 1e300
    return float(np.dot(tail, tail))


def nelder_mead(f, x0: np.ndarray, max_iter: int = 300, xtol: float = 1e-6, ftol: float = 1e-8):
    """Minimise ``f`` from ``x0``; returns (x, fx, converged)."""
    n = x0.size
    simplex = [x0.astype(float)]
    for i in range(n):
        x = x0.astype(float).copy()
        x[i] = x[i] + (0.05 if x[i] == 0 else 0.05 * abs(x[i]) + 0.05)
        simplex.append(x)
    values = [f(x) for x in simplex]
    for _ in range(max_iter):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        spread_x = max(np.max(np.abs(s - simplex[0])) for s in simplex[1:])
        spread_f = abs(values[-1] - values[0])
        if spread_x <= xtol and spread_f <= ftol * max(1.0, abs(values[0])):
            return simplex[0], values[0], True
        centroid = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        xr = centroid + (centroid - worst)
        fr = f(xr)
        if fr < values[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = f(xe)
            if fe < fr:
                simplex[-1], values[-1] = xe, fe
            else:
                simplex[-1], values[-1] = xr, fr
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (worst - centroid) if fr >= values[-1] else centroid + 0.5 * (xr - centroid)
            fc = f(xc)
            if fc < min(fr, values[-1]):
                simplex[-1], values[-1] = xc, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (s - best) for s in simplex[1:]]
                values = [values[0]] + [f(s) for s in simplex[1:]]
    i = int(np.argmin(values))
    return simplex[i], values[i], False


def fit_candidate(y: np.ndarray, order, seasonal, horizon: int, max_iter: int = 300) -> dict:
    """Fit one candidate to the log series ``y``; return criteria, forecasts and residuals."""
    (p, _, q), (P, _, Q) = order, seasonal
    orders = (p, q, P, Q)
    k = p + q + P + Q + 2
    n_eff = len(y) - (SEASON + max(p + SEASON * P, q + SEASON * Q + 1))
    if n_eff <= k:
        raise ValueError(f"series of {len(y)} days is too short for this order")
    z = y[SEASON:] - y[:-SEASON]
    x0 = np.zeros(1 + p + q + P + Q)
    x0[0] = float(np.mean(z))
    x, sse, converged = nelder_mead(lambda prm: _css(prm, z, orders), x0, max_iter=max_iter * len(x0))
    e, start = _residuals(x, z, orders)
    m = len(z) - start
    if not np.isfinite(sse) or sse >= 1e300 or m <= 0:
        raise ValueError("the likelihood is not finite")
    sigma2 = sse / m
    if sigma2 <= 0:
        raise ValueError("zero residual variance")
    loglik = -0.5 * m * (math.log(2.0 * math.pi * sigma2) + 1.0)
    aic = -2.0 * loglik + 2.0 * k
    bic = -2.0 * loglik + k * math.log(n_eff)
    # Mean forecast of the differenced series (future errors 0), then undo the differencing.
    ar, ma = _lag_polys(x, p, q, P, Q)
    zz = list(z)
    ee = list(np.nan_to_num(e))
    for _ in range(horizon):
        s = x[0]
        t = len(zz)
        for j in range(1, len(ar)):
            s += -ar[j] * zz[t - j]
        for j in range(1, len(ma)):
            if t - j < len(e):
                s += ma[j] * ee[t - j]
        zz.append(s)
        ee.append(0.0)
    yy = list(y)
    for h in range(horizon):
        yy.append(zz[len(z) + h] + yy[len(y) + h - SEASON])
    residuals = np.full(len(y), np.nan)
    residuals[SEASON + start :] = e[start:]
    return {
        "AIC": aic,
        "BIC": bic,
        "Converged": bool(converged),
        "params": [float(v) for v in x],
        "forecast": np.array(yy[len(y) :]),
        "residuals": residuals,
    }


def _order_text(o) -> str:
    return "(" + ",".join(str(v) for v in o) + ")"


def candidate_table(spark) -> DataFrame:
    rows = [(i, _order_text(o), _order_text((*s, SEASON))) for i, (o, s) in enumerate(CANDIDATES)]
    return spark.createDataFrame(rows, "Candidate int, Order string, SeasonalOrder string")


def fit_candidates(split: DataFrame, keys: list[str] | None = None, horizon: int = TEST_DAYS) -> DataFrame:
    """Fit every candidate to every series' training days, one group per (series, candidate).

    Returns (keys..., Candidate, Order, SeasonalOrder, AIC, BIC, Converged,
    Error, ForecastLog array, TrainDates array, Residuals array).
    """
    keys = list(keys or [])
    spark = split.sparkSession
    train = split.where(F.col("Split") == "train").select(*keys, "Date", "Invoices")
    cands = candidate_table(spark)
    grouped = train.crossJoin(F.broadcast(cands.select("Candidate")))
    key_fields = [split.schema[k] for k in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("Candidate", T.IntegerType()),
            T.StructField("AIC", T.DoubleType()),
            T.StructField("BIC", T.DoubleType()),
            T.StructField("Converged", T.BooleanType()),
            T.StructField("Error", T.StringType()),
            T.StructField("ForecastLog", T.ArrayType(T.DoubleType())),
            T.StructField("TrainDates", T.ArrayType(T.DateType())),
            T.StructField("Residuals", T.ArrayType(T.DoubleType())),
        ]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Date")
        cand = int(pdf["Candidate"].iloc[0])
        order, seasonal = CANDIDATES[cand]
        y = np.log1p(pdf["Invoices"].to_numpy(dtype="float64"))
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out["Candidate"] = [cand]
        try:
            res = fit_candidate(y, order, seasonal, horizon)
            out.update(
                AIC=[res["AIC"]],
                BIC=[res["BIC"]],
                Converged=[res["Converged"]],
                Error=[None],
                ForecastLog=[res["forecast"].tolist()],
                TrainDates=[list(pdf["Date"])],
                Residuals=[[None if not np.isfinite(v) else float(v) for v in res["residuals"]]],
            )
        except Exception as exc:  # a failed fit is reported as a row
            out.update(
                AIC=[None], BIC=[None], Converged=[None], Error=[f"{type(exc).__name__}: {exc}"],
                ForecastLog=[None], TrainDates=[None], Residuals=[None],
            )
        return pd.DataFrame(out)

    # The fits are CPU-bound Python on little data: spread the groups over
    # tasks explicitly, since adaptive execution would merge the small shuffle
    # partitions into one and run every fit in a single task.
    groups = (train.select(*keys).distinct().count() if keys else 1) * len(CANDIDATES)
    parts = max(1, min(groups, spark.sparkContext.defaultParallelism * 4))
    fitted = grouped.repartition(parts, *keys, "Candidate").groupBy(*keys, "Candidate").applyInPandas(fit, schema)
    return fitted.join(F.broadcast(cands), "Candidate")


def select_candidates(fitted: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Flag the lowest-AIC candidate without an error per series (failures sort last)."""
    keys = list(keys or [])
    ok = F.col("Error").isNull() & F.col("AIC").isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.when(ok, 0).otherwise(1), F.col("AIC").asc_nulls_last(), F.col("Candidate"))
    return fitted.withColumn("Selected", (F.row_number().over(w) == 1) & ok)


def selected_forecast(selected: DataFrame, split: DataFrame, keys: list[str] | None = None, closed_weekdays=(5,)) -> DataFrame:
    """The chosen model's forecast per test day: expm1, clipped at 0, 0 on closed weekdays."""
    keys = list(keys or [])
    chosen = selected.where("Selected").select(*keys, F.posexplode("ForecastLog").alias("_h", "_f"))
    test = split.where(F.col("Split") == "test").select(*keys, "Date", (F.col("Step") - 1).alias("_h"))
    value = F.greatest(F.expm1("_f"), F.lit(0.0))
    closed = F.weekday("Date").isin(*closed_weekdays) if closed_weekdays else F.lit(False)
    return test.join(chosen, [*keys, "_h"], "left").select(
        *keys, "Date", F.when(F.col("_f").isNull(), F.lit(None)).when(closed, F.lit(0.0)).otherwise(value).alias("SarimaForecast")
    )


def selected_residuals(selected: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The chosen model's one-step residuals on the log scale, by training date."""
    keys = list(keys or [])
    return (
        selected.where("Selected")
        .select(*keys, F.arrays_zip("TrainDates", "Residuals").alias("_z"))
        .select(*keys, F.explode("_z").alias("_r"))
        .select(*keys, F.col("_r.TrainDates").alias("Date"), F.col("_r.Residuals").alias("Residual"))
    )
