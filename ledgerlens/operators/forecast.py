"""Hold-out forecasts of daily counts: split, seasonal naive baseline, metrics, residual tests.

All operators are keyed, so a forecast per country is one job; every step is
a join or an aggregate over the per-day series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import chi2_upper_tail, safe_ratio

TEST_DAYS = 56
MIN_DAYS = 64  # a series of 63 days or fewer is too short


class SeriesTooShort(ValueError):
    """Raised when a single series is too short to hold out a test period."""


def holdout_split(counts: DataFrame, keys: list[str] | None = None, test_days: int = TEST_DAYS, min_days: int = MIN_DAYS) -> DataFrame:
    """Mark the last ``test_days`` days of each series 'test' and the rest 'train'.

    Series shorter than ``min_days`` days give no rows. Step is the 1-based
    position of a day within its split.
    """
    keys = list(keys or [])
    span = counts.groupBy(*keys).agg(F.min("Date").alias("_lo"), F.max("Date").alias("_hi"))
    span = span.where(F.datediff("_hi", "_lo") + 1 >= min_days)
    joined = counts.join(span, keys) if keys else counts.crossJoin(F.broadcast(span))
    from_end = F.datediff("_hi", "Date")
    is_test = from_end < test_days
    return joined.select(
        *keys,
        "Date",
        "Invoices",
        F.when(is_test, "test").otherwise("train").alias("Split"),
        F.when(is_test, F.lit(test_days) - from_end).otherwise(F.datediff("Date", "_lo") + 1).cast("int").alias("Step"),
    )


def seasonal_naive(split: DataFrame, keys: list[str] | None = None, season: int = 7) -> DataFrame:
    """Repeat the last training week over the test days: (keys..., Date, Actual, Forecast)."""
    keys = list(keys or [])
    train = split.where(F.col("Split") == "train")
    n_train = train.groupBy(*keys).agg(F.max("Step").alias("_n"))
    test = split.where(F.col("Split") == "test")
    test = test.join(n_train, keys) if keys else test.crossJoin(F.broadcast(n_train))
    test = test.withColumn("_src", F.col("_n") - season + 1 + F.pmod(F.col("Step") - 1, F.lit(season)))
    src = train.select(*keys, F.col("Step").alias("_src"), F.col("Invoices").alias("_f"))
    return test.join(src, [*keys, "_src"], "left").select(
        *keys, "Date", F.col("Invoices").cast("double").alias("Actual"), F.col("_f").cast("double").alias("Forecast")
    )


def forecast_metrics(df: DataFrame, keys: list[str] | None = None, actual: str = "Actual", forecast: str = "Forecast") -> DataFrame:
    """Days, MAE, RMSE and symmetric MAPE (rows where both values are 0 are skipped)."""
    keys = list(keys or [])
    a, f = F.col(actual), F.col(forecast)
    denom = F.abs(a) + F.abs(f)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("Days"),
        F.avg(F.abs(a - f)).alias("MAE"),
        F.sqrt(F.avg(F.pow(a - f, 2))).alias("RMSE"),
        F.avg(F.when(denom > 0, F.lit(2.0) * F.abs(a - f) / denom)).alias("_s"),
    )
    return agg.select(*keys, "Days", "MAE", "RMSE", (F.lit(100.0) * F.col("_s")).alias("SMAPE"))


def forecast_improvement(baseline: DataFrame, model: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Percentage reduction of MAE and RMSE of ``model`` against ``baseline``."""
    keys = list(keys or [])
    b = baseline.select(*keys, F.col("MAE").alias("BaselineMAE"), F.col("RMSE").alias("BaselineRMSE"))
    m = model.select(*keys, F.col("MAE").alias("ModelMAE"), F.col("RMSE").alias("ModelRMSE"))
    j = b.join(m, keys) if keys else b.crossJoin(m)

    def gain(base: str, mod: str):
        return safe_ratio(F.lit(100.0) * (F.col(base) - F.col(mod)), F.col(base))

    return j.select(
        *keys,
        "BaselineMAE",
        "ModelMAE",
        gain("BaselineMAE", "ModelMAE").alias("ImprovementMAE"),
        "BaselineRMSE",
        "ModelRMSE",
        gain("BaselineRMSE", "ModelRMSE").alias("ImprovementRMSE"),
    )


def seasonal_differences(split: DataFrame, keys: list[str] | None = None, season: int = 7) -> DataFrame:
    """r(t) = y(t) − y(t − season) with y = ln(1 + count), on training days."""
    keys = list(keys or [])
    train = split.where(F.col("Split") == "train").withColumn("_y", F.log1p(F.col("Invoices").cast("double")))
    prev = train.select(*keys, F.date_add("Date", season).alias("Date"), F.col("_y").alias("_y0"))
    return train.join(prev, [*keys, "Date"], "left").select(*keys, "Date", (F.col("_y") - F.col("_y0")).alias("Residual"))


def ljung_box(residuals: DataFrame, keys: list[str] | None = None, lags=(7, 14), skip: int = 14) -> DataFrame:
    """Ljung-Box Q, degrees of freedom and p-value of a residual series at each lag.

    Missing residuals and then the first ``skip`` are dropped. The classical
    autocorrelation uses one overall mean and one denominator.
    """
    keys = list(keys or [])
    max_lag = max(lags)
    pos = Window.partitionBy(*keys).orderBy("Date")
    kept = (
        residuals.where(F.col("Residual").isNotNull() & ~F.isnan("Residual"))
        .withColumn("_i", F.row_number().over(pos))
        .where(F.col("_i") > skip)
        .withColumn("_t", F.col("_i") - skip)
    )
    moments = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.avg("Residual").alias("_mu"))
    centred = (kept.join(moments, keys) if keys else kept.crossJoin(F.broadcast(moments))).withColumn(
        "_z", F.col("Residual") - F.col("_mu")
    )
    denom = centred.groupBy(*keys).agg(F.sum(F.col("_z") * F.col("_z")).alias("_ss"), F.first("_n").alias("_n"))
    shifted = centred.select(*keys, "_t", "_z", F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("k"))
    ahead = centred.select(*keys, F.col("_t").alias("_t2"), F.col("_z").alias("_z2"))
    prods = shifted.join(ahead, [*[shifted[c] == ahead[c] for c in keys], shifted["_t"] + shifted["k"] == ahead["_t2"]])
    acf = prods.groupBy(*[shifted[c] for c in keys], "k").agg(F.sum(F.col("_z") * F.col("_z2")).alias("_num"))
    acf = acf.join(denom, keys) if keys else acf.crossJoin(denom)
    terms = acf.select(
        *keys,
        "k",
        "_n",
        (F.pow(safe_ratio(F.col("_num"), F.col("_ss")), 2) / (F.col("_n") - F.col("k"))).alias("_term"),
    )
    lag_table = terms.sparkSession.createDataFrame([(int(l),) for l in lags], "Lag int")
    q = (
        terms.crossJoin(F.broadcast(lag_table))
        .where(F.col("k") <= F.col("Lag"))
        .groupBy(*keys, "Lag")
        .agg(F.first("_n").alias("_n"), F.sum("_term").alias("_s"))
        .select(*keys, "Lag", (F.col("_n") * (F.col("_n") + 2) * F.col("_s")).alias("Q"))
    )
    return q.select(*keys, "Lag", "Q", F.col("Lag").alias("Df"), chi2_upper_tail(F.col("Q"), F.col("Lag")).alias("PValue"))
