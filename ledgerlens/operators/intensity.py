"""How busy each hour is: a Poisson process whose intensity follows weekday, hour and month."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import weekday_number
from ledgerlens.functions.stats import safe_ratio
from ledgerlens.operators.arrivals import daily_counts

#: Largest relative difference between fitted and observed sums, and the steps allowed to reach it.
TOLERANCE, MOST_STEPS = 1e-10, 100_000


def hourly_counts(arrivals: DataFrame, keys: list[str] | None = None, closed_weekdays=(5,)) -> DataFrame:
    """Arrivals in every hour of every open day from the first to the last arrival date, empty hours included."""
    keys = list(keys or [])
    days = daily_counts(arrivals, keys).where(~F.col("WeekdayNumber").isin(*closed_weekdays))
    hours = days.select(*keys, "Date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("Hour"))
    counted = arrivals.groupBy(*keys, F.to_date("InvoiceDate").alias("Date"), F.hour("InvoiceDate").alias("Hour")).agg(
        F.count(F.lit(1)).alias("Invoices")
    )
    return hours.join(counted, [*keys, "Date", "Hour"], "left").fillna(0, ["Invoices"])


def fitted_factors(counts: np.ndarray, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors for weekday and hour, and for months, by maximum likelihood.

    ``counts`` holds arrivals by weekday, hour and month, ``days`` the number of
    days by weekday and month. The likelihood is greatest where fitted and
    observed arrivals agree for every weekday and hour and for every month, so
    both sets of factors are scaled in turn until they do.
    """
    slots, months = counts.sum(axis=2), counts.sum(axis=(0, 1))
    month = (months > 0).astype(float)
    for _ in range(MOST_STEPS):
        exposure = (days @ month)[:, None]
        slot = np.divide(slots, exposure, out=np.zeros(slots.shape), where=exposure > 0)
        load = days.T @ slot.sum(axis=1)
        month = np.divide(months, load, out=np.zeros(len(months)), where=load > 0)
        if np.all(np.abs(slot * (days @ month)[:, None] - slots) <= TOLERANCE * slots):
            return slot, month
    raise ValueError("the intensity does not settle: too few days for its months and weekdays")


def arrival_intensity(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The expected arrivals of every hour of :func:`hourly_counts`, as ``Expected``.

    The mean of an hour is a factor for its weekday and hour times one for its
    month. Each key's series is fitted in a task of its own; it has one row an
    hour, however many invoices there are.
    """
    keys = list(keys or [])

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        dates = pd.to_datetime(series["Date"])
        weekday, hour = dates.dt.dayofweek.to_numpy(), series["Hour"].to_numpy()
        month, names = pd.factorize(dates.dt.to_period("M"))
        counts, days = np.zeros((7, 24, len(names))), np.zeros((7, len(names)))
        np.add.at(counts, (weekday, hour, month), series["Invoices"].to_numpy())
        np.add.at(days, (weekday[hour == 0], month[hour == 0]), 1)
        by_slot, by_month = fitted_factors(counts, days)
        return series.assign(Expected=by_slot[weekday, hour] * by_month[month])

    columns = hourly.select(*keys, "Date", "Hour", F.col("Invoices").cast("bigint"))
    schema = columns.withColumn("Expected", F.lit(0.0)).schema
    return columns.groupBy(*keys).applyInPandas(fit, schema)


def intensity_dispersion(intensity: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """How far counts scatter around the fit: about 1 for a Poisson process, more where arrivals come in bursts."""
    keys = list(keys or [])
    expected, month = F.col("Expected"), F.trunc("Date", "month")
    fitted = intensity.where(expected > 0).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Hours"),
        F.sum(F.pow(F.col("Invoices") - expected, 2) / expected).alias("ChiSquare"),
        (F.count_distinct(weekday_number("Date"), "Hour") + F.count_distinct(month) - 1).alias("Parameters"),
    )
    fitted = fitted.withColumn("Df", F.col("Hours") - F.col("Parameters"))
    return fitted.withColumn("Dispersion", safe_ratio(F.col("ChiSquare"), F.col("Df")))
