"""The chance that a customer buys again soon, learned from what past customers did.

The model is a logistic regression on the logarithms of recency, frequency and
monetary value. Newton's method needs only sums over all customers: one pass of a
Spark aggregate gives the gradient and the curvature, and the driver solves a
system with four unknowns.
"""

from __future__ import annotations

import datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.segmentation import customer_totals
from ledgerlens.session import cut_lineage

HORIZON_DAYS = 56
FEATURES = ["Recency", "Frequency", "Monetary"]
#: A fit is done when a further step would raise the mean log-likelihood by less than this.
LEAST_GAIN = 1e-14
#: Only features that separate the outcomes perfectly need more steps; their weights have no greatest value.
MOST_STEPS = 60


class LogisticModel(NamedTuple):
    """Weights of the constant and of ln(1 + x) of each feature."""

    weights: tuple[float, ...]

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-_score(self.weights)))


def _inputs() -> list[Column]:
    return [F.lit(1.0), *[F.log1p(F.col(name).cast("double")) for name in FEATURES]]


def _score(weights) -> Column:
    """Weighted sum, held where a probability can still be told from 0 and 1."""
    total = sum((F.lit(float(w)) * x for w, x in zip(weights, _inputs())), F.lit(0.0))
    return F.greatest(F.least(total, F.lit(700.0)), F.lit(-700.0))


def rfm_on(identified: DataFrame, day: datetime.date) -> DataFrame:
    """Recency, frequency and monetary value of each customer from sales up to ``day``, counted to the day after it."""
    until = identified.where(F.to_date("InvoiceDate") <= F.lit(day))
    recency = F.datediff(F.date_add(F.lit(day), 1), F.to_date("_last")).cast("int")
    return customer_totals(until).select("CustomerID", recency.alias("Recency"), F.col("Frequency").cast("bigint"), "Monetary")


def with_outcomes(identified: DataFrame, day: datetime.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """:func:`rfm_on` of ``day``, with ``Outcome`` 1 for those who buy in the ``horizon`` days after it, else 0."""
    date = F.to_date("InvoiceDate")
    buyers = identified.where((date > F.lit(day)) & (date <= F.date_add(F.lit(day), horizon)))
    buyers = buyers.select("CustomerID").distinct().withColumn("Outcome", F.lit(1.0))
    return rfm_on(identified, day).join(buyers, "CustomerID", "left").fillna(0.0, "Outcome")


def fit_logistic(training: DataFrame) -> LogisticModel | None:
    """Maximum-likelihood fit of ``Outcome`` (0 or 1); None if it has fewer than two values."""
    rows = cut_lineage(training.select(*FEATURES, "Outcome"))
    number, mean = rows.agg(F.count(F.lit(1)), F.avg("Outcome")).first()
    if not number or mean in (0.0, 1.0):
        return None

    inputs = _inputs()
    size = len(inputs)
    upper = [(i, j) for i in range(size) for j in range(i, size)]

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean log-likelihood, gradient and curvature."""
        score = _score(weights)
        chance = 1 / (1 + F.exp(-score))
        likelihood = F.col("Outcome") * score - F.greatest(score, F.lit(0.0)) - F.log1p(F.exp(-F.abs(score)))
        slope, bend = F.col("Outcome") - chance, chance * (1 - chance)
        sums = [F.avg(likelihood), *[F.avg(slope * x) for x in inputs], *[F.avg(bend * inputs[i] * inputs[j]) for i, j in upper]]
        values = rows.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        curvature = np.zeros((size, size))
        for (i, j), value in zip(upper, values[1 + size :]):
            curvature[i, j] = curvature[j, i] = value
        return values[0], np.array(values[1 : 1 + size]), curvature

    weights = np.array([np.log(mean / (1 - mean)), *[0.0] * (size - 1)])
    likelihood, slope, curvature = at(weights)
    for _ in range(MOST_STEPS):
        step = np.linalg.lstsq(curvature, slope, rcond=None)[0]
        if slope @ step < LEAST_GAIN:
            break
        # Shorten the step until it does not lead too far.
        while (tried := at(weights + step))[0] < likelihood and np.abs(step).max() > 1e-12:
            step = step / 2
        weights, (likelihood, slope, curvature) = weights + step, tried
    return LogisticModel(tuple(map(float, weights)))


def repurchase_scores(identified: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each customer's present recency, frequency and monetary value, and the probability to buy within ``horizon`` days.

    The model learns from the latest ``horizon`` days: who bought in them, given
    what was known before. The probability is null for everyone if nobody was a
    customer then, or if all or none of them bought again.
    """
    last = identified.agg(F.to_date(F.max("InvoiceDate"))).first()[0]
    if last is None:
        return identified.selectExpr(
            "CustomerID", "cast(0 as int) AS Recency", "0L AS Frequency", "0D AS Monetary", "cast(null as double) AS Probability"
        )
    model = fit_logistic(with_outcomes(identified, last - datetime.timedelta(days=horizon), horizon))
    probability = model.probability() if model else F.lit(None).cast("double")
    return rfm_on(identified, last).withColumn("Probability", probability)


def held_out_score(identified: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """How well a model that has seen no sale of the latest ``horizon`` days foretells who buys in them.

    One row: ``Customers``, ``Buyers``, ``LogLoss``, ``Brier`` (mean squared
    error), ``BaseLogLoss`` (log loss of the earlier share of buyers, the same for all),
    and ``AUC``, the chance that a buyer is scored above another customer, over
    a thousand steps of probability. The last four are null where no model can be
    fitted, and AUC where there is only one outcome.
    """
    last = identified.agg(F.to_date(F.max("InvoiceDate"))).first()[0] or datetime.date(2000, 1, 1)  # any day will do without sales
    cutoff = last - datetime.timedelta(days=horizon)
    earlier = cutoff - datetime.timedelta(days=horizon)
    known = with_outcomes(identified, earlier, horizon)
    model, share = fit_logistic(known), known.agg(F.avg("Outcome")).first()[0]
    scored = with_outcomes(identified, cutoff, horizon).withColumn("P", model.probability() if model else F.lit(None).cast("double"))

    def loss(chance: Column) -> Column:
        return -F.avg(F.when(F.col("Outcome") == 1, F.log(chance)).otherwise(F.log(1 - chance)))

    steps = scored.groupBy(F.round("P", 3).alias("Step")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Outcome").alias("buyers"),
        F.sum(F.pow(F.col("P") - F.col("Outcome"), 2)).alias("squares"),
        (loss(F.col("P")) * F.count("P")).alias("losses"),
        (loss(F.lit(share)) * F.count("P")).alias("base"),
    )
    others = F.col("n") - F.col("buyers")
    below = F.coalesce(F.sum(others).over(Window.orderBy("Step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    steps = steps.withColumn("won", F.when(F.col("Step").isNotNull(), F.col("buyers") * (below + others / 2)))
    customers, buyers = F.sum("n"), F.sum("buyers")
    return steps.agg(
        F.coalesce(customers, F.lit(0)).cast("bigint").alias("Customers"),
        F.coalesce(buyers, F.lit(0.0)).cast("bigint").alias("Buyers"),
        (F.sum("losses") / customers).alias("LogLoss"),
        (F.sum("base") / customers).alias("BaseLogLoss"),
        (F.sum("squares") / customers).alias("Brier"),
        F.try_divide(F.sum("won"), buyers * (customers - buyers)).alias("AUC"),
    )
