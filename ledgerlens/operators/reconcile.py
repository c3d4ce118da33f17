"""Forecasts of the parts of a shop that add up to the forecast of the whole.

Each part and the whole are forecast on their own, so they disagree. The closest set
of forecasts that agrees is a weighted least-squares problem, in which a series
gives way the more, the less reliable its history is. No forecast may fall below 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.arrivals import daily_counts

#: What tells series apart: the whole has ``IsWhole`` true and an empty part.
SERIES = ["IsWhole", "Part"]


def nested_counts(arrivals: DataFrame, part: str) -> DataFrame:
    """Daily arrivals of the whole and of each value of ``part``, all on the calendar of the whole."""
    whole = daily_counts(arrivals).withColumns({"IsWhole": F.lit(True), "Part": F.lit("")})
    per_day = arrivals.groupBy(F.col(part).alias("Part"), F.to_date("InvoiceDate").alias("Date")).agg(F.count(F.lit(1)).alias("n"))
    frame = per_day.select("Part").distinct().crossJoin(F.broadcast(whole.select("Date", "WeekdayNumber")))
    parts = frame.join(per_day, ["Part", "Date"], "left").select(
        "Date", F.coalesce("n", F.lit(0)).alias("Invoices"), "WeekdayNumber", F.lit(False).alias("IsWhole"), "Part"
    )
    return whole.unionByName(parts)


def error_variances(split: DataFrame, season: int = 7) -> DataFrame:
    """One more than the mean squared difference between a training count and that of a season earlier."""
    train = split.where(F.col("Split") == "train").select(*SERIES, "Date", "Invoices")
    before = train.select(*SERIES, F.date_add("Date", season).alias("Date"), F.col("Invoices").alias("Before"))
    change = F.pow(F.col("Invoices") - F.col("Before"), 2)
    return train.join(before, [*SERIES, "Date"]).groupBy(*SERIES).agg((1 + F.avg(change)).alias("ErrorVariance"))


def reconciled(base: DataFrame) -> DataFrame:
    """Add ``ReconciledForecast`` to each part's row, and the whole's values as columns ``Whole...``.

    ``base`` has SERIES, ``Date, BaseForecast`` (0 or more) and ``ErrorVariance``.

    The solution moves every part by the same multiple of its variance, and stops
    at 0. Parts are ordered by the multiple at which they leave 0. The right one
    follows from the last part that is above 0 with it.
    """
    whole = base.where("IsWhole").select("Date", *[F.col(c).alias(f"Whole{c}") for c in ("BaseForecast", "ErrorVariance")])
    day = Window.partitionBy("Date")
    leaves_zero = -F.col("BaseForecast") / F.col("ErrorVariance")
    up_to = day.orderBy("LeavesZero", "Part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shift = (F.col("WholeBaseForecast") - F.sum("BaseForecast").over(up_to)) / (F.col("WholeErrorVariance") + F.sum("ErrorVariance").over(up_to))
    parts = base.where("NOT IsWhole").join(F.broadcast(whole), "Date").withColumn("LeavesZero", leaves_zero)
    parts = parts.withColumns({"Shift": shift, "Place": F.count(F.lit(1)).over(up_to)})
    last = F.max(F.when(F.col("Shift") > F.col("LeavesZero"), F.struct("Place", "Shift"))).over(day)["Shift"]
    parts = parts.withColumn("Multiple", F.coalesce(last, F.lit(0.0)))
    moved = F.greatest(F.lit(0.0), F.col("BaseForecast") + F.col("Multiple") * F.col("ErrorVariance"))
    parts = parts.withColumn("ReconciledForecast", moved).withColumn("WholeReconciledForecast", F.sum("ReconciledForecast").over(day))
    return parts.drop("IsWhole", "LeavesZero", "Shift", "Place", "Multiple")
