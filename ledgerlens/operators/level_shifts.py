"""Days on which the demand for a product changed for good.

A product's share of all baskets is taken as constant within a segment of days. The
best split into segments weighs how well the shares fit against a penalty for each
segment. It is found exactly, one product a task, by going through the days and
keeping only those starts of the last segment that can still turn out best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT_SCHEMA = "StockCode string, FirstDate date, LastDate date, Baskets bigint, Invoices bigint, Share double"


def _log_part(x: np.ndarray, total: np.ndarray) -> np.ndarray:
    """x ln(x / total), 0 for no x."""
    return x * np.log(np.divide(x, total, out=np.ones(len(x)), where=x > 0))


def best_segments(held: np.ndarray, baskets: np.ndarray, penalty: float, prune: bool = True) -> list[tuple[int, int]]:
    """First day and the day after the last of each segment of least total cost.

    ``held`` of ``baskets`` each day have the product. A segment costs -2 times the
    log-likelihood of its share, and ``penalty``.
    """
    x, total = (np.append(0.0, np.cumsum(v)) for v in (held, baskets))
    days = len(held)
    best, start = np.zeros(days + 1), np.zeros(days + 1, int)
    open_starts = np.array([0])
    for end in range(1, days + 1):
        some, all_ = x[end] - x[open_starts], total[end] - total[open_starts]
        cost = best[open_starts] - 2 * (_log_part(some, all_) + _log_part(all_ - some, all_))
        at = int(cost.argmin())
        best[end], start[end] = cost[at] + penalty, open_starts[at]
        # A start that is worse than a new segment from here on stays worse.
        keep = cost <= best[end] + 1e-9 if prune else np.ones(len(cost), bool)
        open_starts = np.append(open_starts[keep], end)
    segments, end = [], days
    while end:
        segments.append((int(start[end]), end))
        end = int(start[end])
    return segments[::-1]


def sales_level_shifts(baskets: DataFrame, arrivals: DataFrame, penalty: float | None = None) -> DataFrame:
    """Split the days of each product into segments of constant demand: first and last day, baskets, and those with the product.

    ``baskets`` has distinct ``InvoiceNo, StockCode``, ``arrivals`` the ``InvoiceDate`` of
    each invoice. Days are those with a basket. The segments of a product cover all
    of them, also before its first and after its last sale. ``penalty`` is 2 ln(days) by
    default.
    """
    dated = baskets.select("InvoiceNo", "StockCode").join(arrivals.select("InvoiceNo", F.to_date("InvoiceDate").alias("Date")), "InvoiceNo")
    # A calendar of days, which is small whatever the number of invoices.
    days = dated.groupBy("Date").agg(F.count_distinct("InvoiceNo").alias("n")).orderBy("Date").toPandas()
    dates, totals = pd.Series(days["Date"]), days["n"].to_numpy(float)
    least = 2 * np.log(max(1, len(days))) if penalty is None else penalty

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        held = pd.Series(rows["n"].to_numpy(), rows["Date"]).reindex(dates, fill_value=0).to_numpy(float)
        out = []
        for first, end in best_segments(held, totals, least):
            number, some = int(totals[first:end].sum()), int(held[first:end].sum())
            out.append((rows["StockCode"].iloc[0], dates[first], dates[end - 1], number, some, some / number))
        return pd.DataFrame(out, columns=["StockCode", "FirstDate", "LastDate", "Baskets", "Invoices", "Share"])

    sold = dated.groupBy("StockCode", "Date").agg(F.count(F.lit(1)).alias("n"))
    return sold.groupBy("StockCode").applyInPandas(split, SHIFT_SCHEMA)
