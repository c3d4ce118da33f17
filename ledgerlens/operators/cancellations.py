"""Tracing cancellations back to the sales that they undo.

A cancellation does not name its invoice. The sale it belongs to is the latest
earlier one of the same product to the same customer that had at least as many
units. An as-of join cannot ask for that, since the latest sale may be too small.
So the events of each customer and product are read in order of time, keeping only
sales that can still be the answer: a later sale with more units rules out all
earlier ones with fewer. What is kept is sorted by units and stays short, however
many sales there are.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_blank

TRACED_SCHEMA = (
    "InvoiceNo string, InvoiceDate timestamp_ntz, StockCode string, CustomerID bigint, Quantity bigint, "
    "SaleInvoiceNo string, SaleInvoiceDate timestamp_ntz"
)


def cancelled_sales(clean: DataFrame) -> DataFrame:
    """Every cancellation line with the invoice and time of the sale that it undoes.

    The sale is the latest one not after the cancellation with the same customer,
    the same code (stripped, upper case) and at least the cancelled units; of
    several at the same time, the one with the smallest InvoiceNo. It is null if
    there is none, if the customer is not known or if no units are cancelled.
    A sale can be traced from several cancellations.
    """
    lines = clean.select("InvoiceNo", "InvoiceDate", F.upper(strip_blank("StockCode")).alias("StockCode"), "CustomerID", "Quantity", "TransactionType")
    cancelled = lines.where(F.col("TransactionType") == "Cancellation").drop("TransactionType")
    traceable = F.col("CustomerID").isNotNull() & (F.col("Quantity") < 0)
    bought = lines.where((F.col("TransactionType") == "Sale") & F.col("CustomerID").isNotNull())
    key = ["CustomerID", "StockCode"]
    # Only what somebody cancelled needs its sales, and equal ones count once.
    bought = bought.join(cancelled.where(traceable).select(*key).distinct(), key, "left_semi")
    bought = bought.groupBy(*key, "InvoiceDate", "Quantity").agg(F.min("InvoiceNo").alias("InvoiceNo"))
    events = cancelled.where(traceable).withColumn("IsSale", F.lit(False)).unionByName(bought.withColumn("IsSale", F.lit(True)))
    ordered = events.repartition(*key).sortWithinPartitions(*key, "InvoiceDate", F.desc("IsSale"), F.desc("InvoiceNo"))
    nothing = cancelled.where(~F.coalesce(traceable, F.lit(False))).select(
        "*", F.lit(None).cast("string").alias("SaleInvoiceNo"), F.lit(None).cast("timestamp_ntz").alias("SaleInvoiceDate")
    )
    return ordered.mapInPandas(_trace, TRACED_SCHEMA).unionByName(nothing)


def _trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pass over ordered events; a customer's product may continue in the next batch."""
    current, units, sales = None, [], []
    for batch in batches:
        found = []
        columns = ["CustomerID", "StockCode", "IsSale", "Quantity", "InvoiceNo", "InvoiceDate"]
        for customer, code, is_sale, quantity, invoice, moment in zip(*(batch[c] for c in columns)):
            if (customer, code) != current:
                current, units, sales = (customer, code), [], []
            if is_sale:
                # ``units`` holds minus the units of ``sales``, in rising order.
                while units and -units[-1] <= quantity:
                    units.pop()
                    sales.pop()
                units.append(-quantity)
                sales.append((invoice, moment))
            else:
                enough = bisect_right(units, quantity)
                found.append(sales[enough - 1] if enough else (None, None))
        out = batch[~batch["IsSale"]].drop(columns="IsSale")
        out["SaleInvoiceNo"] = pd.Series([f[0] for f in found], out.index, dtype=object)
        out["SaleInvoiceDate"] = pd.Series([f[1] for f in found], out.index, dtype="datetime64[us]")
        yield out
