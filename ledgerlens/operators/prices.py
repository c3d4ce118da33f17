"""The price history of products, read from their sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY
from ledgerlens.functions.text import strip_blank
from ledgerlens.operators.baskets import NON_PRODUCT_CODES


def price_periods(clean: DataFrame, excluded: list[str] = NON_PRODUCT_CODES) -> DataFrame:
    """Periods in which a product sold at one price, with what was sold in them.

    A day's price is the most frequent one of its sale lines, the lowest on ties.
    A period joins neighbouring selling days with the same price; days without
    sales do not part it. ``Lines``, ``Units`` and ``Amount`` count all sales of
    these days, at whatever price.

    Lines are first summed by day and price, so what is ordered in time has at
    most one row for each product and day.
    """
    sold = clean.where(F.col("TransactionType") == "Sale")
    sold = sold.withColumn("StockCode", F.upper(strip_blank("StockCode"))).where(~F.col("StockCode").isin(*excluded))
    prices = sold.groupBy("StockCode", "Date", "UnitPrice").agg(
        F.count(F.lit(1)).alias("Lines"), F.sum("Quantity").alias("Units"), F.sum(F.col("TotalAmount").cast(MONEY)).alias("Amount")
    )
    usual = F.max(F.struct("Lines", (-F.col("UnitPrice")).alias("minus")))
    days = prices.groupBy("StockCode", "Date").agg(
        (-usual["minus"]).alias("Price"), F.sum("Lines").alias("Lines"), F.sum("Units").alias("Units"), F.sum("Amount").alias("Amount")
    )
    in_time = Window.partitionBy("StockCode").orderBy("Date")
    is_new = F.coalesce((F.col("Price") != F.lag("Price").over(in_time)).cast("int"), F.lit(1))
    days = days.withColumn("IsNew", is_new).withColumn("Period", F.sum("IsNew").over(in_time))
    return days.groupBy("StockCode", "Period").agg(
        F.min("Date").alias("FirstDate"),
        F.max("Date").alias("LastDate"),
        F.first("Price").alias("Price"),
        F.count(F.lit(1)).alias("SaleDays"),
        F.sum("Lines").alias("Lines"),
        F.sum("Units").alias("Units"),
        F.sum("Amount").cast("double").alias("Amount"),
    ).drop("Period")
