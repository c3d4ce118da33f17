"""Products that customers buy regularly, and when they are due again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_blank
from ledgerlens.operators.baskets import NON_PRODUCT_CODES
from ledgerlens.session import cut_lineage


def due_reorders(clean: DataFrame, excluded: list[str] = NON_PRODUCT_CODES) -> DataFrame:
    """When each customer's regular products are due, and how far they are overdue on the last day of sales.

    A product is regular once a customer bought it on two days. The typical gap
    and quantity are medians over those days, so one early or huge order does
    not move the due date. Codes are compared trimmed and in upper case; fee
    codes and anonymous sales are left out.
    """
    code = F.upper(strip_blank("StockCode"))
    sales = clean.where((F.col("TransactionType") == "Sale") & F.col("CustomerID").isNotNull())
    per_day = (
        sales.select("CustomerID", code.alias("StockCode"), "Date", "Quantity")
        .where(~F.col("StockCode").isin(*excluded))
        .groupBy("CustomerID", "StockCode", "Date")
        .agg(F.sum("Quantity").alias("Quantity"))
    )
    # A customer and product have at most one row a day, so these windows are bounded by the calendar.
    by_date = Window.partitionBy("CustomerID", "StockCode").orderBy("Date")
    products = cut_lineage(
        per_day.withColumn("Gap", F.date_diff("Date", F.lag("Date").over(by_date)))
        .groupBy("CustomerID", "StockCode")
        .agg(
            F.count(F.lit(1)).alias("PurchaseDays"),
            F.max("Date").alias("LastDate"),
            F.median("Gap").alias("TypicalGap"),
            F.median("Quantity").alias("TypicalQuantity"),
        )
    )
    last_day = products.agg(F.max("LastDate").alias("LastDay"))
    due = F.date_add("LastDate", F.ceil("TypicalGap").cast("int"))
    return (
        products.where("PurchaseDays >= 2")
        .crossJoin(F.broadcast(last_day))
        .withColumn("DueDate", due)
        .withColumn("DaysOverdue", F.date_diff("LastDay", "DueDate"))
        .drop("LastDay")
    )
