"""How customers and product groups change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY
from ledgerlens.functions.text import strip_blank
from ledgerlens.operators import segmentation
from ledgerlens.operators.baskets import NON_PRODUCT_CODES
from ledgerlens.session import cut_lineage


def _month(moment: str):
    return F.trunc(F.to_date(moment), "month")


def cohort_retention(identified: DataFrame) -> DataFrame:
    """Per cohort of first purchase and months since: its size, active customers and their spend.

    Every month up to the last sale is there, also those in which nobody of
    the cohort buys.
    """
    months = cut_lineage(
        identified.groupBy("CustomerID", _month("InvoiceDate").alias("Month")).agg(F.sum(F.col("TotalAmount").cast(MONEY)).alias("Spent"))
    )
    first = months.groupBy("CustomerID").agg(F.min("Month").alias("Cohort"))
    since = F.months_between("Month", "Cohort").cast("int")
    bought = (
        months.join(first, "CustomerID")
        .groupBy("Cohort", since.alias("MonthsSince"))
        .agg(F.count(F.lit(1)).alias("ActiveCustomers"), F.sum("Spent").cast("double").alias("Amount"))
    )
    last = months.agg(F.max("Month").alias("Last"))
    frame = first.groupBy("Cohort").agg(F.count(F.lit(1)).alias("Customers")).crossJoin(F.broadcast(last))
    frame = frame.select(
        "Cohort", "Customers", F.explode(F.sequence(F.lit(0), F.months_between("Last", "Cohort").cast("int"))).alias("MonthsSince")
    )
    return frame.join(bought, ["Cohort", "MonthsSince"], "left").select(
        "Cohort",
        "MonthsSince",
        "Customers",
        F.coalesce("ActiveCustomers", F.lit(0)).alias("ActiveCustomers"),
        F.coalesce("Amount", F.lit(0.0)).alias("Amount"),
    )


def customer_transitions(identified: DataFrame, starts: int = 20) -> DataFrame:
    """RFM and segment of every customer in the earlier and in the later half of the calendar.

    Both halves are segmented together, so a segment means the same in each.
    Columns of a half without purchases are null.
    """
    day = F.to_date("InvoiceDate")
    span = identified.agg(F.min(day).alias("First"), F.max(day).alias("Last"))
    span = span.select(
        F.date_add("Last", 1).alias("End"),
        F.expr("date_add(First, cast(floor((datediff(Last, First) + 1) / 2) as int))").alias("Middle"),
    )
    dated = identified.crossJoin(F.broadcast(span)).withColumn("Later", (day >= F.col("Middle")).cast("int"))
    # One key for a customer in one half, so that the segmentation sees each as a customer.
    halves = dated.select("InvoiceNo", "InvoiceDate", "TotalAmount", (F.col("CustomerID") * 2 + F.col("Later")).alias("CustomerID"))
    per_half = segmentation.customer_totals(halves).crossJoin(F.broadcast(span))
    end = F.when(F.pmod("CustomerID", F.lit(2)) == 1, F.col("End")).otherwise(F.col("Middle"))
    rfm = cut_lineage(
        per_half.select("CustomerID", F.datediff(end, F.to_date("_last")).alias("Recency"), "Frequency", "Monetary")
    )
    columns = ["Recency", "Frequency", "Monetary", "Segment"]
    if rfm.isEmpty():
        placed = rfm.withColumn("Segment", F.lit(None).cast("int"))
    else:
        segments = segmentation.kmeans_segments(segmentation.scaled_rfm_features(rfm), rfm, k=2, starts=starts)
        placed = rfm.join(segments, "CustomerID")
    placed = placed.select(
        F.floor(F.col("CustomerID") / 2).alias("Customer"), F.pmod("CustomerID", F.lit(2)).alias("Later"), *columns
    )
    return placed.groupBy(F.col("Customer").alias("CustomerID")).agg(
        *[F.max(F.when(F.col("Later") == later, F.col(c))).alias(f"{name}{c}") for later, name in enumerate(["Earlier", "Later"]) for c in columns]
    )


def community_trends(clean: DataFrame, communities: DataFrame) -> DataFrame:
    """Monthly invoices and sales of each community of products.

    Community 0 holds all products that ``communities(StockCode, Community)``
    does not name. Months without sales are there, with 0.
    """
    code = F.upper(strip_blank("StockCode"))
    lines = clean.where(F.col("TransactionType") == "Sale").select(
        "InvoiceNo", code.alias("StockCode"), _month("InvoiceDate").alias("Month"), F.col("TotalAmount").cast(MONEY).alias("Spent")
    )
    communities = cut_lineage(communities.select("StockCode", F.col("Community").cast("int")))
    named = lines.where(~F.col("StockCode").isin(*NON_PRODUCT_CODES)).join(communities, "StockCode", "left")
    # Invoices first: a product line never counts its invoice twice.
    per_invoice = cut_lineage(
        named.groupBy(F.coalesce("Community", F.lit(0)).alias("Community"), "Month", "InvoiceNo").agg(F.sum("Spent").alias("Spent"))
    )
    sold = per_invoice.groupBy("Community", "Month").agg(
        F.count(F.lit(1)).alias("Invoices"), F.sum("Spent").cast("double").alias("Amount")
    )
    calendar = per_invoice.agg(F.min("Month").alias("First"), F.max("Month").alias("Last")).where("First IS NOT NULL")
    months = calendar.select(F.explode(F.expr("sequence(First, Last, interval 1 month)")).alias("Month"))
    products = communities.groupBy("Community").agg(F.sort_array(F.collect_list("StockCode")).alias("Products"))
    rest = products.sparkSession.range(1).select(F.lit(0).alias("Community"), F.lit(None).cast("array<string>").alias("Products"))
    return (
        products.unionByName(rest)
        .crossJoin(F.broadcast(months))  # one row for each month of the calendar
        .join(sold, ["Community", "Month"], "left")
        .select(
            "Community",
            "Month",
            "Products",
            F.coalesce("Invoices", F.lit(0)).alias("Invoices"),
            F.coalesce("Amount", F.lit(0.0)).alias("Amount"),
        )
    )
