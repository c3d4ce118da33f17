"""Profiles and summaries of the clean table.

These run over all transaction types, so amounts are net of cancellations.
Counts of distinct invoices are taken as two-level aggregates (group by key
and invoice, then by key) instead of ``count(DISTINCT)``: partial aggregation
then shrinks the data on the map side and no Expand multiplies the rows.
Rankings are computed on aggregated rows only, whose number is bounded by the
number of groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY, exact_sum
from ledgerlens.operators.cleaning import extra_copies
from ledgerlens.schema import WEEKDAY_NAMES
from ledgerlens.session import Workspace, cut_lineage

# Columns whose least and greatest value are reported, and those whose mean is.
RANGE_COLUMNS = ["Quantity", "UnitPrice", "CustomerID", "TotalAmount", "Year", "Month", "Day", "Hour"]
MEAN_COLUMNS = ["Quantity", "UnitPrice", "TotalAmount", "Hour"]


def _rank(order: list[Column]) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def _distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The number of distinct non-null values of a column, as one row (Field, Unique)."""
    return df.select(column).distinct().agg(F.lit(column).alias("Field"), F.count(column).alias("Unique"))


def field_profile(
    df: DataFrame, range_columns: list[str] = RANGE_COLUMNS, mean_columns: list[str] = MEAN_COLUMNS
) -> DataFrame:
    """Per column: type, rows, missing count and share, distinct non-null values, range and mean."""
    columns = df.columns
    # One pass for rows, missing values, ranges and means (no shuffle).
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        exprs.append(F.count(F.col(c)).alias(f"_n{i}"))
        if c in range_columns:
            exprs.append(F.min(F.col(c)).cast("double").alias(f"_min{i}"))
            exprs.append(F.max(F.col(c)).cast("double").alias(f"_max{i}"))
        if c in mean_columns:
            exprs.append(F.avg(F.col(c)).alias(f"_mean{i}"))
    stats = df.agg(*exprs)
    per_field = F.array(
        *[
            F.struct(
                F.lit(c).alias("Field"),
                F.lit(df.schema[c].dataType.simpleString()).alias("Dtype"),
                F.col(f"_n{i}").alias("_n"),
                (F.col(f"_min{i}") if c in range_columns else F.lit(None).cast("double")).alias("Min"),
                (F.col(f"_max{i}") if c in range_columns else F.lit(None).cast("double")).alias("Max"),
                (F.col(f"_mean{i}") if c in mean_columns else F.lit(None).cast("double")).alias("Mean"),
            )
            for i, c in enumerate(columns)
        ]
    )
    basic = stats.select("_rows", F.inline(per_field))
    # Each column is grouped on its own, so a stored table is read column by column.
    unique = reduce(DataFrame.unionByName, [_distinct_values(df, c) for c in columns])
    return basic.join(unique, "Field", "left").select(
        "Field",
        "Dtype",
        F.col("_rows").cast("bigint").alias("Rows"),
        (F.col("_rows") - F.col("_n")).cast("bigint").alias("Missing"),
        F.try_divide(F.lit(100.0) * (F.col("_rows") - F.col("_n")), F.col("_rows").cast("double")).alias("MissingPct"),
        F.coalesce(F.col("Unique"), F.lit(0)).cast("bigint").alias("Unique"),
        "Min",
        "Max",
        "Mean",
    )


def _per_invoice(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, "InvoiceNo").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("TotalAmount").cast(MONEY)).alias("_amount")
    )


def type_summary(clean: DataFrame) -> DataFrame:
    """Lines and net amount per transaction type, ranked by lines."""
    per = clean.groupBy("TransactionType").agg(
        F.count(F.lit(1)).alias("Rows"), exact_sum("TotalAmount").alias("Amount")
    )
    return per.select(
        "TransactionType",
        F.col("Rows").cast("bigint"),
        "Amount",
        _rank([F.col("Rows").desc(), F.col("TransactionType").asc()]).alias("Rank"),
    )


def weekday_summary(clean: DataFrame) -> DataFrame:
    """Lines, distinct invoices and net amount per weekday, ranked by lines."""
    per = _per_invoice(clean, ["Weekday"]).groupBy("Weekday").agg(
        F.sum("_lines").alias("Rows"),
        F.count(F.lit(1)).alias("Invoices"),
        F.sum("_amount").cast("double").alias("Amount"),
    )
    return per.select(
        "Weekday",
        F.col("Rows").cast("bigint"),
        F.col("Invoices").cast("bigint"),
        "Amount",
        _rank([F.col("Rows").desc(), F.col("Weekday").asc()]).alias("Rank"),
    )


def country_summary(clean: DataFrame) -> DataFrame:
    """Lines, invoices, customers and net amount per country, ranked by net amount."""
    invoices = _per_invoice(clean, ["Country"]).groupBy("Country").agg(
        F.sum("_lines").alias("Rows"),
        F.count(F.lit(1)).alias("Invoices"),
        F.sum("_amount").cast("double").alias("Amount"),
    )
    customers = (
        clean.where(F.col("CustomerID").isNotNull())
        .groupBy("Country", "CustomerID")
        .agg(F.lit(1).alias("_one"))
        .groupBy("Country")
        .agg(F.count(F.lit(1)).alias("Customers"))
    )
    per = invoices.join(customers, "Country", "left")
    return per.select(
        "Country",
        F.col("Rows").cast("bigint"),
        F.col("Invoices").cast("bigint"),
        F.coalesce(F.col("Customers"), F.lit(0)).cast("bigint").alias("Customers"),
        "Amount",
        _rank([F.col("Amount").desc(), F.col("Country").asc()]).alias("Rank"),
    )


def top_countries(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the largest net amount."""
    return summary.where(F.col("Rank") <= n).select("Rank", "Country", "Amount")


def category_share(clean: DataFrame, column: str = "Country") -> DataFrame:
    """Share of all lines held by each value of ``column``; null is its own group."""
    per = clean.groupBy(F.col(column).cast("string").alias("Value")).agg(F.count(F.lit(1)).alias("Rows"))
    total = clean.agg(F.count(F.lit(1)).alias("_all"))
    return per.crossJoin(F.broadcast(total)).select(
        "Value",
        F.col("Rows").cast("bigint"),
        (F.lit(100.0) * F.col("Rows") / F.col("_all")).alias("SharePct"),
    )


def absent_weekdays(clean: DataFrame) -> DataFrame:
    """Weekday names on which no line occurs, with their alphabetical position."""
    spark = clean.sparkSession
    names = spark.createDataFrame([(n,) for n in WEEKDAY_NAMES], "Weekday string")
    seen = clean.select("Weekday").distinct()
    absent = names.join(seen, "Weekday", "left_anti")
    return absent.select("Weekday", _rank([F.col("Weekday").asc()]).alias("Position"))


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Per invoice: net amount, earliest time, and the country of its earliest line."""
    return clean.groupBy("InvoiceNo").agg(
        exact_sum("TotalAmount").alias("InvoiceAmount"),
        F.min("InvoiceDate").alias("InvoiceDate"),
        F.min(F.struct("InvoiceDate", "Country"))["Country"].alias("Country"),
    )


def calendar_frame(per_day: DataFrame, keys: list[str], fill: dict[str, object]) -> DataFrame:
    """Extend a per-day table to every calendar day from its first to its last day, per key.

    The day range of each key is exploded from (min, max) and left-joined with
    the per-day rows; ``fill`` gives the values of the added days.
    """
    bounds = per_day.groupBy(*keys).agg(F.min("Date").alias("_lo"), F.max("Date").alias("_hi"))
    days = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("Date"))
    joined = days.join(per_day, [*keys, "Date"], "left")
    return joined.fillna(fill) if fill else joined


def daily_sales(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per calendar day, gap days included: net amount, distinct invoices, trailing 7-day mean, activity."""
    keys = keys or []
    per_day = (
        _per_invoice(clean, [*keys, "Date"])
        .groupBy(*keys, "Date")
        .agg(F.sum("_amount").cast("double").alias("NetAmount"), F.count(F.lit(1)).alias("Invoices"))
        .withColumn("Active", F.lit(True))
    )
    full = calendar_frame(per_day, keys, {"NetAmount": 0.0, "Invoices": 0, "Active": False})
    w = Window.partitionBy(*keys).orderBy("Date").rowsBetween(-6, 0)
    return full.select(
        *keys,
        "Date",
        "NetAmount",
        F.col("Invoices").cast("bigint"),
        F.avg("NetAmount").over(w).alias("MovingAverage7"),
        "Active",
    )


def sales_extremes(daily: DataFrame) -> DataFrame:
    """Best and worst active day (earliest on ties), calendar length, and zero-net days."""
    active = F.col("Active")
    return daily.agg(
        F.min(F.when(active, F.struct((-F.col("NetAmount")).alias("k"), F.col("Date").alias("d"))))["d"].alias(
            "BestDate"
        ),
        F.max(F.when(active, F.col("NetAmount"))).alias("BestAmount"),
        F.min(F.when(active, F.struct(F.col("NetAmount").alias("k"), F.col("Date").alias("d"))))["d"].alias(
            "WorstDate"
        ),
        F.min(F.when(active, F.col("NetAmount"))).alias("WorstAmount"),
        (F.datediff(F.max(F.when(active, F.col("Date"))), F.min(F.when(active, F.col("Date")))) + 1)
        .cast("bigint")
        .alias("CalendarDays"),
        F.sum(F.when(F.col("NetAmount") == 0, 1).otherwise(0)).cast("bigint").alias("ZeroNetDays"),
    )


DEFAULT_PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def exact_percentiles(df: DataFrame, value: str, groups: list[str], probs, names: list[str] | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group, without gathering a group in one task.

    Equal values of a group become one row with a count before anything is
    ordered, so a value that most rows share is one row too. These rows are
    range-partitioned by (group, value); the ranks that a row covers follow
    from running counts in its partition and the totals of earlier partitions.
    """
    names = names or [f"P{round(p * 100)}" for p in probs]
    base = df.select(*groups, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    counted = base.groupBy(*groups, "_x").agg(F.count(F.lit(1)).alias("_number"))
    ranged = Workspace(df.sparkSession, "percentiles").write(
        "values", counted.repartitionByRange(*groups, "_x").withColumn("_part", F.spark_partition_id())
    )
    parts = ranged.groupBy("_part", *groups).agg(F.sum("_number").alias("_held"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_part",
        *groups,
        F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_earlier"),
        F.sum("_held").over(Window.partitionBy(*groups)).alias("_all"),
    )
    upto = F.sum("_number").over(Window.partitionBy("_part", *groups).orderBy("_x"))
    placed = ranged.withColumn("_upto", upto).join(parts, ["_part", *groups])
    end = F.col("_earlier") + F.col("_upto")

    def at(rank):
        return F.max(F.when((rank < end) & (rank >= end - F.col("_number")), F.col("_x")))

    columns = []
    for p, name in zip(probs, names):
        place = F.lit(float(p)) * (F.col("_all") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        part = F.max(place - F.floor(place))
        columns.append((low + part * (high - low)).alias(name))
    return placed.groupBy(*groups).agg(*columns)


def describe_numeric(df: DataFrame, columns: list[str], percentiles=DEFAULT_PERCENTILES) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated percentiles and max per column."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("Feature"), F.col(c).cast("double").alias("x")) for c in columns])
        ).alias("_p")
    ).select("_p.Feature", "_p.x")
    long = cut_lineage(long)
    agg = long.groupBy("Feature").agg(
        F.count("x").alias("Count"),
        F.avg("x").alias("Mean"),
        F.when(F.count("x") >= 2, F.stddev_samp("x")).alias("Std"),
        F.min("x").alias("Min"),
        F.max("x").alias("Max"),
    )
    names = [f"P{round(p * 100)}" for p in percentiles]
    pct = exact_percentiles(long, "x", ["Feature"], percentiles, names)
    return agg.join(pct, "Feature", "left").select(
        "Feature", F.col("Count").cast("bigint"), "Mean", "Std", "Min", *names, "Max"
    )


def dataset_overview(clean: DataFrame) -> DataFrame:
    """One row describing the whole clean table."""
    n_cols = len(clean.columns)
    base = clean.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_distinct("Date").alias("Dates"),
        F.min("InvoiceDate").alias("FirstInvoice"),
        F.max("InvoiceDate").alias("LastInvoice"),
        exact_sum("TotalAmount").alias("NetAmount"),
        F.sum(F.when(F.col("CustomerID").isNull(), 1).otherwise(0)).alias("MissingCustomers"),
        F.sum(F.when(F.col("Description").isNull(), 1).otherwise(0)).alias("MissingDescriptions"),
        F.min("TotalAmount").alias("MinLineAmount"),
        F.max("TotalAmount").alias("MaxLineAmount"),
    )

    def distinct_count(col: str, name: str) -> DataFrame:
        return (
            clean.where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.lit(1).alias("_one"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    dups = extra_copies(clean).withColumnRenamed("extra", "Duplicates")
    one = (
        base.crossJoin(distinct_count("InvoiceNo", "Invoices"))
        .crossJoin(distinct_count("StockCode", "Products"))
        .crossJoin(distinct_count("CustomerID", "Customers"))
        .crossJoin(dups)
    )
    return one.select(
        F.col("Rows").cast("bigint"),
        F.lit(n_cols).cast("int").alias("Columns"),
        F.col("Invoices").cast("bigint"),
        F.col("Products").cast("bigint"),
        F.col("Customers").cast("bigint"),
        F.col("Dates").cast("bigint"),
        "FirstInvoice",
        "LastInvoice",
        "NetAmount",
        F.coalesce("MissingCustomers", F.lit(0)).cast("bigint").alias("MissingCustomers"),
        F.coalesce("MissingDescriptions", F.lit(0)).cast("bigint").alias("MissingDescriptions"),
        F.try_divide(F.lit(100.0) * F.col("MissingCustomers"), F.col("Rows").cast("double")).alias("MissingCustomerPct"),
        F.try_divide(F.lit(100.0) * F.col("MissingDescriptions"), F.col("Rows").cast("double")).alias(
            "MissingDescriptionPct"
        ),
        F.col("Duplicates").cast("bigint"),
        "MinLineAmount",
        "MaxLineAmount",
    )


def approx_country_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per (Country, Month), with exact line counts.

    HyperLogLog++ keeps a fixed-size sketch per group, so the shuffle carries
    sketches rather than customer ids however large the table is.
    """
    month = F.trunc(F.col("Date"), "month").alias("Month")
    return clean.groupBy("Country", month).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("Customers"),
        F.count(F.lit(1)).cast("bigint").alias("Lines"),
    )


def approx_amount_quantiles(
    totals: DataFrame, percentiles=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of invoice amounts per country with bounded-memory sketches."""
    q = F.percentile_approx("InvoiceAmount", list(percentiles), accuracy)
    names = [f"P{round(p * 100)}" for p in percentiles]
    agg = totals.groupBy("Country").agg(F.count(F.lit(1)).cast("bigint").alias("Invoices"), q.alias("_q"))
    return agg.select("Country", "Invoices", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])

