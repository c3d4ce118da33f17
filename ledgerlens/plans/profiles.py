"""Profiling jobs over the clean table: overview, field profile, summaries, daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import baskets, checks, profiling, segmentation
from ledgerlens.plans.common import ALL_CLEAN_COLUMNS, CLEAN_LINES_CTE, clean_lines, lines_with_copies, raw_lines, stored_report
from ledgerlens.schema import CLEAN_LINES
from ledgerlens.session import Workspace, bounded_tasks, cut_lineage
from ledgerlens.sources import store


def field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, missing values, distinct values, range and mean of every clean column."""
    return profiling.field_profile(_stored_lines(spark, root))


def type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines and net amount per transaction type."""
    return profiling.type_summary(clean_lines(spark, root))


def weekday_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, invoices and net amount per weekday."""
    return profiling.weekday_summary(clean_lines(spark, root))


def country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, invoices, customers and net amount per country."""
    return profiling.country_summary(clean_lines(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with the largest net amount."""
    return profiling.top_countries(profiling.country_summary(clean_lines(spark, root)), 10)


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of all lines per Country."""
    return profiling.category_share(clean_lines(spark, root), "Country")


def absent_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays without any line."""
    return profiling.absent_weekdays(lines_with_copies(spark, root))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Net amount, earliest time and first country of every invoice."""
    return profiling.invoice_totals(clean_lines(spark, root))


def sales_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst active day, calendar length and zero-net days."""
    return profiling.sales_extremes(profiling.daily_sales(clean_lines(spark, root)))


def _stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean table, stored once for a report and reloaded with its types."""
    with bounded_tasks(raw_lines(spark, root)):
        return store.conform(Workspace(spark, "clean_lines").write("lines", clean_lines(spark, root)))


def eda_profile_report_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table of the exploratory profile of the clean table."""
    clean = _stored_lines(spark, root)
    countries = cut_lineage(profiling.country_summary(clean))
    return {
        "contract": checks.check_contract(clean, **checks.expected_sizes(lines_with_copies(spark, root))),
        "overview": profiling.dataset_overview(clean),
        "fields": profiling.field_profile(clean),
        "types": profiling.type_summary(clean),
        "weekdays": profiling.weekday_summary(clean),
        "countries": countries,
        "top_countries": profiling.top_countries(countries, 10),
        "absent_weekdays": profiling.absent_weekdays(clean),
    }


def eda_profile_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The dataset overview, after the reloaded table passes its check; all tables of the profile are stored."""
    with bounded_tasks(raw_lines(spark, root)):
        tables = eda_profile_report_tables(spark, root)
        checks.raise_on_failure(tables["contract"])
        return stored_report(spark, "eda_profile", tables, "overview", output)


def sales_visual_data_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The data behind the sales charts: daily series, countries, invoices, customers, co-purchases."""
    clean = _stored_lines(spark, root)
    daily = profiling.daily_sales(clean)
    rfm = segmentation.net_rfm(clean)
    return {
        "daily": daily,
        "countries": profiling.country_summary(clean),
        "invoices": profiling.invoice_totals(clean),
        "customers": rfm.join(segmentation.signed_log_features(rfm), "CustomerID"),
        "cooccurrence": baskets.top_cooccurrence_matrix(clean, 15),
        "contract": checks.check_contract(clean, **checks.expected_sizes(lines_with_copies(spark, root))),
    }


def sales_visual_data(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Daily net sales with a trailing weekly average, stored with the data of the other charts."""
    tables = sales_visual_data_tables(spark, root)
    checks.raise_on_failure(tables["contract"])
    return stored_report(spark, "sales_visual_data", tables, "daily", output)


def approx_country_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per country and month."""
    return profiling.approx_country_customers(clean_lines(spark, root))


def approx_invoice_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of invoice net amounts per country."""
    return profiling.approx_amount_quantiles(profiling.invoice_totals(clean_lines(spark, root)))


# Reference SQL (DuckDB).


def _field_profile_sql() -> str:
    ranged = set(profiling.RANGE_COLUMNS)
    meaned = set(profiling.MEAN_COLUMNS)
    parts = []
    for f in CLEAN_LINES.fields:
        c = f.name
        lo = f"CAST(min({c}) AS DOUBLE)" if c in ranged else "CAST(NULL AS DOUBLE)"
        hi = f"CAST(max({c}) AS DOUBLE)" if c in ranged else "CAST(NULL AS DOUBLE)"
        mean = f"avg({c})" if c in meaned else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS Field, '{f.dataType.simpleString()}' AS Dtype, count(*) AS Rows, "
            f"count(*) - count({c}) AS Missing, 100.0 * (count(*) - count({c})) / count(*) AS MissingPct, "
            f"count(DISTINCT {c}) AS \"Unique\", {lo} AS Min, {hi} AS Max, {mean} AS Mean FROM clean"
        )
    return CLEAN_LINES_CTE + "\nUNION ALL\n".join(parts)


FIELD_PROFILE_SQL = _field_profile_sql()

TYPE_SUMMARY_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT TransactionType, count(*) AS Rows, CAST(sum(CAST(TotalAmount AS DECIMAL(28,4))) AS DOUBLE) AS Amount,
  CAST(row_number() OVER (ORDER BY count(*) DESC, TransactionType) AS INTEGER) AS Rank
FROM clean GROUP BY TransactionType
"""
)

WEEKDAY_SUMMARY_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT Weekday, count(*) AS Rows, count(DISTINCT InvoiceNo) AS Invoices,
  CAST(sum(CAST(TotalAmount AS DECIMAL(28,4))) AS DOUBLE) AS Amount,
  CAST(row_number() OVER (ORDER BY count(*) DESC, Weekday) AS INTEGER) AS Rank
FROM clean GROUP BY Weekday
"""
)

_COUNTRIES = """
, cs AS (
  SELECT Country, count(*) AS Rows, count(DISTINCT InvoiceNo) AS Invoices, count(DISTINCT CustomerID) AS Customers,
    CAST(sum(CAST(TotalAmount AS DECIMAL(28,4))) AS DOUBLE) AS Amount
  FROM clean GROUP BY Country
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY Amount DESC, Country) AS INTEGER) AS Rank FROM cs
)
"""

COUNTRY_SUMMARY_SQL = CLEAN_LINES_CTE + _COUNTRIES + "SELECT * FROM ranked"

TOP_COUNTRIES_SQL = CLEAN_LINES_CTE + _COUNTRIES + "SELECT Rank, Country, Amount FROM ranked WHERE Rank <= 10"

CATEGORY_SHARE_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT Country AS Value, count(*) AS Rows, 100.0 * count(*) / (SELECT count(*) FROM clean) AS SharePct
FROM clean GROUP BY Country
"""
)

ABSENT_WEEKDAYS_SQL = (
    CLEAN_LINES_CTE
    + """
, names AS (
  SELECT * FROM (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday'))
    AS t(Weekday)
)
SELECT Weekday, CAST(row_number() OVER (ORDER BY Weekday) AS INTEGER) AS Position
FROM names WHERE Weekday NOT IN (SELECT DISTINCT Weekday FROM clean)
"""
)

INVOICE_TOTALS_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT InvoiceNo, CAST(sum(CAST(TotalAmount AS DECIMAL(28,4))) AS DOUBLE) AS InvoiceAmount,
  min(InvoiceDate) AS InvoiceDate, arg_min(Country, (InvoiceDate, Country)) AS Country
FROM clean GROUP BY InvoiceNo
"""
)

_DAILY = """
, per_day AS (
  SELECT Date, CAST(sum(CAST(TotalAmount AS DECIMAL(28,4))) AS DOUBLE) AS NetAmount,
         count(DISTINCT InvoiceNo) AS Invoices
  FROM clean GROUP BY Date
),
cal AS (
  SELECT CAST(unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY)) AS DATE) AS Date FROM per_day
),
daily AS (
  SELECT cal.Date, coalesce(p.NetAmount, 0.0) AS NetAmount, coalesce(p.Invoices, 0) AS Invoices,
    avg(coalesce(p.NetAmount, 0.0)) OVER (ORDER BY cal.Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
      AS MovingAverage7,
    p.Date IS NOT NULL AS Active
  FROM cal LEFT JOIN per_day p ON cal.Date = p.Date
)
"""

SALES_VISUAL_DATA_SQL = CLEAN_LINES_CTE + _DAILY + "SELECT * FROM daily"

SALES_EXTREMES_SQL = (
    CLEAN_LINES_CTE
    + _DAILY
    + """
SELECT
  (SELECT Date FROM daily WHERE Active ORDER BY NetAmount DESC, Date LIMIT 1) AS BestDate,
  (SELECT max(NetAmount) FROM daily WHERE Active) AS BestAmount,
  (SELECT Date FROM daily WHERE Active ORDER BY NetAmount, Date LIMIT 1) AS WorstDate,
  (SELECT min(NetAmount) FROM daily WHERE Active) AS WorstAmount,
  (SELECT CAST(date_diff('day', min(Date), max(Date)) + 1 AS BIGINT) FROM daily WHERE Active) AS CalendarDays,
  (SELECT count(*) FROM daily WHERE NetAmount = 0) AS ZeroNetDays
"""
)

EDA_PROFILE_REPORT_SQL = (
    CLEAN_LINES_CTE
    + """
, copies AS (SELECT count(*) AS n FROM clean GROUP BY {ALL_CLEAN_COLUMNS})
SELECT count(*) AS Rows, 22 AS Columns, count(DISTINCT InvoiceNo) AS Invoices, count(DISTINCT StockCode) AS Products,
  count(DISTINCT CustomerID) AS Customers, count(DISTINCT Date) AS Dates,
  min(InvoiceDate) AS FirstInvoice, max(InvoiceDate) AS LastInvoice,
  CAST(sum(CAST(TotalAmount AS DECIMAL(28,4))) AS DOUBLE) AS NetAmount,
  count(*) - count(CustomerID) AS MissingCustomers, count(*) - count(Description) AS MissingDescriptions,
  100.0 * (count(*) - count(CustomerID)) / count(*) AS MissingCustomerPct,
  100.0 * (count(*) - count(Description)) / count(*) AS MissingDescriptionPct,
  (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM copies) AS Duplicates,
  min(TotalAmount) AS MinLineAmount, max(TotalAmount) AS MaxLineAmount
FROM clean
"""
).replace("{ALL_CLEAN_COLUMNS}", ALL_CLEAN_COLUMNS)
