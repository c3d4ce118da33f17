"""Inputs shared by the jobs, and the reference definition of the clean table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.text import STRIP_PATTERN
from ledgerlens.operators.cleaning import clean_distinct, clean_transactions
from ledgerlens.schema import CLEAN_COLUMNS
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import read_invoice_lines


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_invoice_lines(spark, root)


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    return clean_transactions(read_invoice_lines(spark, root))


def lines_with_copies(spark: SparkSession, root: str) -> DataFrame:
    """The clean columns of all raw lines, identical copies included.

    For results made of distinct products, invoices or earliest times, which
    copies cannot change. Removing them would shuffle the whole table on all
    of its columns; without that, a scan reads only the columns in use.
    """
    return clean_distinct(read_invoice_lines(spark, root))


def stored_report(spark: SparkSession, name: str, tables: dict[str, DataFrame], main: str, output: str | None = None) -> DataFrame:
    """Store every table of a report in a folder of its own and return the one named ``main``.

    The folder is ``output``, or a new one of this run.
    """
    folder = output or run_folder(spark, name)
    for table, df in tables.items():
        df.write.parquet(f"{folder}/{table}")
    return spark.read.schema(tables[main].schema).parquet(f"{folder}/{main}")


# Every clean column, for grouping by whole rows.
ALL_CLEAN_COLUMNS = ", ".join(CLEAN_COLUMNS)

# The clean table in DuckDB SQL: distinct raw rows, stripped text, flags,
# type, amount and calendar parts. Queries below start with this CTE.
CLEAN_LINES_CTE = f"""
WITH raw_distinct AS (
  SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM invoice_lines
),
clean AS (
  SELECT
    InvoiceNo, StockCode,
    regexp_replace(Description, '{STRIP_PATTERN}', '', 'g') AS Description,
    Quantity, InvoiceDate, UnitPrice,
    CAST(CustomerID AS BIGINT) AS CustomerID,
    regexp_replace(Country, '{STRIP_PATTERN}', '', 'g') AS Country,
    coalesce(starts_with(InvoiceNo, 'C'), false) AS IsCancellation,
    CustomerID IS NOT NULL AS HasCustomerID,
    Description IS NOT NULL AS HasDescription,
    UnitPrice = 0 AS IsZeroPrice,
    UnitPrice < 0 AS IsNegativePrice,
    Quantity < 0 AS IsNegativeQuantity,
    CASE WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 'Cancellation'
         WHEN Quantity < 0 THEN 'Adjustment'
         WHEN Quantity > 0 AND UnitPrice > 0 THEN 'Sale'
         ELSE 'Other' END AS TransactionType,
    CAST(Quantity AS DOUBLE) * UnitPrice AS TotalAmount,
    CAST(InvoiceDate AS DATE) AS Date,
    CAST(year(InvoiceDate) AS INTEGER) AS Year,
    CAST(month(InvoiceDate) AS INTEGER) AS Month,
    CAST(day(InvoiceDate) AS INTEGER) AS Day,
    CAST(hour(InvoiceDate) AS INTEGER) AS Hour,
    dayname(InvoiceDate) AS Weekday
  FROM raw_distinct
)
"""
