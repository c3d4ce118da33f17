"""Stored clean tables: plain and clustered Parquet, and CSV exchange files.

Writers replace earlier output only when asked (``replace=True``); readers
restore the declared clean schema, so later jobs see the same types whether
the table came from Parquet or CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import CLEAN_COLUMNS, CLEAN_LINES

# Options under which CSV output reads back to the same values: no trimming
# of leading or trailing blanks, quotes escaped by doubling, records that may
# span lines, nulls written as nothing and empty strings as a quoted "".
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# Columns that get Parquet bloom filters, so point lookups skip row groups.
BLOOM_COLUMNS = ["InvoiceNo", "CustomerID", "Country"]


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def conform(df: DataFrame) -> DataFrame:
    """Select the 22 clean columns in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_LINES.fields])


def write_clean_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write the clean table as gzipped CSV files with a header line.

    As plain text, a line takes many times the space that it has in the store.
    """
    conform(df).write.mode(_mode(replace)).options(**CSV_OPTIONS, compression="gzip").csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read clean CSV output with the explicit clean schema, failing on malformed records."""
    # A missing value is read as this mark, and then as null; a quoted "" stays an empty text.
    options = dict(CSV_OPTIONS, mode="FAILFAST", emptyValue="", nullValue="\x00missing\x00")
    return spark.read.schema(CLEAN_LINES).options(**options).csv(path)


ROWS_PER_FILE = 10_000_000


def write_table(df: DataFrame, path: str, replace: bool = False) -> None:
    """Store the clean table as Parquet."""
    conform(df).write.mode(_mode(replace)).parquet(path)


def write_clustered(df: DataFrame, path: str, replace: bool = False, files: int | None = None) -> None:
    """Store the clean table laid out for lookups.

    One folder per TransactionType (partition pruning); within a type, rows are
    range-partitioned and sorted by Date, so each file covers a narrow date
    range and Parquet min/max statistics skip the rest; bloom filters on
    invoice, customer and country let point lookups skip row groups. Spark
    chooses the number of files by size unless ``files`` sets it, and no file
    holds more than ROWS_PER_FILE rows.
    """
    data, order = conform(df), ["TransactionType", "Date", "InvoiceNo"]
    laid_out = (data.repartitionByRange(files, *order) if files else data.repartitionByRange(*order)).sortWithinPartitions(
        "TransactionType", "Date", "InvoiceNo"
    )
    writer = laid_out.write.mode(_mode(replace)).option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("TransactionType")
    for col in BLOOM_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Scan a stored clean table and restore its declared types and column order.

    With ``view`` the table is also registered as a temporary view for SQL.
    """
    df = conform(spark.read.parquet(path))
    if view:
        df.createOrReplaceTempView(view)
    return df


__all__ = [
    "CLEAN_COLUMNS",
    "conform",
    "read_clean_csv",
    "read_table",
    "write_clean_csv",
    "write_clustered",
    "write_table",
]
