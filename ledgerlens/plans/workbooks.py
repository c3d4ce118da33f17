"""Jobs over workbook exports: batch ingest with quarantine, and removal of re-sent lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.text import STRIP_PATTERN
from ledgerlens.schema import RAW_COLUMNS
from ledgerlens.session import Workspace, run_folder
from ledgerlens.sources import workbooks
from ledgerlens.sources.tables import read_workbook_files, read_workbook_rows
from ledgerlens.streaming import workbook_stream

LINE_COLUMNS = ["file_name", "row_number", *RAW_COLUMNS]


def ingest_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Parsed lines, quarantine and the chosen export versions."""
    rows = read_workbook_rows(spark, root)
    files = read_workbook_files(spark, root)
    lines, quarantine = workbooks.ingest_workbook_exports(rows, files)
    return {"lines": lines, "quarantine": quarantine, "versions": workbooks.latest_valid_versions(rows, files)}


def ingest_workbook_exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw lines of each file's latest valid export, written as a table and read back.

    The lines and the quarantine are written into a folder of this run; a
    rerun writes a complete new copy, so a stopped run leaves nothing half
    done behind the table it returns.
    """
    parsed = workbooks.parsed_rows(read_workbook_rows(spark, root), read_workbook_files(spark, root))
    # Cells are parsed once; both tables are then split from what is stored.
    lines, quarantine = workbooks.split_parsed(Workspace(spark, "parsed_workbooks").write("rows", parsed))
    out = run_folder(spark, "ingest_workbook_exports")
    quarantine.write.parquet(f"{out}/quarantine")
    lines.write.parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines").select(*LINE_COLUMNS)


def daily_country_sales(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, lines and invoices per country and invoice day of the ingested lines."""
    lines = ingest_report(spark, root)["lines"]
    return workbook_stream.daily_country_sales(workbook_stream.daily_partials(lines))


def resent_row_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines with re-sent copies removed, keeping the first delivery."""
    return workbooks.drop_resent_rows(ingest_report(spark, root)["lines"])


def export_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Changes in quantities and amounts that each corrected export made."""
    return workbooks.export_corrections(read_workbook_rows(spark, root), read_workbook_files(spark, root))


# Reference SQL (DuckDB).

VALID_VERSIONS_CTE = """
WITH man AS (SELECT DISTINCT file_name, exported_at, sheet_name, declared_rows FROM workbook_files),
held AS (
  SELECT file_name, exported_at, sheet_name, count(DISTINCT row_number) AS n FROM workbook_rows GROUP BY ALL
),
valid AS (
  SELECT m.file_name, m.exported_at, m.sheet_name FROM man m LEFT JOIN held h USING (file_name, exported_at, sheet_name)
  WHERE coalesce(h.n, 0) = m.declared_rows
),
"""

# Parses the rows of the export versions in a table "chosen".
TYPED_ROWS_CTE = f"""
cur AS (
  SELECT r.* FROM workbook_rows r JOIN chosen l USING (file_name, exported_at, sheet_name)
  WHERE NOT (InvoiceNo IS NULL AND StockCode IS NULL AND Description IS NULL AND Quantity IS NULL
             AND InvoiceDate IS NULL AND UnitPrice IS NULL AND CustomerID IS NULL AND Country IS NULL)
    AND coalesce(regexp_replace(InvoiceNo, '{STRIP_PATTERN}', '', 'g') <> 'InvoiceNo', true)
),
txt AS (
  SELECT file_name, row_number, exported_at,
    nullif(regexp_replace(InvoiceNo, '{STRIP_PATTERN}', '', 'g'), '') AS inv,
    nullif(regexp_replace(StockCode, '{STRIP_PATTERN}', '', 'g'), '') AS code,
    nullif(Description, '') AS Description,
    nullif(regexp_replace(Quantity, '{STRIP_PATTERN}', '', 'g'), '') AS qty,
    nullif(regexp_replace(InvoiceDate, '{STRIP_PATTERN}', '', 'g'), '') AS dt,
    nullif(regexp_replace(UnitPrice, '{STRIP_PATTERN}', '', 'g'), '') AS price,
    nullif(regexp_replace(CustomerID, '{STRIP_PATTERN}', '', 'g'), '') AS cust,
    nullif(regexp_replace(Country, '{STRIP_PATTERN}', '', 'g'), '') AS Country
  FROM cur
),
typed AS (
  SELECT file_name, row_number, exported_at,
    regexp_replace(inv, '^([0-9]+)\\.0+$', '\\1') AS InvoiceNo,
    regexp_replace(code, '^([0-9]+)\\.0+$', '\\1') AS StockCode,
    Description,
    CASE WHEN regexp_full_match(qty, '[+-]?[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract(qty, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS Quantity,
    CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(dt, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(dt, '%d/%m/%Y %H:%M')
         WHEN regexp_full_match(dt, '[0-9]+(\\.[0-9]+)?')
           THEN TIMESTAMP '1899-12-30 00:00:00' + to_minutes(CAST(round(CAST(dt AS DOUBLE) * 1440) AS BIGINT))
    END AS InvoiceDate,
    CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(price AS DOUBLE) END
      AS UnitPrice,
    cust IS NOT NULL AS cust_given,
    CASE WHEN regexp_full_match(cust, '[+-]?[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract(cust, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS CustomerID,
    Country
  FROM txt
),
good AS (
  SELECT * FROM typed
  WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL
    AND UnitPrice IS NOT NULL AND NOT (cust_given AND CustomerID IS NULL) AND Country IS NOT NULL
)
"""

PARSED_LINES_CTE = (
    VALID_VERSIONS_CTE
    + "chosen AS (SELECT * FROM valid QUALIFY exported_at = max(exported_at) OVER (PARTITION BY file_name)),"
    + TYPED_ROWS_CTE
)

INGEST_WORKBOOK_EXPORTS_SQL = (
    PARSED_LINES_CTE
    + "SELECT file_name, row_number, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, "
    "Country FROM good"
)

RESENT_ROW_DEDUP_SQL = (
    PARSED_LINES_CTE
    + """
SELECT file_name, row_number, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM good
QUALIFY row_number() OVER (
  PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  ORDER BY exported_at, file_name, row_number) = 1
"""
)

# Daily per-country totals of the ingested lines.
DAILY_COUNTRY_SALES_SQL = (
    PARSED_LINES_CTE
    + """
SELECT Country, CAST(InvoiceDate AS DATE) AS Date, count(*) AS Lines, count(DISTINCT InvoiceNo) AS Invoices,
  CAST(sum(CAST(CAST(Quantity AS DOUBLE) * UnitPrice AS DECIMAL(28,4))) AS DOUBLE) AS NetAmount
FROM good GROUP BY Country, CAST(InvoiceDate AS DATE)
"""
)

EXPORT_CORRECTIONS_SQL = (
    VALID_VERSIONS_CTE
    + "chosen AS (SELECT * FROM valid),"
    + TYPED_ROWS_CTE
    + """
, pairs AS (
  SELECT * FROM (SELECT file_name, exported_at, lag(exported_at) OVER (PARTITION BY file_name ORDER BY exported_at) AS earlier FROM valid)
  WHERE earlier IS NOT NULL
),
totals AS (
  SELECT file_name, exported_at, InvoiceNo, StockCode, count(*) AS n, CAST(sum(Quantity) AS BIGINT) AS q,
    sum(CAST(Quantity * UnitPrice AS DECIMAL(28,4))) AS a
  FROM good GROUP BY ALL
),
newer AS (SELECT p.file_name, p.exported_at, t.InvoiceNo, t.StockCode, n, q, a FROM pairs p JOIN totals t USING (file_name, exported_at)),
older AS (
  SELECT p.file_name, p.exported_at, t.InvoiceNo, t.StockCode, n, q, a
  FROM pairs p JOIN totals t ON t.file_name = p.file_name AND t.exported_at = p.earlier
)
SELECT file_name, exported_at, InvoiceNo, StockCode, coalesce(o.n, 0) AS OldLines, coalesce(w.n, 0) AS NewLines,
  coalesce(o.q, 0) AS OldQuantity, coalesce(w.q, 0) AS NewQuantity,
  CAST(coalesce(o.a, 0) AS DOUBLE) AS OldAmount, CAST(coalesce(w.a, 0) AS DOUBLE) AS NewAmount
FROM older o FULL JOIN newer w USING (file_name, exported_at, InvoiceNo, StockCode)
WHERE (o.n, o.q, o.a) IS DISTINCT FROM (w.n, w.q, w.a)
"""
)
