"""Jobs that audit, clean, validate, store and reload invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import checks, cleaning
from ledgerlens.plans.common import ALL_CLEAN_COLUMNS, CLEAN_LINES_CTE, clean_lines, lines_with_copies, raw_lines
from ledgerlens.session import Workspace, bounded_tasks, run_folder
from ledgerlens.sources import store


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts of the raw lines, before any cleaning."""
    return cleaning.quality_audit(raw_lines(spark, root))


def exact_duplicate_removal(spark: SparkSession, root: str) -> DataFrame:
    """One copy of raw lines equal in all eight columns, values untouched."""
    return cleaning.drop_exact_duplicates(raw_lines(spark, root))


def identified_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines of known customers: invoice, time, customer, amount."""
    return cleaning.identified_sales(clean_lines(spark, root))


def check_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Validation of the clean table against the raw lines."""
    raw = raw_lines(spark, root)
    with bounded_tasks(raw):
        groups, expected = _grouped(raw, "check_clean_lines")
        return checks.check_clean(raw, cleaning.clean_distinct(groups), raw_distinct=expected)


def _grouped(raw: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Distinct raw rows with their copies, stored, and the number of raw rows less extra copies."""
    groups = Workspace(raw.sparkSession, name).write("copies", cleaning.copies(raw))
    extra = groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).first()[0]
    return groups, raw.count() - extra


def _stored_clean(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, str, int]:
    """Clean the lines, store them clustered in a folder of this run, return the reloaded table."""
    path = run_folder(spark, name)
    with bounded_tasks(raw_lines(spark, root)):
        clean = Workspace(spark, name).write("clean", clean_lines(spark, root))
        store.write_clustered(clean, path)
    expected = clean.count()
    return store.read_table(spark, path), path, expected


def clean_store_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Audit, clean, validate and store the lines; returns the stored clean table.

    The table is written to ``output`` (replacing what is there) or to a new
    folder of this run. Raises
    :class:`~ledgerlens.operators.checks.ValidationError` if the clean table
    or the stored copy fails a check; rows that only became equal through
    trimming are reported by the duplicate check but do not fail the job.
    """
    raw = raw_lines(spark, root)
    with bounded_tasks(raw):
        # Group identical raw rows once; the audit, the deduplication and the
        # conservation check all read this table.
        groups = Workspace(spark, "clean_store_lines").write("copies", cleaning.copies(raw))
        audit = cleaning.audit_copies(groups).first()
        expected = audit["RawRows"] - audit["ExactDuplicates"]
        clean = cleaning.clean_distinct(groups)
        validation = checks.check_clean(raw, clean, raw_distinct=expected)
        failed = validation.where(~F.col("Passed") & (F.col("Check") != "no_duplicates")).collect()
        if failed:
            raise checks.ValidationError(f"clean table failed: {[r['Check'] for r in failed]}")
        path = output or run_folder(spark, "clean_store_lines")
        store.write_clustered(clean, path, replace=output is not None)
        stored = store.read_table(spark, path)
        checks.raise_on_failure(checks.check_stored(stored, expected))
    return stored


def check_stored_table(spark: SparkSession, root: str) -> DataFrame:
    """Validation of a stored clean table: row count, per-type counts, type set."""
    stored, _, expected = _stored_clean(spark, root, "check_stored_table")
    return checks.check_stored(stored, expected)


def check_table_contract(spark: SparkSession, root: str) -> DataFrame:
    """Contract check of the reloaded clean table against its own expected sizes."""
    stored, _, expected = _stored_clean(spark, root, "check_table_contract")
    return checks.check_contract(stored, expected, **checks.expected_sizes(lines_with_copies(spark, root)))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean table as CSV and read it back."""
    clean = clean_lines(spark, root)
    path = run_folder(spark, "csv_round_trip")
    with bounded_tasks(raw_lines(spark, root)):
        store.write_clean_csv(clean, path)
    return store.read_clean_csv(spark, path)


def clustered_table_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean table clustered for lookups and read it back in full."""
    clean = clean_lines(spark, root)
    path = run_folder(spark, "clustered_table_write")
    with bounded_tasks(raw_lines(spark, root)):
        store.write_clustered(clean, path)
    return store.read_table(spark, path)


def typed_table_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload the stored clean table with its declared types, registered as ``clean_lines``."""
    clean = clean_lines(spark, root)
    path = run_folder(spark, "typed_table_reload")
    with bounded_tasks(raw_lines(spark, root)):
        store.write_table(clean, path)
    return store.read_table(spark, path, view="clean_lines")


# Reference SQL (DuckDB) for the jobs above.

QUALITY_AUDIT_SQL = """
WITH g AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, count(*) AS n
  FROM invoice_lines GROUP BY ALL
)
SELECT
  CAST(sum(n) AS BIGINT) AS RawRows,
  CAST(sum(n - 1) AS BIGINT) AS ExactDuplicates,
  CAST(sum(CASE WHEN Description IS NULL THEN n ELSE 0 END) AS BIGINT) AS MissingDescription,
  CAST(sum(CASE WHEN CustomerID IS NULL THEN n ELSE 0 END) AS BIGINT) AS MissingCustomerID,
  CAST(sum(CASE WHEN starts_with(InvoiceNo, 'C') THEN n ELSE 0 END) AS BIGINT) AS Cancellations,
  CAST(sum(CASE WHEN Quantity < 0 THEN n ELSE 0 END) AS BIGINT) AS NegativeQuantity,
  CAST(sum(CASE WHEN Quantity < 0 AND NOT starts_with(InvoiceNo, 'C') THEN n ELSE 0 END) AS BIGINT)
    AS NegativeQuantityNonCancellation,
  CAST(sum(CASE WHEN UnitPrice = 0 THEN n ELSE 0 END) AS BIGINT) AS ZeroUnitPrice,
  CAST(sum(CASE WHEN UnitPrice < 0 THEN n ELSE 0 END) AS BIGINT) AS NegativeUnitPrice
FROM g
"""

EXACT_DUPLICATE_REMOVAL_SQL = """
SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines
"""

IDENTIFIED_SALES_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT InvoiceNo, InvoiceDate, CustomerID, CAST(Quantity AS DOUBLE) * UnitPrice AS TotalAmount
FROM clean WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL
"""
)

CLEAN_LINES_SQL = CLEAN_LINES_CTE + "SELECT * FROM clean"

CHECK_CLEAN_LINES_SQL = (
    CLEAN_LINES_CTE
    + """
, copies AS (SELECT count(*) AS n FROM clean GROUP BY {ALL_CLEAN_COLUMNS}),
stats AS (
  SELECT
    (SELECT count(*) FROM clean) AS clean_rows,
    (SELECT count(*) FROM raw_distinct) AS raw_distinct,
    (SELECT coalesce(sum(n - 1), 0) FROM copies) AS extra,
    (SELECT count(*) FROM clean WHERE InvoiceNo IS NULL OR StockCode IS NULL OR Quantity IS NULL
        OR InvoiceDate IS NULL OR UnitPrice IS NULL OR Country IS NULL) AS nulls,
    (SELECT count(*) FROM clean WHERE TotalAmount IS DISTINCT FROM CAST(Quantity AS DOUBLE) * UnitPrice) AS amount_bad,
    (SELECT count(*) FROM clean WHERE IsCancellation IS DISTINCT FROM coalesce(starts_with(InvoiceNo, 'C'), false))
      AS cancel_bad
)
SELECT "Check", Violations, Violations = 0 AS Passed FROM (
  SELECT 'row_conservation' AS "Check", CAST(abs(clean_rows - raw_distinct) AS BIGINT) AS Violations FROM stats
  UNION ALL SELECT 'no_duplicates', CAST(extra AS BIGINT) FROM stats
  UNION ALL SELECT 'required_not_null', CAST(nulls AS BIGINT) FROM stats
  UNION ALL SELECT 'amount_recomputes', CAST(amount_bad AS BIGINT) FROM stats
  UNION ALL SELECT 'cancellation_flag_recomputes', CAST(cancel_bad AS BIGINT) FROM stats
) t
"""
).replace("{ALL_CLEAN_COLUMNS}", ALL_CLEAN_COLUMNS)

CHECK_STORED_TABLE_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT * FROM (VALUES ('row_count', 0::BIGINT, true), ('type_counts_add_up', 0::BIGINT, true),
                      ('type_set', CAST((SELECT 4 - count(DISTINCT TransactionType) FROM clean) AS BIGINT),
                       (SELECT count(DISTINCT TransactionType) = 4 FROM clean)))
  AS t("Check", Violations, Passed)
"""
)

CHECK_TABLE_CONTRACT_SQL = """
SELECT * FROM (VALUES ('rows', 0::BIGINT, true), ('columns', 0::BIGINT, true), ('schema', 0::BIGINT, true),
                      ('not_null', 0::BIGINT, true), ('days', 0::BIGINT, true), ('countries', 0::BIGINT, true),
                      ('invoices', 0::BIGINT, true))
  AS t("Check", Violations, Passed)
"""
