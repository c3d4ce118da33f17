"""Cleaning of raw invoice lines into the 22-column clean table.

The steps run in a fixed order: exact duplicates are removed on the raw
values first, and only then are text fields trimmed, so two rows that differ
only in padding both survive (and the duplicate check reports them later).
All steps after deduplication are narrow projections that Spark fuses into one
whole-stage-codegen span; the deduplication is the only shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import weekday_number
from ledgerlens.functions.text import strip_blank
from ledgerlens.schema import CLEAN_COLUMNS, RAW_COLUMNS, WEEKDAY_NAMES
from ledgerlens.session import Workspace


def is_cancellation(invoice_no) -> F.Column:
    """A cancellation invoice number starts with an upper-case ``C``."""
    return F.coalesce(F.col(invoice_no).startswith("C"), F.lit(False))


def copies(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with their number of copies in column ``count`` (one shuffle)."""
    return raw.groupBy(*RAW_COLUMNS).count()


def quality_audit(raw: DataFrame) -> DataFrame:
    """Nine data-quality counts of raw lines, as one row.

    Identical rows are grouped first (one shuffle, with a map-side partial
    count); every other count is a weighted sum over those groups, so the raw
    table is scanned once.
    """
    return audit_copies(copies(raw))


def audit_copies(groups: DataFrame) -> DataFrame:
    """The nine audit counts from distinct raw rows and their copy counts."""
    n = F.col("count")
    cancel = is_cancellation("InvoiceNo")
    negative_qty = F.col("Quantity") < 0

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    return groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("RawRows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("ExactDuplicates"),
        F.coalesce(weighted(F.col("Description").isNull()), F.lit(0)).alias("MissingDescription"),
        F.coalesce(weighted(F.col("CustomerID").isNull()), F.lit(0)).alias("MissingCustomerID"),
        F.coalesce(weighted(cancel), F.lit(0)).alias("Cancellations"),
        F.coalesce(weighted(negative_qty), F.lit(0)).alias("NegativeQuantity"),
        F.coalesce(weighted(negative_qty & ~cancel), F.lit(0)).alias("NegativeQuantityNonCancellation"),
        F.coalesce(weighted(F.col("UnitPrice") == 0), F.lit(0)).alias("ZeroUnitPrice"),
        F.coalesce(weighted(F.col("UnitPrice") < 0), F.lit(0)).alias("NegativeUnitPrice"),
    )


def extra_copies(df: DataFrame) -> DataFrame:
    """Extra copies of rows that are equal in all columns (nulls equal), as one row ``extra``.

    Rows are counted by a hash first. Only those that share theirs are compared
    in full, so the whole table is not shuffled. ``df`` is read twice.
    """
    # Adding 0.0 turns -0.0 into the zero that it equals.
    values = [F.col(c) + F.lit(0.0) if t == "double" else F.col(c) for c, t in df.dtypes]
    hashed = df.withColumn("_hash", F.xxhash64(*values))
    shared = hashed.groupBy("_hash").count().where(F.col("count") > 1).select("_hash")
    shared = Workspace(df.sparkSession, "copies").write("shared", shared)
    groups = hashed.join(shared, "_hash", "left_semi").groupBy("_hash", *df.columns).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("extra"))


def drop_exact_duplicates(raw: DataFrame) -> DataFrame:
    """One copy of rows equal in all eight raw columns; nulls compare equal."""
    return raw.select(*RAW_COLUMNS).dropDuplicates()


def normalize_fields(df: DataFrame) -> DataFrame:
    """Strip white space of any kind from Description and Country; CustomerID as long."""
    return df.withColumns(
        {
            "Description": strip_blank("Description"),
            "Country": strip_blank("Country"),
            "CustomerID": F.col("CustomerID").cast("long"),
        }
    )


def quality_flags(df: DataFrame) -> DataFrame:
    """The six boolean quality flags."""
    return df.withColumns(
        {
            "IsCancellation": is_cancellation("InvoiceNo"),
            "HasCustomerID": F.col("CustomerID").isNotNull(),
            "HasDescription": F.col("Description").isNotNull(),
            "IsZeroPrice": F.col("UnitPrice") == 0,
            "IsNegativePrice": F.col("UnitPrice") < 0,
            "IsNegativeQuantity": F.col("Quantity") < 0,
        }
    )


def classify_transactions(df: DataFrame) -> DataFrame:
    """TransactionType by priority: Cancellation, Adjustment, Sale, Other."""
    return df.withColumn(
        "TransactionType",
        F.when(F.col("IsCancellation"), "Cancellation")
        .when(F.col("Quantity") < 0, "Adjustment")
        .when((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0), "Sale")
        .otherwise("Other"),
    )


def line_amount(df: DataFrame) -> DataFrame:
    """TotalAmount = Quantity × UnitPrice, signed and unrounded."""
    return df.withColumn("TotalAmount", F.col("Quantity").cast("double") * F.col("UnitPrice"))


def calendar_parts(df: DataFrame) -> DataFrame:
    """Date, Year, Month, Day, Hour and the English Weekday name of InvoiceDate."""
    ts = F.col("InvoiceDate")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return df.withColumns(
        {
            "Date": F.to_date(ts),
            "Year": F.year(ts),
            "Month": F.month(ts),
            "Day": F.dayofmonth(ts),
            "Hour": F.hour(ts),
            "Weekday": F.element_at(names, weekday_number(F.to_date(ts)) + 1),
        }
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Raw lines to the clean table: deduplicate, normalise, flag, classify, price, date.

    Nothing is dropped except extra copies of identical raw rows.
    """
    return clean_distinct(drop_exact_duplicates(raw))


def clean_distinct(distinct_raw: DataFrame) -> DataFrame:
    """The clean table from raw rows that are already distinct."""
    return (
        distinct_raw.select(*RAW_COLUMNS)
        .transform(normalize_fields)
        .transform(quality_flags)
        .transform(classify_transactions)
        .transform(line_amount)
        .transform(calendar_parts)
        .select(*CLEAN_COLUMNS)
    )


def sales(clean: DataFrame) -> DataFrame:
    """Sale lines only."""
    return clean.where(F.col("TransactionType") == "Sale")


def identified_sales(clean: DataFrame) -> DataFrame:
    """Sale lines of known customers, projected to invoice, time, customer and amount."""
    return (
        sales(clean)
        .where(F.col("CustomerID").isNotNull())
        .select(
            "InvoiceNo",
            "InvoiceDate",
            "CustomerID",
            (F.col("Quantity").cast("double") * F.col("UnitPrice")).alias("TotalAmount"),
        )
    )
