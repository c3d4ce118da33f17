"""Schemas of the raw and clean invoice-line tables and the workbook inputs."""

from pyspark.sql import types as T

RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

RAW_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)

FLAG_COLUMNS = [
    "IsCancellation",
    "HasCustomerID",
    "HasDescription",
    "IsZeroPrice",
    "IsNegativePrice",
    "IsNegativeQuantity",
]

CLEAN_LINES = T.StructType(
    list(RAW_LINES.fields)
    + [T.StructField(name, T.BooleanType()) for name in FLAG_COLUMNS]
    + [
        T.StructField("TransactionType", T.StringType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Hour", T.IntegerType()),
        T.StructField("Weekday", T.StringType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_LINES.fields]

# The four transaction types, in the order they are tested.
TRANSACTION_TYPES = ["Sale", "Cancellation", "Adjustment", "Other"]

# Columns that must never be null in a clean table.
REQUIRED_COLUMNS = ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "Country"]

# English weekday names, Monday first (Monday is weekday number 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

PARSED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_number", T.LongType()),
    ]
    + list(RAW_LINES.fields)
)
