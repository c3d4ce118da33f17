"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select and cast to the declared schema, so column pruning and filters
still reach the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import RAW_LINES


def table_path(root: str, name: str) -> str:
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than task slots over all slots.

    A table stored as a handful of large files scans in a handful of tasks,
    which would leave the CPU-bound steps right after the scan (trimming,
    parsing, partial aggregation) on a few cores. Large inputs already have
    more splits than slots and are left alone, so this never adds a shuffle
    at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table_of(spark: SparkSession, root: str, name: str, spread_small: bool = True) -> DataFrame:
    """Read one table. ``spread_small`` deals a table of few, large files over all task slots."""
    table = spark.read.parquet(table_path(root, name))
    return spread(table) if spread_small else table


def read_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw invoice lines, exactly as delivered, in the raw schema."""
    df = read_table_of(spark, root, "invoice_lines")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_LINES.fields])


def read_workbook_rows(spark: SparkSession, root: str) -> DataFrame:
    """Text cells of exported workbook sheets, one row per sheet row."""
    return read_table_of(spark, root, "workbook_rows")


def read_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of workbook exports."""
    return read_table_of(spark, root, "workbook_files")
