"""Continuous ingest of workbook exports with per-file upserts.

Sheet rows arrive as Parquet files in a landing folder. Each micro-batch is
handled in ``foreachBatch``:

1. its rows are staged under ``staging/``, partitioned by file and batch id,
   overwriting only those partitions, so a replayed batch writes the same
   files again instead of adding copies;
2. for every file the batch touched, the latest valid export among all
   staged rows is chosen (complete against the manifest's declared rows),
   parsed, and written over that file's partitions of ``lines/``,
   ``quarantine/`` and ``daily/`` (dynamic partition overwrite).

Every touched file gets its partitions rewritten, with an empty marker row in
each, so that rows of an earlier export also go when the newer one has none. A
newer export therefore replaces the older one as soon as it is complete, rows of an incomplete export never show, late rows keep their own invoice
dates, and re-sent rows in other files are kept. The stream's checkpoint
records which landing files were processed, so a restart continues from the
last committed batch without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.money import MONEY
from ledgerlens.schema import RAW_COLUMNS
from ledgerlens.sources import workbooks

LINE_COLUMNS = ["file_name", "row_number", *RAW_COLUMNS]


class WorkbookStore:
    """Folders of the streaming ingest below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/staging"
        self.lines = f"{self.root}/lines"
        self.quarantine = f"{self.root}/quarantine"
        self.daily = f"{self.root}/daily"


def _replace_files(df: DataFrame, files: DataFrame, path: str) -> None:
    """Replace what ``path`` holds of ``files`` by ``df``; files without rows keep a marker only."""
    _overwrite_partitions(df.unionByName(files.select("file_name"), allowMissingColumns=True), path, "file_name")


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def daily_partials(lines: DataFrame) -> DataFrame:
    """Per file, country, invoice day and invoice: lines and exact net amount."""
    return lines.groupBy(
        "file_name",
        F.col("Country"),
        F.to_date("InvoiceDate").alias("Date"),
        "InvoiceNo",
    ).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum((F.col("Quantity").cast("double") * F.col("UnitPrice")).cast(MONEY)).alias("Amount"),
    )


def daily_country_sales(partials: DataFrame) -> DataFrame:
    """Net sales, lines and invoices per (Country, Date) from the per-file partials."""
    return partials.groupBy("Country", "Date").agg(
        F.sum("Lines").cast("bigint").alias("Lines"),
        F.count_distinct("InvoiceNo").cast("bigint").alias("Invoices"),
        F.sum("Amount").cast("double").alias("NetAmount"),
    )


def staged_files(batch: DataFrame, epoch_id: int, staging: str) -> tuple[DataFrame, DataFrame]:
    """Stage a batch of sheet rows; returns all rows staged so far of the files it touches, and the names of these."""
    _overwrite_partitions(batch.withColumn("_epoch", F.lit(int(epoch_id))), staging, "file_name", "_epoch")
    everything = batch.sparkSession.read.parquet(staging)
    touched = everything.where(F.col("_epoch") == int(epoch_id)).select("file_name").distinct()
    staged = everything.join(touched, "file_name", "left_semi").drop("_epoch")
    return staged.dropDuplicates(["file_name", "exported_at", "row_number"]), touched


def make_batch_handler(spark: SparkSession, manifest: DataFrame, store: WorkbookStore):
    """The ``foreachBatch`` function that stages a batch and upserts the files it touched."""
    manifest = manifest.select("file_name", "exported_at", "sheet_name", "declared_rows").distinct()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        staged, touched = staged_files(batch, epoch_id, store.staging)
        files = manifest.join(touched, "file_name", "left_semi")
        lines, quarantine = workbooks.ingest_workbook_exports(staged, files)
        lines = lines.cache()
        _replace_files(lines.select(*LINE_COLUMNS[1:], "exported_at", "file_name"), touched, store.lines)
        _replace_files(daily_partials(lines).select("Country", "Date", "InvoiceNo", "Lines", "Amount", "file_name"), touched, store.daily)
        lines.unpersist()
        bad = quarantine.select("row_number", "exported_at", "FailingColumn", "FailedColumns", "file_name")
        _replace_files(bad, touched, store.quarantine)

    return handle


def start_workbook_ingest(
    spark: SparkSession,
    landing: str,
    rows_schema,
    manifest: DataFrame,
    store: WorkbookStore,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over the landing folder; returns the running query."""
    source = (
        spark.readStream.schema(rows_schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    writer = source.writeStream.foreachBatch(make_batch_handler(spark, manifest, store)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_lines(spark: SparkSession, store: WorkbookStore) -> DataFrame:
    """The current ingested lines."""
    return spark.read.parquet(store.lines).where("row_number IS NOT NULL").select(*LINE_COLUMNS)


def read_quarantine(spark: SparkSession, store: WorkbookStore) -> DataFrame:
    """The current rows that could not be parsed."""
    return spark.read.parquet(store.quarantine).where("row_number IS NOT NULL")


def read_daily_country_sales(spark: SparkSession, store: WorkbookStore) -> DataFrame:
    """The current daily per-country totals."""
    return daily_country_sales(spark.read.parquet(store.daily).where("Lines IS NOT NULL"))
