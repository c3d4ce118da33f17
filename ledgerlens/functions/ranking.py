"""Positions in a total order without gathering the rows in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage


def global_row_number(df: DataFrame, order: list[Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: each row's position in the order given by ``order``, counting from ``start``.

    ``Window.orderBy`` without a partition moves every row into one task. Here
    rows are range-partitioned and sorted within their partitions; a row's
    position is the number of rows in earlier partitions (from a table with
    one row per partition) plus its place in its own partition. Ties should
    be broken by ``order`` itself, as with ``row_number``.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = cut_lineage(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_grn_id", F.monotonically_increasing_id())
        .withColumn("_grn_pid", F.spark_partition_id())
    )
    blocks = ranged.groupBy("_grn_pid").agg(F.min("_grn_id").alias("_grn_first"), F.count(F.lit(1)).alias("_grn_cnt"))
    earlier = Window.orderBy("_grn_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_grn_offset", F.coalesce(F.sum("_grn_cnt").over(earlier), F.lit(0)))
    return (
        ranged.join(F.broadcast(blocks.select("_grn_pid", "_grn_first", "_grn_offset")), "_grn_pid")
        .withColumn(name, F.col("_grn_offset") + F.col("_grn_id") - F.col("_grn_first") + F.lit(start))
        .drop("_grn_pid", "_grn_id", "_grn_first", "_grn_offset")
    )
