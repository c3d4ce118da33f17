"""Readers for the document, page and vector tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` below ``root``, which may lie in any store that Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
