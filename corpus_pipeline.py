"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those that
go on, with the columns of the documents table; the last returns the place of
every piece in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, mixing, near_copies, packing, quality, repeated_passages
from ledgerlens.llm.tables import read
from ledgerlens.session import Workspace


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are badly written or harmful."""
    return quality.keep_good_documents(docs, read(spark, sf_dir, "labels"), "source", "lang")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with mostly the same wording."""
    return near_copies.without_near_copies(docs)


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document."""
    cleaned = repeated_passages.remove_repeated_passages(docs).drop("repeated_runs")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks."""
    return mixing.mix_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MAX_EPOCHS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in training sequences."""
    return packing.pack_documents(docs, packing.vocabulary_file())


STAGES = [
    ("good_documents", good_documents),
    ("distinct_documents", distinct_documents),
    ("unrepeated_text", unrepeated_text),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each result stored for the next."""
    space, docs = Workspace(spark, "pipeline"), read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.write(name, stage(spark, docs, sf_dir))
    return docs
