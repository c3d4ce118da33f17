"""Ready-made jobs over the tables of a data folder, each ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    licenses,
    mixing,
    near_copies,
    near_vectors,
    nearest_vectors,
    packing,
    quality,
    repeated_passages,
    secret_scan,
    sharding,
    url_rules,
)
from ledgerlens.llm.tables import read

#: Domains and sections that the crawl keeps or leaves out.
URL_RULES = """
    SELECT * FROM VALUES
        ('com/', 'allow'),
        ('example.com/en/', 'block'),
        ('www.example.com/en/', 'allow'),
        ('net/es/', 'block'),
        ('net/fr/', 'block')
    AS rules(rule, action)
"""
SOURCE_WEIGHTS = [5, 2, 1]
MAX_EPOCHS = 3
SHARDS = 40
LEAST_COSINE = 0.93
NEIGHBOURS = 10


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read(spark, root, "pages"), spark.sql(URL_RULES))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixing.mix_sizes(read(spark, root, "documents"), SOURCE_WEIGHTS, MAX_EPOCHS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def balanced_shards(spark: SparkSession, root: str, map_folder: str | None = None) -> DataFrame:
    """Shard and place of every document, shards near equal in bytes; ``map_folder`` keeps the map for later runs."""
    return sharding.shard_documents(read(spark, root, "documents"), SHARDS, map_folder=map_folder).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot", "CAST(NULL AS int) AS grown_shard", "virtual_slot"
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in the training sequences."""
    return packing.pack_documents(read(spark, root, "documents"), packing.vocabulary_file())


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with mostly the same wording."""
    return near_copies.near_copies(read(spark, root, "documents"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return repeated_passages.remove_repeated_passages(read(spark, root, "documents"))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return near_vectors.near_vectors(read(spark, root, "embeddings"), LEAST_COSINE)


def neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Nearest embeddings of every hundredth vector."""
    vectors = read(spark, root, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), NEIGHBOURS)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are fit for training. A source is a host, its languages are its paths."""
    return quality.judge_documents(read(spark, root, "documents"), read(spark, root, "labels"), "source", "lang")


def stated_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Passages on licensing in all documents, with the license that they name."""
    return licenses.find_licenses(read(spark, root, "documents"))


def found_secrets(spark: SparkSession, root: str, ledger_folder: str | None = None) -> DataFrame:
    """Places of all secrets in every document; a ``ledger_folder`` spares later runs what this one scans."""
    found = secret_scan.find_secrets(read(spark, root, "documents"), ledger_folder)
    general = ["assign", "access", "hex"]
    return found.select(
        "doc_id",
        *[secret_scan.kind_count(kind).alias(f"n_{kind}") for kind in general],
        F.sha2(secret_scan.span_list(general), 256).alias("base_sha256"),
        secret_scan.span_list().alias("spans"),
        "blob",
    )
