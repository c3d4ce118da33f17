"""Nearest neighbours through one-bit codes.

After a random rotation, the signs of a vector's components say most about its
direction. A code is one bit for each component, with the vector's length and
how well the signs stand for it. From these, an inner product with any query can
be estimated, with a bound on the error. A search ranks a block of vectors by
estimate, measures the best exactly, and then measures every other vector whose
bound still lets it be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import comparable, matrix, seeded_sample
from ledgerlens.session import Workspace

#: Vectors whose mean is taken as the centre that codes are made around.
CENTRE_SAMPLE = 10_000
#: Width of the error bound, in standard deviations of the estimate.
BOUND_WIDTH = 3.0
VECTOR_BLOCK, QUERY_BLOCK = 8_192, 1_024

INDEX_SCHEMA = "vec_id bigint, embedding array<float>, code binary, distance double, fit double, dimensions int"
FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"


def rotation(dimensions: int, seed: int = 1) -> np.ndarray:
    """A random orthogonal matrix, the same for the same number of dimensions."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def turned(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotated directions from the centre, and distances from it."""
    dimensions = vectors.shape[1]
    around = vectors - (centre if len(centre) == dimensions else 0)
    distance = np.linalg.norm(around, axis=1)
    return around @ rotation(dimensions) / np.where(distance > 0, distance, 1)[:, None], distance


def indexed(vectors: DataFrame, centre: np.ndarray) -> DataFrame:
    """The code of every vector, next to the vector."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, same in batch.groupby(batch["embedding"].map(len)):
                directions, distance = turned(matrix(same["embedding"]), centre)
                out = same[["vec_id", "embedding"]].copy()
                out["code"] = [bits.tobytes() for bits in np.packbits(directions > 0, axis=1)]
                out["distance"] = distance
                out["fit"] = np.abs(directions).sum(axis=1) / np.sqrt(dimensions)
                out["dimensions"] = np.int32(dimensions)
                yield out

    return vectors.select("vec_id", "embedding").mapInPandas(encode, INDEX_SCHEMA)


def estimated_squares(index: pd.DataFrame, queries: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of squared distances, a row for each query, and how far each may be too high."""
    dimensions = queries.shape[1]
    bits = np.frombuffer(b"".join(index["code"]), np.uint8).reshape(len(index), -1)
    signs = np.unpackbits(bits, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    directions, away = turned(queries, centre)
    fit = np.maximum(index["fit"].to_numpy(), 1e-9)
    cosine = directions.astype(np.float32) @ signs.T / np.sqrt(dimensions) / fit
    spread = BOUND_WIDTH * np.sqrt(np.maximum(0, 1 - fit**2) / max(1, dimensions - 1)) / fit
    distance = index["distance"].to_numpy()
    scale = 2 * away[:, None] * distance
    squares = away[:, None] ** 2 + distance**2 - scale * cosine
    return squares, scale * spread + 1e-5 * (away[:, None] + distance) ** 2


def nearest_in_block(index: pd.DataFrame, queries: pd.DataFrame, centre: np.ndarray, number: int) -> pd.DataFrame:
    """Each query's nearest vectors of one block, measured exactly."""
    vectors, points = matrix(index["embedding"]), matrix(queries["embedding"])
    ids = index["vec_id"].to_numpy()
    squares, margin = estimated_squares(index, points, centre)
    found = []
    for query_id, point, estimate, wide in zip(queries["vec_id"], points, squares, margin):
        others = np.flatnonzero(ids != query_id)
        if len(others) > number:
            best = others[np.argpartition(estimate[others], number - 1)[:number]]
            reached = ((vectors[best] - point) ** 2).sum(axis=1).max()
            others = np.union1d(best, others[estimate[others] - wide[others] <= reached])
        scores = np.sqrt(((vectors[others] - point) ** 2).sum(axis=1))
        order = np.lexsort((ids[others], scores))[:number]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[others[order]], "score": scores[order]}))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, number: int) -> DataFrame:
    """Find the ``number`` vectors with the smallest Euclidean distance to each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    A query is compared with every row that has another vec_id. Returns
    ``query_id, rank, vec_id, score``, nearest first from rank 1, equal
    distances by vec_id; scores are exact. All candidates are returned where
    there are fewer than ``number``.

    Vectors that are null, empty or zero or hold null or non-finite
    components take no part, and only vectors of one length are compared.
    Repeated rows are candidates each; queries that repeat a vec_id are one.
    Empty tables give no rows.
    """
    space = Workspace(vectors.sparkSession, "nearest_vectors")
    fit = comparable(F.col("embedding")) & F.col("vec_id").isNotNull()
    usable = vectors.where(fit).select("vec_id", "embedding")
    sample = seeded_sample(usable, CENTRE_SAMPLE)
    centre = sample.mean(axis=0) if len(sample) else np.empty(0)
    index = space.write("index", indexed(usable, centre))
    asked = space.write(
        "queries",
        queries.where(fit)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding")),
    )

    # Every block of vectors meets every block of queries once.
    blocks = -(-index.count() // VECTOR_BLOCK) or 1
    query_blocks = -(-asked.count() // QUERY_BLOCK) or 1

    def numbered(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    vector_side = index.select("*", dealt(blocks).alias("block"), numbered(query_blocks).alias("query_block"))
    query_side = asked.select("*", numbered(blocks).alias("block"), dealt(query_blocks).alias("query_block"))
    key = ["dimensions", "block", "query_block"]

    def search(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if some.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return nearest_in_block(some, asked, centre, number)

    found = vector_side.groupBy(key).cogroup(query_side.groupBy(key)).applyInPandas(search, FOUND_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= number).select("query_id", "rank", "vec_id", "score")
