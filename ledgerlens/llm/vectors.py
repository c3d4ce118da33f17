"""Rows of a vector table that can be compared, and their matrices."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1. Scaling by the largest component first keeps tiny and huge vectors exact."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def seeded_sample(vectors: DataFrame, number: int, column: str = "embedding") -> np.ndarray:
    """At most ``number`` vectors, the same for the same table, as rows on the driver.

    Of vectors of several lengths, those of the length found most often.
    """
    taken = vectors.select(column).orderBy(F.xxhash64(column), column).limit(number).toPandas()[column]
    if taken.empty:
        return np.empty((0, 0))
    return matrix(taken[taken.map(len) == taken.map(len).mode()[0]])
