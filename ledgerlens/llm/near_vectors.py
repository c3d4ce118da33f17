"""Groups of vectors that point almost the same way, found by an exact range join.

Vectors of length 1 with a high cosine lie within a small distance of each other.
Each vector belongs to the cell of its nearest pivot. A vector also visits every
other cell that could hold something within that distance: by the triangle
inequality, only cells whose border is near enough. Each cell then compares its
own vectors with all that are there, independent of other cells, in blocks of
bounded size. Pivots decide how much work there is and never what is found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.links import smallest_reachable
from ledgerlens.llm.blocks import met_in_blocks
from ledgerlens.llm.vectors import comparable, matrix, seeded_sample, unit_rows
from ledgerlens.session import Workspace

#: Vectors that a cell holds on average, and that a block holds at most, or nearly.
CELL_VECTORS, BLOCK_VECTORS = 20_000, 2_000
MOST_PIVOTS = 4_096

VISIT_SCHEMA = "class_id bigint, copies bigint, label int, vector array<float>, dimensions int, cell int, home boolean"
FOUND_SCHEMA = "class_id bigint, linked bigint, reached bigint"
#: Wider than any rounding of a distance.
ROUNDING = 1e-9


def visited_cells(points: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each point, and all cells where it may have neighbours within ``reach``.

    Between a point's distances to its own and another pivot lies at most twice
    its distance to the border, which is (other² - own²) / (2 * pivot distance).
    """
    squares = np.maximum(0, 2 - 2 * points @ pivots.T)
    home = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    beyond = squares - squares[np.arange(len(points)), home][:, None]
    return home, beyond <= 2 * apart * reach + ROUNDING


def visits(classes: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """Each distinct vector once for each cell that it visits."""

    def assign(batches):
        for batch in batches:
            for dimensions, same in batch.groupby("dimensions"):
                points = unit_rows(matrix(same["vector"]))
                usable = pivots if pivots.shape[1:] == (dimensions,) else np.eye(1, dimensions)
                home, near = visited_cells(points, usable, reach)
                rows, cells = np.nonzero(near)
                out = same.iloc[rows].copy()
                out["cell"] = cells.astype(np.int32)
                out["home"] = home[rows] == cells
                yield out[["class_id", "copies", "label", "vector", "dimensions", "cell", "home"]]

    return classes.mapInPandas(assign, VISIT_SCHEMA)


def joined_blocks(visiting: DataFrame, least: float) -> DataFrame:
    """Links between the vectors of each cell and all that visit it.

    For each own vector: how many vectors it is linked to there, copies
    counted, and the smallest class that links lead to within the two blocks.
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        own, met = rows[rows["own"]], rows[rows["met"]]
        if own.empty or met.empty:
            return pd.DataFrame({"class_id": [], "linked": [], "reached": []}).astype("int64")
        links = unit_rows(matrix(own["vector"])) @ unit_rows(matrix(met["vector"])).T >= least
        a, b = own["class_id"].to_numpy(), met["class_id"].to_numpy()
        links &= a[:, None] != b
        linked = links @ met["copies"].to_numpy()
        some, others = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
        links, a, b, linked = links[np.ix_(some, others)], a[some], b[others], linked[some]
        reach_a, reach_b = a.copy(), b.copy()
        far, changed = np.iinfo(np.int64).max, len(a) > 0
        while changed:
            new_a = np.minimum(reach_a, np.where(links, reach_b, far).min(axis=1))
            new_b = np.minimum(reach_b, np.where(links, new_a[:, None], far).min(axis=0))
            changed = (new_a != reach_a).any() or (new_b != reach_b).any()
            reach_a, reach_b = new_a, new_b
        return pd.DataFrame(
            {
                "class_id": np.append(a, b),
                "linked": np.append(linked, np.zeros(len(b), np.int64)),
                "reached": np.append(reach_a, reach_b),
            }
        )

    cell = ["label", "dimensions", "cell"]
    pairs = met_in_blocks(visiting, cell, "class_id", "home", BLOCK_VECTORS, few_own=True)
    return pairs.groupBy(*cell, "own_block", "met_block").applyInPandas(join, FOUND_SCHEMA)


def near_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more, and group them.

    Takes ``vec_id, embedding, label``; other columns are ignored. Returns
    ``vec_id, n_links, component_id, kept``: how many other vectors are linked
    directly, the smallest vec_id that links lead to, and whether that is the
    vector's own.

    Vectors that are null, empty or zero or hold null or non-finite
    components, and vectors without a label, are linked with nothing; so are
    vectors of different lengths. Equal vectors are one class and compared
    once. Repeated rows count as vectors of their own. An empty table gives no
    rows.
    """
    space = Workspace(vectors.sparkSession, "near_vectors")
    fit = comparable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    same = [F.xxhash64(F.lit(i), "embedding").alias(f"print_{i}") for i in (1, 2)]
    rows = space.write("rows", vectors.select("vec_id", "label", "embedding", fit.alias("fit"), *same))
    key = ["label", "print_1", "print_2"]
    classes = space.write(
        "classes",
        rows.where("fit")
        .groupBy(key)
        .agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("vector"))
        .withColumn("dimensions", F.size("vector")),
    )
    wanted = min(MOST_PIVOTS, -(-classes.count() // CELL_VECTORS))
    pivots = seeded_sample(classes, wanted, "vector") if wanted else np.empty((0, 0))
    pivots = np.unique(unit_rows(pivots), axis=0) if len(pivots) else pivots
    reach = float(np.sqrt(2 - 2 * least))
    visiting = space.write("visits", visits(classes.drop("print_1", "print_2"), pivots, reach))
    found = space.write("found", joined_blocks(visiting, least))
    links = found.select(F.col("class_id").alias("a"), F.col("reached").alias("b"))
    components = smallest_reachable(links, space).withColumnRenamed("node", "class_id")
    counts = found.groupBy("class_id").agg(F.sum("linked").alias("linked"))
    named = classes.select(*key, "class_id", "copies").join(counts, "class_id", "left").join(components, "class_id", "left")
    named = space.write("named", named.withColumn("fit", F.lit(True)))
    return (
        rows.drop("embedding")
        .join(named, [*key, "fit"], "left")
        .select(
            "vec_id",
            F.coalesce(F.col("linked"), F.lit(0)).alias("linked"),
            F.coalesce(F.col("copies") - 1, F.lit(0)).alias("equal"),
            F.coalesce("component", "class_id", "vec_id").alias("component_id"),
        )
        .select(
            "vec_id",
            (F.col("linked") + F.col("equal")).alias("n_links"),
            "component_id",
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
