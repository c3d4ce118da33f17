"""Hard negatives for contrastive training, found with a tree of vectors.

A hard negative of an anchor and one of its positives is a row of another label
that is nearly as close as the positive, but not so close that its label is in
doubt: its score lies in a window below the positive's. Scores are inner products.
With one more component that gives all rows the same length, a higher score is a
smaller distance, and a window is a ring around the anchor.

Each node of the tree has several split points, and a row goes to the nearest one.
For each split point and each branch, the node keeps the least and greatest
distance between the two. By the triangle inequality, an anchor's distances to the
split points then rule out all branches that cannot reach its ring. Leaves that
remain are searched exactly. A first visit to the anchor's own leaf narrows the
ring, so the tree decides how much work there is and never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import Workspace

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: Lowest and highest score of a hard negative, in percent of the positive's.
WINDOW = (50, 95)

#: Rows from which the split points are chosen. Ranges and leaves cover all rows.
TREE_SAMPLE = 20_000
BRANCHES = 8
#: Most rows of a leaf, about, and rows and anchors that are compared in one task, at most or nearly.
LEAF_ROWS, BLOCK_ROWS, BLOCK_ASKED = 8_000, 8_000, 4_000
#: Anchors compared at once, which bounds the memory of a task.
ASKED_AT_ONCE = 128
#: Whole numbers up to this are exact as doubles.
MOST_EXACT = 2**53
#: Wider than any rounding of a distance, as a share of the longest.
ROUNDING = 1e-7

RANGE_SCHEMA = "node int, point int, branch int, least double, greatest double"
FOUND_SCHEMA = "anchor_id bigint, window int, vec_id bigint, score bigint"


def whole(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Scaled vectors as rows, filled up with zeros to ``dimensions``."""
    rows = np.zeros((len(vectors), dimensions))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return np.floor(rows * SCALE)


def of_equal_length(rows: np.ndarray, square: float) -> np.ndarray:
    """Rows with one more component that brings each to the squared length ``square``."""
    return np.column_stack([rows, np.sqrt(np.maximum(0, square - (rows**2).sum(axis=1)))])


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(0, squares))


class Tree:
    """Split points of each node, and where each branch leads: another node, or a leaf as ``-1 - number``.

    Node 0 is the root. Without nodes, all rows lie in leaf 0.
    """

    def __init__(self, sample: np.ndarray, rows: int):
        self.points: list[np.ndarray] = []
        self.leads: list[list[int]] = []
        self.leaves = 0
        self.rng = np.random.default_rng(1)
        self.grow(sample, rows)

    def grow(self, sample: np.ndarray, rows: float) -> int:
        different = np.unique(sample, axis=0) if rows > LEAF_ROWS else sample[:0]
        if len(different) <= BRANCHES:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(self.far_apart(different))
        self.leads.append([])
        nearest = distances(sample, self.points[node]).argmin(axis=1)
        for branch in range(BRANCHES):
            part = sample[nearest == branch]
            self.leads[node].append(self.grow(part, rows * len(part) / len(sample)))
        return node

    def far_apart(self, rows: np.ndarray) -> np.ndarray:
        """Split points drawn from a few times as many rows, each the farthest from those before it."""
        rows = self.rng.permutation(rows)[: 3 * BRANCHES]
        chosen, away = [0], distances(rows, rows[:1])[:, 0]
        while len(chosen) < BRANCHES:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distances(rows, rows[chosen[-1:]])[:, 0])
        return rows[chosen]

    def walk(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each node with the places of the rows that pass it, their distances to its points, and their branches."""
        waiting = [(0, np.arange(len(rows)))] if self.points else []
        while waiting:
            node, here = waiting.pop()
            if not len(here):
                continue
            away = distances(rows[here], self.points[node])
            taken = away.argmin(axis=1)
            yield node, here, away, taken
            waiting += [(lead, here[taken == b]) for b, lead in enumerate(self.leads[node]) if lead >= 0]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(rows), np.int32)
        for node, here, _, taken in self.walk(rows):
            leads = np.array(self.leads[node])[taken]
            leaf[here[leads < 0]] = -1 - leads[leads < 0]
        return leaf

    def reached(self, asked: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, ranges: dict[int, np.ndarray]) -> np.ndarray:
        """Which leaves may hold something in the ring between two distances around each asked row.

        ``ranges[node]`` holds the least and greatest distance from each split point to the rows of each branch.
        """
        found = np.zeros((len(asked), self.leaves), bool)
        if not self.points:
            found[:] = True
            return found
        waiting = [(0, np.arange(len(asked)))]
        while waiting:
            node, here = waiting.pop()
            away = distances(asked[here], self.points[node])[:, :, None]
            least, greatest = ranges[node]
            lower = np.maximum(least - away, away - greatest).max(axis=1)
            upper = (away + greatest).min(axis=1)
            inside = (lower <= farthest[here, None]) & (upper >= nearest[here, None])
            for branch, lead in enumerate(self.leads[node]):
                some = here[inside[:, branch]]
                if lead < 0:
                    found[some, -1 - lead] = True
                elif len(some):
                    waiting.append((lead, some))
        return found


class Index:
    """All rows of a vector table in the leaves of a tree."""

    def __init__(self, rows: DataFrame, space: Workspace):
        totals = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding")), F.max("square")).first()
        self.dimensions, self.square = max(1, totals[1] or 0), float(totals[2] or 0)
        sample = rows.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(TREE_SAMPLE).toPandas()["embedding"]
        # Beyond exact distances nothing can be ruled out, so all rows share one leaf.
        number = totals[0] if self.square < MOST_EXACT else 0
        self.tree = Tree(self.placed(sample), number)
        self.space = space
        self.rows = space.write("index", self.with_leaves(rows))
        self.ranges = self.measured_ranges()
        sizes = self.rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
        self.blocks = space.write("leaf_blocks", sizes)

    def placed(self, vectors: pd.Series) -> np.ndarray:
        return of_equal_length(whole(vectors, self.dimensions), self.square)

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(leaf=self_tree.leaf_of(placed(batch["embedding"])))

        self_tree, placed = self.tree, self.placer()
        kept = rows.select("vec_id", "label", "embedding")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
        return kept.mapInPandas(assign, f"{schema}, leaf int")

    def placer(self):
        """:meth:`placed` without the session, for use in tasks."""
        dimensions, square = self.dimensions, self.square
        return lambda vectors: of_equal_length(whole(vectors, dimensions), square)

    def measured_ranges(self) -> dict[int, np.ndarray]:
        """Least and greatest distance from each split point to the rows of each branch, over all rows."""
        tree, placed = self.tree, self.placer()

        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for node, _, away, taken in tree.walk(placed(batch["embedding"])):
                    for branch in np.unique(taken):
                        near = away[taken == branch]
                        yield pd.DataFrame(
                            {"node": node, "point": range(BRANCHES), "branch": branch, "least": near.min(axis=0), "greatest": near.max(axis=0)}
                        )

        measured = self.rows.select("embedding").mapInPandas(measure, RANGE_SCHEMA)
        # An empty branch keeps a range that nothing reaches.
        ranges = {i: np.stack([np.full((BRANCHES, BRANCHES), np.inf), np.full((BRANCHES, BRANCHES), -np.inf)]) for i in range(len(tree.points))}
        for r in measured.groupBy("node", "point", "branch").agg(F.min("least"), F.max("greatest")).collect():
            ranges[r[0]][:, r[1], r[2]] = r[3], r[4]
        return ranges

    def first_in_windows(self, asked: DataFrame, same_label: bool, number: int, name: str) -> DataFrame:
        """For each anchor and window, the ``number`` rows with the highest scores: ``anchor_id, window, vec_id, score, rank``.

        ``asked`` has ``anchor_id, label, embedding, lows, highs``, the windows being numbered
        from 0. Looks into the leaf of each anchor first, and then into all that could hold
        better rows.
        """
        near = self.space.write(f"{name}_near", self.searched(asked, True, same_label, number, name))
        enough = near.groupBy("anchor_id", "window").agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("found"))
        enough = enough.where(F.col("found") >= number).groupBy("anchor_id")
        reached = enough.agg(F.map_from_entries(F.collect_list(F.struct("window", "worst"))).alias("reached"))
        lows = F.transform("lows", lambda low, window: F.coalesce(F.col("reached")[window], low))
        rest = asked.join(reached, "anchor_id", "left").withColumn("lows", lows).drop("reached")
        far = self.searched(rest, False, same_label, number, name)
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        ranked = near.unionByName(far).withColumn("rank", F.row_number().over(order))
        return self.space.write(f"{name}_found", ranked.where(F.col("rank") <= number))

    def visits(self, asked: DataFrame, own_leaf: bool) -> DataFrame:
        """Each anchor once for each leaf to look into: its own, or all others that matter."""
        tree, placed, ranges, square = self.tree, self.placer(), self.ranges, self.square
        dimensions = self.dimensions

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                own = tree.leaf_of(placed(batch["embedding"]))
                if own_leaf:
                    yield batch.assign(leaf=own)
                    continue
                rows = np.column_stack([whole(batch["embedding"], dimensions), np.zeros(len(batch))])
                around = (rows**2).sum(axis=1) + square
                slack = ROUNDING * np.sqrt(around + square)
                there = np.zeros((len(batch), tree.leaves), bool)
                for low, high in zip(np.stack(batch["lows"]).T, np.stack(batch["highs"]).T):
                    nearest, farthest = (np.sqrt(np.maximum(0, around - 2.0 * score)) for score in (high, low))
                    there |= tree.reached(rows, nearest - slack, farthest + slack, ranges) & (low <= high)[:, None]
                there[np.arange(len(batch)), own] = False
                row, leaf = np.nonzero(there)
                yield batch.iloc[row].assign(leaf=leaf.astype(np.int32))

        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema)
        return asked.mapInPandas(visit, f"{schema}, leaf int")

    def searched(self, asked: DataFrame, own_leaf: bool, same_label: bool, number: int, name: str) -> DataFrame:
        """The best rows of each block of a leaf for each window of the anchors that visit it."""
        dimensions = self.dimensions

        def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            found = []
            rows = rows.sort_values(["label", "vec_id"])
            ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), whole(rows["embedding"], dimensions)
            for start in range(0, len(asked) if len(rows) else 0, ASKED_AT_ONCE):
                some = asked.iloc[start : start + ASKED_AT_ONCE]
                scores = np.clip(whole(some["embedding"], dimensions) @ vectors.T, -MOST_EXACT, MOST_EXACT)
                first, last = (np.searchsorted(labels, some["label"], side) for side in ("left", "right"))
                for anchor, score, lows, highs, a, b in zip(some["anchor_id"], scores, some["lows"], some["highs"], first, last):
                    high_enough = np.flatnonzero(score >= lows.min())
                    of_label = (high_enough >= a) & (high_enough < b)
                    fit = high_enough[(of_label == same_label) & (ids[high_enough] != anchor)]
                    for window, (low, high) in enumerate(zip(lows, highs)):
                        places = fit[(score[fit] >= low) & (score[fit] <= high)]
                        if len(places) > number:
                            places = places[score[places] >= np.partition(score[places], -number)[-number]]
                        places = places[np.lexsort((ids[places], -score[places]))[:number]]
                        found += [(anchor, window, ids[k], int(score[k])) for k in places]
            return pd.DataFrame(found, columns=["anchor_id", "window", "vec_id", "score"])

        name = f"{name}_{'own' if own_leaf else 'other'}_leaves"
        visits = self.space.write(name, self.visits(asked, own_leaf))
        crowds = visits.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ASKED).cast("int").alias("crowds"))
        dealt = crowds.join(self.blocks, "leaf")

        def own(identity: str, parts: str):
            return F.pmod(F.xxhash64(identity), F.col(parts)).cast("int")

        def each(parts: str):
            return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

        key = ["leaf", "block", "crowd"]
        rows = self.rows.join(dealt, "leaf").select("*", own("vec_id", "blocks").alias("block"), each("crowds").alias("crowd"))
        dealt = dealt.withColumnsRenamed({"blocks": "of_blocks", "crowds": "of_crowds"})
        asked = visits.join(dealt, "leaf").select("*", each("of_blocks").alias("block"), own("anchor_id", "of_crowds").alias("crowd"))
        return rows.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(search, FOUND_SCHEMA)


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find rows that are nearly as close to an anchor as its positives, but have another label.

    Both tables have ``vec_id, embedding, label``; other columns are ignored. A
    score is the inner product of two vectors whose components are multiplied by
    SCALE and rounded down. The positives of an anchor are the POSITIVES other
    rows of its label with the highest scores. Returns for each anchor and
    positive the NEGATIVES rows of other labels with the highest scores within
    WINDOW: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Equal scores are ordered by vec_id. Where there are fewer
    positives or negatives, all are returned.

    Rows take no part if vec_id, label or vector is null or a component is null
    or not finite. Shorter vectors are filled up with zeros. Scores are held
    within 2^53 on both sides. Rows with the vec_id of an anchor are not
    compared with it; other repeated rows count one by one. Anchors that repeat
    a vec_id are one. Empty tables give no rows.
    """
    space = Workspace(vectors.sparkSession, "hard_negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), 2))
    index = Index(space.write("rows", vectors.where(usable).select("vec_id", "label", "embedding", square.alias("square"))), space)

    named = anchors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("of"))
    named = space.write("anchors", named.select(F.col("vec_id").alias("anchor_id"), "of.label", "of.embedding"))
    anywhere = [F.array(F.lit(-MOST_EXACT)).alias("lows"), F.array(F.lit(MOST_EXACT)).alias("highs")]
    found = index.first_in_windows(named.select("*", *anywhere), True, POSITIVES, "positives")
    positives = space.write(
        "positives",
        found.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
    )

    # A positive with a negative score has an empty window, which ends before it starts.
    low = F.expr(f"if(positive_score < 0, {MOST_EXACT}, ({WINDOW[0]} * positive_score + 99) div 100)")
    high = F.expr(f"if(positive_score < 0, 0, ({WINDOW[1]} * positive_score) div 100)")
    windows = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("window", low.alias("low"), high.alias("high")))).alias("of"))
    # Every anchor gets the same number of windows; those it lacks are empty.
    missing = F.array_repeat(F.struct(F.lit(0).alias("window"), F.lit(MOST_EXACT).alias("low"), F.lit(0).cast("bigint").alias("high")), POSITIVES)
    windows = windows.select("anchor_id", F.slice(F.concat("of", missing), 1, POSITIVES).alias("of"))
    asked = named.join(windows.select("anchor_id", F.col("of.low").alias("lows"), F.col("of.high").alias("highs")), "anchor_id")
    negatives = index.first_in_windows(space.write("asked", asked), False, NEGATIVES, "negatives")
    return negatives.join(positives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
