"""A tamper-evident manifest of a document table: one digest that stands for every row.

Each row is a leaf, and every three digests in a row become one, source by source
and then over all sources, until one root is left. The tree is persistent: a
changed row makes a new version of it that copies the ancestors of that leaf and
shares every other node. Nodes are held in aligned blocks, so a block's tasks copy
what lies inside it from its own rows. What a block shares with the versions above
it is the same for all of its leaves, so that is handed down once for each block,
and each version goes on from there to its own root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_row_number
from ledgerlens.session import Workspace

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Nodes that one parent stands for.
FANOUT = 3
#: Levels of the tree that one block spans, and the nodes at its foot.
BLOCK_LEVELS = 7
BLOCK_NODES = FANOUT**BLOCK_LEVELS

NODE_SCHEMA = "tree bigint, position bigint, size bigint, digest string"
PATH_SCHEMA = "tree bigint, position bigint, path array<struct<before string, after string>>, subroot string"
CHECK_SCHEMA = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest() -> Column:
    """Digest of a row: the length in bytes and the value of each field, a dash for null."""
    values = [F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_in_block(size: int) -> int:
    """Levels from the nodes of a tree with ``size`` nodes to its root, or to the head of their block."""
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT**levels < size:
        levels += 1
    return levels


def block_levels(digests: list[str], size: int) -> list[list[str]]:
    """All levels of a block, from its foot to its head."""
    levels = [digests]
    for _ in range(levels_in_block(size)):
        below = levels[-1]
        levels.append([digest_of("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def shared_nodes(levels: list[list[str]], place: int) -> list[dict[str, str]]:
    """What a version that changes one node shares with its block: the nodes beside each copied ancestor."""
    path = []
    for nodes in levels[:-1]:
        start = place - place % FANOUT
        path.append({"before": "".join(nodes[start:place]), "after": "".join(nodes[place + 1 : start + FANOUT])})
        place //= FANOUT
    return path


def in_blocks() -> Column:
    return F.expr(f"position div {BLOCK_NODES}").alias("block")


def heads(nodes: DataFrame) -> DataFrame:
    """The heads of all blocks, which are the nodes of the next blocks."""

    def head(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        tree, position, size = (int(rows[c].iloc[0]) for c in ["tree", "position", "size"])
        top = block_levels(list(rows["digest"]), size)[-1]
        return pd.DataFrame(
            {"tree": [tree], "position": [position // BLOCK_NODES], "size": [-(-size // BLOCK_NODES)], "digest": top}
        )

    return nodes.groupBy("tree", in_blocks()).applyInPandas(head, NODE_SCHEMA)


def climbed(nodes: DataFrame, space: Workspace, name: str) -> list[DataFrame]:
    """The nodes at the foot of each layer of blocks. The last has the root of each tree alone."""
    layers = [nodes]
    while not layers[-1].where("size > 1").isEmpty():
        layers.append(space.write(f"{name}_{len(layers)}", heads(layers[-1])))
    return layers


def with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """For each node, the nodes that a version changing it shares, up to the root of all."""

    def extend(rows: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position").reset_index(drop=True)
        levels = block_levels(list(rows["digest"]), int(rows["size"].iloc[0]))
        rows["path"] = [shared_nodes(levels, i) + list(over["path"].iloc[0]) for i in rows.index]
        rows["subroot"] = over["subroot"].iloc[0]
        return rows[["tree", "position", "path", "subroot"]]

    blocks = above.withColumnRenamed("position", "block")
    return nodes.groupBy("tree", in_blocks()).cogroup(blocks.groupBy("tree", "block")).applyInPandas(extend, PATH_SCHEMA)


def versions(leaves: DataFrame, above: DataFrame, root: str) -> DataFrame:
    """The root of each leaf's own version of the tree, and its proof."""

    def fold(rows: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position").reset_index(drop=True)
        levels = block_levels(list(rows["digest"]), int(rows["size"].iloc[0]))
        upper = list(over["path"].iloc[0])
        upper_proof = "".join(step["before"] + step["after"] for step in upper)
        proofs, roots = [], []
        for place, copied in enumerate(rows["received"]):
            path = shared_nodes(levels, place)
            proofs.append(digest_of("".join(step["before"] + step["after"] for step in path) + upper_proof))
            for step in [*path, *upper]:
                copied = digest_of(step["before"] + copied + step["after"])
            roots.append(copied)
        out = pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "leaf": rows["digest"]})
        out["subroot"], out["root"] = over["subroot"].iloc[0], root
        out["proof_sha256"], out["folded_root"] = proofs, roots
        out["verified"] = out["folded_root"] == root
        return out

    blocks = above.withColumnRenamed("position", "block")
    return leaves.groupBy("tree", in_blocks()).cogroup(blocks.groupBy("tree", "block")).applyInPandas(fold, CHECK_SCHEMA)


def verify_rows(documents: DataFrame, received: DataFrame) -> DataFrame:
    """Check every row of a received copy against the manifest of ``documents``.

    Both tables have ``doc_id, source, lang, n_chars, text``; other columns are
    ignored. Returns for each row of ``documents`` its ``leaf`` digest, the
    ``subroot`` of its source, the ``root`` of the whole table,
    ``proof_sha256`` (digest of the nodes that lead from the leaf to the root),
    ``folded_root`` (the root that follows if only this row is replaced by the
    received one) and ``verified``, whether the two roots agree.

    Leaves of a source are ordered by doc_id, sources by their bytes, nulls
    first. A row that was not received again is taken as unchanged. Repeated
    rows are leaves of their own; of several received rows with one doc_id, the
    one with the smallest digest counts. An empty table gives no rows.
    """
    space = Workspace(documents.sparkSession, "manifest")
    leaves = space.write("rows", documents.select("doc_id", "source", leaf_digest().alias("digest")))
    again = received.select("doc_id", leaf_digest().alias("digest")).groupBy("doc_id").agg(F.min("digest").alias("received"))
    again = space.write("received", again.select(F.col("doc_id").alias("received_id"), "received"))
    leaves = leaves.join(again, F.col("doc_id").eqNullSafe(F.col("received_id")), "left").drop("received_id")
    leaves = space.write("leaves", leaves.withColumn("received", F.coalesce("received", "digest")))

    # A source is named by the place of its first leaf among all leaves.
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.col("digest"), F.col("received")]
    placed = global_row_number(leaves, order, "place", start=0)
    trees = placed.groupBy("source").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    trees = space.write("trees", trees.withColumnRenamed("source", "named"))
    placed = placed.join(trees, F.col("source").eqNullSafe(F.col("named"))).withColumn("position", F.col("place") - F.col("tree"))
    placed = space.write("placed", placed.select("tree", "position", "size", "digest", "received", "doc_id"))

    layers = climbed(placed, space, "rows_of_source")
    subroots = layers[-1].select(F.col("tree").alias("of_tree"), F.col("digest").alias("subroot"))
    ranked = space.write("subroots", global_row_number(subroots, [F.col("of_tree")], "position", start=0))
    sources = ranked.select(F.lit(-1).cast("bigint").alias("tree"), "position", F.lit(ranked.count()).alias("size"), F.col("subroot").alias("digest"))
    upper = climbed(sources, space, "sources")
    top = upper[-1].first()
    if top is None:
        return documents.sparkSession.createDataFrame([], CHECK_SCHEMA)

    above = documents.sparkSession.createDataFrame([(-1, 0, [], None)], PATH_SCHEMA)
    for depth in reversed(range(len(upper) - 1)):
        above = space.write(f"over_sources_{depth}", with_paths(upper[depth], above))
    above = above.drop("tree", "subroot").join(ranked, "position").select(
        F.col("of_tree").alias("tree"), F.lit(0).cast("bigint").alias("position"), "path", "subroot"
    )
    for depth in reversed(range(1, len(layers) - 1)):
        above = space.write(f"over_rows_{depth}", with_paths(layers[depth], above))
    return versions(placed, above, top["digest"])
