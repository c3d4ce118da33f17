"""Connected components of a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import Workspace


def smallest_reachable(links: DataFrame, space: Workspace, keys: list[str] | None = None) -> DataFrame:
    """The smallest node that every linked node can reach: ``keys, node, component``.

    ``links`` has columns ``a`` and ``b`` of any type that can be ordered, and
    optionally ``keys`` that tell separate graphs apart. Nodes are re-linked to
    the smallest node near them, in turn from larger and from smaller
    neighbours, until every component is a star around its smallest node. The
    number of rounds grows with the logarithm of the longest path. A node with
    very many links only takes part in joins, which Spark can split, and in
    minima, which are combined before they are shuffled.
    """
    keys = list(keys or [])
    name = f"links_{uuid.uuid4().hex[:8]}"
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = links.where(F.col("a") != F.col("b")).select(*keys, larger.alias("u"), smaller.alias("v")).distinct()
    edges, before, turn = space.write(f"{name}_0", edges), None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*keys, "u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before, turn = state, turn + 1

        both = edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(*keys, "u").agg(F.least("u", F.min("v")).alias("least"))
        up = both.where(F.col("v") > F.col("u")).join(least, [*keys, "u"]).select(*keys, F.col("v").alias("u"), F.col("least").alias("v"))
        up = space.write(f"{name}_{turn}_up", up.distinct())

        least = up.groupBy(*keys, "u").agg(F.min("v").alias("least"))
        down = up.join(least, [*keys, "u"]).where(F.col("v") != F.col("least"))
        down = down.select(*keys, F.col("v").alias("u"), F.col("least").alias("v"))
        edges = space.write(f"{name}_{turn}", down.unionByName(least.withColumnRenamed("least", "v")).distinct())
        space.drop(f"{name}_{turn - 1}", f"{name}_{turn}_up")
    centres = edges.select(*keys, F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(*keys, F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
