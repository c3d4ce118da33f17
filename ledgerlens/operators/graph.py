"""The product co-purchase graph and its analysis.

Graphs are DataFrames: ``edges(ProductA, ProductB, Weight)`` with
ProductA < ProductB, nodes identified by StockCode. Iterative algorithms
(components, PageRank, Louvain) are loops in which every round is a handful
of distributed joins and aggregates; the driver only sees convergence
scalars, and the lineage is cut with reliable checkpoints in the shared
checkpoint folder so a lost executor costs at most one round.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.links import smallest_reachable
from ledgerlens.functions.ranking import global_row_number
from ledgerlens.session import Workspace, cut_lineage


#: Edges that :func:`betweenness` sends to every task at most; about 80 MB.
MOST_SHARED_EDGES = 10_000_000

#: Cells of the neighbour table that :func:`triangles` sends to every task at most; 64 MB of bits.
MOST_BITS = 2**29

#: Cells of the table in which :func:`betweenness` searches dense graphs; 256 MB.
MOST_DENSE_CELLS = 2**25


def threshold_edges(pairs: DataFrame, threshold: int) -> DataFrame:
    """Edges whose weight reaches ``threshold``."""
    return pairs.where(F.col("Weight") >= threshold).select("ProductA", "ProductB", "Weight")


def graph_nodes(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Endpoints of the edges with their labels."""
    ends = edges.select(F.col("ProductA").alias("StockCode")).union(edges.select(F.col("ProductB").alias("StockCode")))
    return ends.distinct().join(labels, "StockCode", "left").select(
        "StockCode", F.coalesce("Label", F.lit("")).alias("Label")
    )


def _directed(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Both directions of every edge: (keys..., src, dst, w)."""
    a = edges.select(*keys, F.col("ProductA").alias("src"), F.col("ProductB").alias("dst"), F.col("Weight").alias("w"))
    b = edges.select(*keys, F.col("ProductB").alias("src"), F.col("ProductA").alias("dst"), F.col("Weight").alias("w"))
    return a.unionByName(b)


def connected_components(edges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Component of every node: (keys..., StockCode, Component), Component the smallest code.

    With ``keys`` many graphs (for example one per threshold) run in the same
    jobs.
    """
    keys = list(keys or [])
    links = edges.select(*keys, F.col("ProductA").alias("a"), F.col("ProductB").alias("b"))
    found = smallest_reachable(links, Workspace(edges.sparkSession, "components"), keys)
    return found.select(*keys, F.col("node").alias("StockCode"), F.col("component").alias("Component"))


def component_table(edges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Component, its size and its rank (1 for the largest, ties by smallest code) per node."""
    keys = list(keys or [])
    comp = connected_components(edges, keys)
    sizes = comp.groupBy(*keys, "Component").agg(F.count(F.lit(1)).cast("bigint").alias("ComponentSize"))
    ranked = sizes.withColumn(
        "ComponentRank",
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(F.col("ComponentSize").desc(), F.col("Component").asc()))
        .cast("int"),
    )
    return comp.join(ranked, [*keys, "Component"]).select(*keys, "StockCode", "Component", "ComponentSize", "ComponentRank")


def giant_component(edges: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """Edges of the largest component (ties to the smallest component code)."""
    components = components if components is not None else component_table(edges)
    giant_nodes = components.where(F.col("ComponentRank") == 1).select("StockCode")
    return (
        edges.join(giant_nodes.withColumnRenamed("StockCode", "ProductA"), "ProductA", "left_semi")
        .join(giant_nodes.withColumnRenamed("StockCode", "ProductB"), "ProductB", "left_semi")
        .select("ProductA", "ProductB", "Weight")
    )


def threshold_sweep(pairs: DataFrame, thresholds=(50, 75, 100, 150, 200, 300)) -> DataFrame:
    """Nodes, edges, components and largest component size at each threshold, in one keyed run."""
    spark = pairs.sparkSession
    ts = spark.createDataFrame([(int(t),) for t in thresholds], "Threshold bigint")
    keyed = pairs.crossJoin(F.broadcast(ts)).where(F.col("Weight") >= F.col("Threshold"))
    keyed = cut_lineage(keyed)
    edge_counts = keyed.groupBy("Threshold").agg(F.count(F.lit(1)).alias("Edges"))
    comp = component_table(keyed, ["Threshold"])
    node_stats = comp.groupBy("Threshold").agg(
        F.count(F.lit(1)).alias("Nodes"),
        F.count_distinct("Component").alias("Components"),
        F.max("ComponentSize").alias("LargestComponent"),
    )
    out = ts.join(edge_counts, "Threshold", "left").join(node_stats, "Threshold", "left")
    return out.select(
        "Threshold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["Nodes", "Edges", "Components", "LargestComponent"]],
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Neighbour count and sum of incident weights per node."""
    return (
        _directed(edges, [])
        .groupBy(F.col("src").alias("StockCode"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("Degree"), F.sum("w").cast("bigint").alias("WeightedDegree"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rounds: int | None = None,
    tol: float = 1e-6,
    max_iter: int = 100,
    batch: int = 5,
) -> DataFrame:
    """Weighted PageRank of an undirected graph: (StockCode, PageRank, Rank).

    Each edge is followed both ways in proportion to its weight; teleport and
    start are uniform. With ``rounds`` exactly that many updates are made;
    otherwise updates stop at the first one whose L1 change falls below
    N × ``tol`` (at most ``max_iter``).

    ``batch`` updates are chained as columns of one table and materialised
    together; one aggregate then gives the L1 change of each of them, so the
    stopping point is exact while the number of Spark jobs drops by the batch
    size.
    """
    spark = edges.sparkSession
    d = _directed(edges, [])
    out_w = d.groupBy("src").agg(F.sum("w").alias("wsum"))
    trans = cut_lineage(d.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("wsum")).alias("p")))
    nodes = cut_lineage(out_w.select(F.col("src").alias("node")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "StockCode string, PageRank double, Rank int")
    total = rounds if rounds is not None else max_iter
    current = nodes.select("node", F.lit(1.0 / n).alias("pr"))
    done = 0
    while done < total:
        steps = min(batch, total - done)
        wide = current.select("node", F.col("pr").alias("p0"))
        for j in range(1, steps + 1):
            contrib = (
                trans.join(wide.select(F.col("node").alias("src"), F.col(f"p{j - 1}").alias("_x")), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("_x") * F.col("p")).alias("_c"))
            )
            wide = wide.join(contrib, "node", "left").select(
                *wide.columns,
                (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("_c", F.lit(0.0))).alias(f"p{j}"),
            )
        wide = cut_lineage(wide)
        stop_at, settled = steps, False
        if rounds is None:
            errs = wide.agg(*[F.sum(F.abs(F.col(f"p{j}") - F.col(f"p{j - 1}"))).alias(f"e{j}") for j in range(1, steps + 1)]).first()
            hits = [j for j in range(1, steps + 1) if errs[f"e{j}"] is not None and errs[f"e{j}"] < n * tol]
            if hits:
                stop_at, settled = hits[0], True
        current = wide.select("node", F.col(f"p{stop_at}").alias("pr"))
        done += stop_at
        if settled:
            break
    ranked = global_row_number(current, [F.col("pr").desc(), F.col("node").asc()], "Rank")
    return ranked.select(
        F.col("node").alias("StockCode"), F.col("pr").alias("PageRank"), F.col("Rank").cast("int").alias("Rank")
    )


def _brandes(sources: np.ndarray, indptr: np.ndarray, indices: np.ndarray, n: int) -> np.ndarray:
    """Unnormalised betweenness contributions of ``sources`` (Brandes), BFS vectorised per level."""
    bc = np.zeros(n)
    for s in sources:
        dist = np.full(n, -1, dtype=np.int64)
        sigma = np.zeros(n)
        dist[s] = 0
        sigma[s] = 1.0
        frontier = np.array([s], dtype=np.int64)
        level_edges = []
        depth = 0
        while frontier.size:
            starts = indptr[frontier]
            counts = indptr[frontier + 1] - starts
            total = int(counts.sum())
            if total == 0:
                break
            offs = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(total)
            u = np.repeat(frontier, counts)
            v = indices[offs]
            fresh = dist[v] == -1
            dist[np.unique(v[fresh])] = depth + 1
            on_path = dist[v] == depth + 1
            u, v = u[on_path], v[on_path]
            np.add.at(sigma, v, sigma[u])
            level_edges.append((u, v))
            frontier = np.unique(v)
            depth += 1
        delta = np.zeros(n)
        for u, v in reversed(level_edges):
            np.add.at(delta, u, sigma[u] / sigma[v] * (1.0 + delta[v]))
        delta[s] = 0.0
        bc += delta
    return bc


def _brandes_dense(sources: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """:func:`_brandes` by products with a table of ties, for many sources at once."""
    total = np.zeros(len(ties))
    for start in range(0, len(sources), 256):
        own = sources[start : start + 256]
        at = (np.arange(len(own)), own)
        depth = np.full((len(own), len(ties)), -1)
        paths = np.zeros(depth.shape)
        depth[at], paths[at], level = 0, 1.0, 0
        while True:
            reached = np.where(depth == level, paths, 0.0) @ ties
            fresh = (depth < 0) & (reached > 0)
            if not fresh.any():
                break
            level += 1
            depth[fresh], paths[fresh] = level, reached[fresh]
        delta = np.zeros(depth.shape)
        for d in range(level, 0, -1):
            passed = np.divide(1.0 + delta, paths, out=np.zeros(depth.shape), where=depth == d) @ ties
            delta += np.where(depth == d - 1, paths * passed, 0.0)
        delta[at] = 0.0
        total += delta.sum(axis=0)
    return total


def betweenness(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Exact unweighted betweenness, normalised by (N − 1)(N − 2): (StockCode, Betweenness).

    For graphs over a catalogue, whose edges every task can hold: they are
    broadcast once and the single-source searches are spread over tasks; each
    task returns its partial sums per node and Spark adds them up. Graphs with
    more than MOST_SHARED_EDGES are refused; :func:`betweenness_by_joins` is for them.
    """
    spark = edges.sparkSession
    if edges.limit(MOST_SHARED_EDGES + 1).count() > MOST_SHARED_EDGES:
        raise ValueError(f"the graph has more than {MOST_SHARED_EDGES:,} edges; use betweenness_by_joins")
    names = sorted(r["src"] for r in _directed(edges, []).select("src").distinct().collect())
    n = len(names)
    if n == 0:
        return spark.createDataFrame([], "StockCode string, Betweenness double")
    node_names = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "node long, StockCode string")
    first, second = (node_names.select(F.col("node").cast("int").alias(to), F.col("StockCode").alias(name)) for name, to in (("ProductA", "a"), ("ProductB", "b")))
    pairs = edges.join(first, "ProductA").join(second, "ProductB").select("a", "b").toPandas()
    a, b = pairs["a"].to_numpy(), pairs["b"].to_numpy()
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    order = np.argsort(src, kind="stable")
    indices = dst[order].astype(np.int32)
    indptr = np.concatenate(([0], np.cumsum(np.bincount(src, minlength=n))))
    graph = spark.sparkContext.broadcast((indptr, indices, n))
    dense = n**2 <= MOST_DENSE_CELLS and len(src) * 20 > n**2
    parts = tasks or max(1, min(n, spark.sparkContext.defaultParallelism * 4))

    def run(batches):
        ip, ix, nn = graph.value
        ties = None
        if dense:
            ties = np.zeros((nn, nn))
            ties[np.repeat(np.arange(nn), np.diff(ip)), ix] = 1.0
        for pdf in batches:
            srcs = pdf["id"].to_numpy(dtype=np.int64)
            if srcs.size == 0:
                continue
            bc = _brandes_dense(srcs, ties) if dense else _brandes(srcs, ip, ix, nn)
            nz = np.nonzero(bc)[0]
            yield pd.DataFrame({"node": nz.astype(np.int64), "bc": bc[nz]})

    partial = spark.range(n).repartition(parts).mapInPandas(run, "node long, bc double")
    sums = partial.groupBy("node").agg(F.sum("bc").alias("bc"))
    scale = 1.0 / ((n - 1) * (n - 2)) if n > 2 else 0.0
    graph.unpersist(blocking=False)
    return node_names.join(sums, "node", "left").select(
        "StockCode", (F.coalesce("bc", F.lit(0.0)) * F.lit(scale)).alias("Betweenness")
    )


def betweenness_by_joins(edges: DataFrame, sources_per_batch: int = 4096) -> DataFrame:
    """Exact unweighted betweenness with Brandes' algorithm expressed as joins.

    For a batch of sources, breadth-first search advances one level per round
    over (source, node, distance, path count) rows; dependencies are then
    accumulated from the deepest level back. Nothing is broadcast, so it
    serves graphs whose adjacency does not fit in an executor. Normalised by
    (N − 1)(N − 2) like :func:`betweenness`.
    """
    spark = edges.sparkSession
    adj = cut_lineage(_directed(edges, []).select(F.col("src").alias("u"), F.col("dst").alias("v")))
    nodes = global_row_number(adj.select(F.col("u").alias("StockCode")).distinct(), [F.col("StockCode")], "_idx", 0)
    n = nodes.count()
    totals = None
    for start in range(0, n, sources_per_batch):
        batch = nodes.where((F.col("_idx") >= start) & (F.col("_idx") < start + sources_per_batch))
        visited = cut_lineage(
            batch.select(F.col("StockCode").alias("s"), F.col("StockCode").alias("node"), F.lit(0).alias("d"), F.lit(1.0).alias("sigma"))
        )
        frontier = visited
        depth = 0
        while True:
            reached = (
                frontier.join(adj, frontier["node"] == adj["u"])
                .groupBy("s", F.col("v").alias("node"))
                .agg(F.sum("sigma").alias("sigma"))
                .join(visited.select("s", "node"), ["s", "node"], "left_anti")
                .withColumn("d", F.lit(depth + 1))
            )
            reached = cut_lineage(reached)
            if reached.limit(1).count() == 0:
                break
            visited = cut_lineage(visited.unionByName(reached.select("s", "node", "d", "sigma")))
            frontier = reached
            depth += 1
        # delta(s, u) = sum over successors v of sigma(u) / sigma(v) * (1 + delta(s, v)).
        delta = spark.createDataFrame([], "s string, node string, delta double")
        for d in range(depth - 1, -1, -1):
            upper = visited.where(F.col("d") == d + 1).join(delta, ["s", "node"], "left").select(
                "s", F.col("node").alias("v"), F.col("sigma").alias("sv"), F.coalesce("delta", F.lit(0.0)).alias("dv")
            )
            lower = visited.where(F.col("d") == d).select("s", F.col("node").alias("u"), F.col("sigma").alias("su"))
            step = (
                lower.join(adj, "u")
                .join(upper, ["s", "v"])
                .groupBy("s", F.col("u").alias("node"))
                .agg(F.sum(F.col("su") / F.col("sv") * (1.0 + F.col("dv"))).alias("delta"))
            )
            delta = cut_lineage(delta.unionByName(step))
        partial = delta.join(visited.where(F.col("d") == 0).select("s", F.col("node").alias("_src")), "s").where(
            F.col("node") != F.col("_src")
        )
        partial = partial.groupBy("node").agg(F.sum("delta").alias("bc"))
        totals = partial if totals is None else cut_lineage(totals.unionByName(partial).groupBy("node").agg(F.sum("bc").alias("bc")))
    scale = 1.0 / ((n - 1) * (n - 2)) if n > 2 else 0.0
    result = nodes.select(F.col("StockCode").alias("node"))
    if totals is not None:
        result = result.join(totals, "node", "left")
    else:
        result = result.withColumn("bc", F.lit(None).cast("double"))
    return result.select(F.col("node").alias("StockCode"), (F.coalesce("bc", F.lit(0.0)) * F.lit(scale)).alias("Betweenness"))


def triangles(edges: DataFrame) -> DataFrame:
    """Triangles through every node that has any: (StockCode, Triangles).

    Neighbours of each product are a row of bits. For graphs over a catalogue,
    whose bits every task can hold, a tie closes a triangle with each bit that
    both of its rows have. Graphs with more than MOST_BITS use joins.
    """
    space = Workspace(edges.sparkSession, "triangles")
    ties = space.write("ties", _directed(edges, []).select("src", "dst"))
    codes = global_row_number(ties.select(F.col("src").alias("StockCode")).distinct(), [F.col("StockCode")], "_code", 0)
    codes = space.write("codes", codes)
    n = codes.count()
    if n * n > MOST_BITS:
        return triangles_by_joins(edges)
    first, second = (codes.select(F.col("StockCode").alias(name), F.col("_code").alias(to)) for name, to in (("src", "a"), ("dst", "b")))
    rows = ties.join(first, "src").join(second, "dst").groupBy("a").agg(F.collect_list("b").alias("b"))
    rows = space.write("rows", rows.repartition(edges.sparkSession.sparkContext.defaultParallelism, "a"))

    def mark(batches):
        for batch in batches:
            yield pd.DataFrame({"a": batch["a"], "bits": [np.packbits(np.bincount(b, minlength=n).astype(bool)).tobytes() for b in batch["b"]]})

    marked = rows.mapInPandas(mark, "a long, bits binary").toPandas()
    bits = np.zeros((n, -(-n // 8)), np.uint8)
    for a, row in zip(marked["a"], marked["bits"]):
        bits[a] = np.frombuffer(row, np.uint8)

    def count(batches):
        for batch in batches:
            closed = [int(np.bitwise_count(bits[b] & bits[a]).sum(dtype=np.int64)) // 2 for a, b in zip(batch["a"], batch["b"])]
            yield pd.DataFrame({"_code": batch["a"], "Triangles": closed})

    counted = rows.mapInPandas(count, "_code long, Triangles long").where(F.col("Triangles") > 0)
    return counted.join(codes, "_code").select("StockCode", "Triangles")


def triangles_by_joins(edges: DataFrame) -> DataFrame:
    """:func:`triangles` by the degree-ordered wedge join, for graphs that grow with the data.

    Each edge is oriented from its endpoint of lower (degree, code) to the
    higher one; wedges are pairs of out-edges of one node, so each triangle is
    found once and no node expands more than about sqrt(2E) out-edges.
    """
    deg = node_degrees(edges).select("StockCode", "Degree")
    da = deg.select(F.col("StockCode").alias("ProductA"), F.col("Degree").alias("da"))
    db = deg.select(F.col("StockCode").alias("ProductB"), F.col("Degree").alias("db"))
    e = edges.select("ProductA", "ProductB").join(da, "ProductA").join(db, "ProductB")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("ProductA") < F.col("ProductB")))
    oriented = e.select(
        F.when(a_first, F.col("ProductA")).otherwise(F.col("ProductB")).alias("u"),
        F.when(a_first, F.col("ProductB")).otherwise(F.col("ProductA")).alias("v"),
    )
    wedges = oriented.join(oriented.select(F.col("u"), F.col("v").alias("w")), "u").where(F.col("v") < F.col("w"))
    closing = edges.select(F.col("ProductA").alias("lo"), F.col("ProductB").alias("hi"))
    tri = wedges.join(closing, (F.least("v", "w") == F.col("lo")) & (F.greatest("v", "w") == F.col("hi")))
    return (
        tri.select(F.explode(F.array("u", "v", "w")).alias("StockCode"))
        .groupBy("StockCode")
        .agg(F.count(F.lit(1)).cast("bigint").alias("Triangles"))
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """How deep each product sits in the graph: ``StockCode, Core, Neighbours``.

    Core is the largest k for which some set of products holds this one and gives
    each of its members k neighbours inside the set. Every product starts with
    its number of neighbours. In each round it takes the largest k for which k
    neighbours have at least k, until nothing changes. Weights do not matter.
    """
    space = Workspace(edges.sparkSession, "cores")
    ties = space.write("ties", _directed(edges, []).select(F.col("src").alias("StockCode"), "dst"))
    cores = space.write("cores_0", ties.groupBy("StockCode").agg(F.count(F.lit(1)).alias("Core")))
    degrees, total, turn = cores.withColumnRenamed("Core", "Neighbours"), None, 0
    falling = Window.partitionBy("StockCode").orderBy(F.desc("Core"))
    while (now := cores.agg(F.sum("Core")).first()[0]) != total:
        total, turn = now, turn + 1
        around = ties.join(cores.withColumnRenamed("StockCode", "dst"), "dst").withColumn("Place", F.row_number().over(falling))
        # The k-th highest neighbour proves k, or its own number if that is less.
        cores = space.write(f"cores_{turn}", around.groupBy("StockCode").agg(F.max(F.least("Core", "Place")).alias("Core")))
    return cores.join(degrees, "StockCode").select("StockCode", F.col("Core").cast("int"), "Neighbours")


def clustering(edges: DataFrame) -> DataFrame:
    """Unweighted local clustering 2T / (d(d − 1)) per node, 0 when d < 2."""
    deg = node_degrees(edges)
    tri = triangles(edges)
    return deg.join(tri, "StockCode", "left").select(
        "StockCode",
        "Degree",
        F.coalesce("Triangles", F.lit(0)).alias("Triangles"),
        F.when(
            F.col("Degree") >= 2,
            F.lit(2.0) * F.coalesce("Triangles", F.lit(0)) / (F.col("Degree") * (F.col("Degree") - 1)),
        )
        .otherwise(F.lit(0.0))
        .alias("Clustering"),
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """Whole-graph sizes and components, and the giant's sizes, density and mean clustering."""
    comp = cut_lineage(component_table(edges))
    whole = comp.agg(
        F.count(F.lit(1)).cast("bigint").alias("Nodes"), F.count_distinct("Component").cast("bigint").alias("Components")
    ).crossJoin(edges.agg(F.count(F.lit(1)).cast("bigint").alias("Edges")))
    giant = giant_component(edges, comp)
    g_nodes = comp.where(F.col("ComponentRank") == 1).agg(F.count(F.lit(1)).cast("bigint").alias("GiantNodes"))
    g_edges = giant.agg(F.count(F.lit(1)).cast("bigint").alias("GiantEdges"))
    g_clust = clustering(giant).agg(F.avg("Clustering").alias("GiantMeanClustering"))
    one = whole.crossJoin(g_nodes).crossJoin(g_edges).crossJoin(g_clust)
    n = F.col("GiantNodes")
    return one.select(
        "Nodes",
        "Edges",
        "Components",
        "GiantNodes",
        "GiantEdges",
        F.when(n >= 2, F.lit(2.0) * F.col("GiantEdges") / (n * (n - 1))).alias("GiantDensity"),
        F.when(n > 0, F.coalesce("GiantMeanClustering", F.lit(0.0))).alias("GiantMeanClustering"),
    )


# ---------------------------------------------------------------------------
# Communities
# ---------------------------------------------------------------------------


def modularity(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Weighted modularity of a membership (StockCode, Community): (Modularity, Communities)."""
    mem_a = membership.select(F.col("StockCode").alias("ProductA"), F.col("Community").alias("ca"))
    mem_b = membership.select(F.col("StockCode").alias("ProductB"), F.col("Community").alias("cb"))
    e = edges.join(mem_a, "ProductA").join(mem_b, "ProductB")
    total = edges.agg(F.sum("Weight").cast("double").alias("m"))
    internal = e.where(F.col("ca") == F.col("cb")).groupBy(F.col("ca").alias("Community")).agg(F.sum("Weight").alias("W"))
    deg = node_degrees(edges).join(membership, "StockCode").groupBy("Community").agg(F.sum("WeightedDegree").alias("D"))
    per = deg.join(internal, "Community", "left").crossJoin(F.broadcast(total))
    q = F.col("W") / F.col("m") - F.pow(F.col("D") / (F.lit(2.0) * F.col("m")), 2)
    per = per.withColumn("W", F.coalesce("W", F.lit(0)))
    comms = membership.agg(F.count_distinct("Community").cast("bigint").alias("Communities"))
    return (
        per.agg(F.when(F.first("m") > 0, F.sum(q)).alias("Modularity"))
        .crossJoin(comms)
        .select("Modularity", "Communities")
    )


def _quality_expr(dir_edges: DataFrame, member: DataFrame, two_m: float) -> DataFrame:
    """One-row frame with the modularity of a membership (node, c) on directed weighted edges (i, j, w)."""
    e = dir_edges.join(member.select(F.col("node").alias("i"), F.col("c").alias("ci")), "i").join(
        member.select(F.col("node").alias("j"), F.col("c").alias("cj")), "j"
    )
    inside = e.agg(F.sum(F.when(F.col("ci") == F.col("cj"), F.col("w")).otherwise(F.lit(0.0))).alias("_in"))
    deg = dir_edges.groupBy(F.col("i").alias("node")).agg(F.sum("w").alias("k")).join(member, "node")
    tot = deg.groupBy("c").agg(F.sum("k").alias("t")).agg(F.sum(F.col("t") * F.col("t")).alias("_tt"))
    return inside.crossJoin(tot).select(
        (F.coalesce("_in", F.lit(0.0)) / F.lit(two_m) - F.coalesce("_tt", F.lit(0.0)) / F.lit(two_m * two_m)).alias("q")
    )


def _quality(dir_edges: DataFrame, member: DataFrame, two_m: float) -> float:
    return _quality_expr(dir_edges, member, two_m).first()["q"]


def louvain(edges: DataFrame, seed: int = 42) -> DataFrame:
    """Weighted Louvain communities (resolution 1): (StockCode, Community), numbered by size.

    Local moving runs in parallel rounds: every node proposes its best move,
    a seeded hash picks a share of the proposers, and the round is kept only
    if modularity rises (otherwise the share is halved, down to the single best
    move, which raises it alone). When no move helps, communities are contracted to nodes and the next level starts. Finally
    each community is split into its connected parts, which can only raise
    modularity, and communities are numbered from 1 by size, descending,
    ties by their smallest code.
    """
    spark = edges.sparkSession
    base = _directed(edges, []).select(F.col("src").alias("i"), F.col("dst").alias("j"), F.col("w").cast("double"))
    base = cut_lineage(base)
    two_m = base.agg(F.sum("w")).first()[0] or 0.0
    nodes = base.select(F.col("i").alias("node")).distinct()
    assignment = cut_lineage(nodes.select(F.col("node").alias("StockCode"), F.col("node").alias("c")))
    if two_m == 0:
        return _number_communities(assignment.withColumnRenamed("c", "Community"))
    level_edges = base  # directed, may include self loops (i == j) after contraction
    for level in itertools.count():
        member = cut_lineage(level_edges.select(F.col("i").alias("node")).distinct().withColumn("c", F.col("node")))
        k = cut_lineage(level_edges.groupBy(F.col("i").alias("node")).agg(F.sum("w").alias("k")))
        q = _quality(level_edges, member, two_m)
        share = 0.5
        moved_any = False
        for rnd in itertools.count():
            tot = member.join(k, "node").groupBy("c").agg(F.sum("k").alias("tot"))
            links = (
                level_edges.where(F.col("i") != F.col("j"))
                .join(member.select(F.col("node").alias("j"), F.col("c").alias("to_c")), "j")
                .groupBy("i", "to_c")
                .agg(F.sum("w").alias("kin"))
            )
            me = member.select(F.col("node").alias("i"), F.col("c").alias("from_c")).join(
                k.select(F.col("node").alias("i"), "k"), "i"
            )
            own = links.join(me, "i").where(F.col("to_c") == F.col("from_c")).select("i", F.col("kin").alias("kin_a"))
            cand = (
                links.join(me, "i")
                .where(F.col("to_c") != F.col("from_c"))
                .join(tot.select(F.col("c").alias("to_c"), "tot"), "to_c")
                .join(tot.select(F.col("c").alias("from_c"), F.col("tot").alias("tot_a")), "from_c")
                .join(own, "i", "left")
            )
            gain = (F.col("kin") - F.coalesce("kin_a", F.lit(0.0))) / F.lit(two_m / 2.0) - F.col("k") * (
                F.col("tot") - F.col("tot_a") + F.col("k")
            ) / F.lit(two_m * two_m / 2.0)
            best = (
                cand.withColumn("g", gain)
                .where(F.col("g") > 1e-12)
                .groupBy("i")
                .agg(F.min(F.struct((-F.col("g")).alias("ng"), F.col("to_c").alias("to_c"))).alias("b"))
                .select("i", F.col("b.to_c").alias("to_c"), F.col("b.ng").alias("ng"))
            )
            pick = F.pmod(F.xxhash64(F.col("i"), F.lit(seed), F.lit(level), F.lit(rnd)), F.lit(1_000_000)) < F.lit(
                int(share * 1_000_000)
            )
            if share:
                best = best.withColumn("_pick", pick)
            else:
                first = best.agg(F.min(F.struct("ng", "i")).alias("first"))
                best = best.crossJoin(F.broadcast(first)).withColumn("_pick", F.col("i") == F.col("first.i"))
            movers = best.where("_pick").select("i", "to_c")
            trial = member.join(movers.withColumnRenamed("i", "node"), "node", "left").select(
                "node", F.coalesce("to_c", "c").alias("c")
            )
            # One job: how many nodes could move, how many were picked, and the trial's modularity.
            stats = (
                best.agg(F.count(F.lit(1)).alias("_want"), F.sum(F.col("_pick").cast("int")).alias("_moved"))
                .crossJoin(_quality_expr(level_edges, trial, two_m))
                .first()
            )
            if stats["_want"] == 0:
                break
            if (stats["_moved"] or 0) > 0 and stats["q"] > q + 1e-12:
                member, q, moved_any = cut_lineage(trial), stats["q"], True
                share = min(1.0, 2.0 * share or 1.0 / stats["_want"])
            elif share == 0:  # only rounding is left of the best gain
                break
            else:
                share = share / 2.0 if share * stats["_want"] > 1 else 0.0
        if not moved_any:
            break
        assignment = cut_lineage(
            assignment.join(member.select(F.col("node").alias("c"), F.col("c").alias("c2")), "c").select(
                "StockCode", F.col("c2").alias("c")
            )
        )
        level_edges = cut_lineage(
            level_edges.join(member.select(F.col("node").alias("i"), F.col("c").alias("ci")), "i")
            .join(member.select(F.col("node").alias("j"), F.col("c").alias("cj")), "j")
            .groupBy(F.col("ci").alias("i"), F.col("cj").alias("j"))
            .agg(F.sum("w").alias("w"))
        )
    membership = assignment.withColumnRenamed("c", "Community")
    return _number_communities(split_disconnected(edges, membership))


def split_disconnected(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Split every community into its connected parts (StockCode, Community by smallest member code)."""
    mem_a = membership.select(F.col("StockCode").alias("ProductA"), F.col("Community").alias("ca"))
    mem_b = membership.select(F.col("StockCode").alias("ProductB"), F.col("Community").alias("cb"))
    inner = (
        edges.join(mem_a, "ProductA")
        .join(mem_b, "ProductB")
        .where(F.col("ca") == F.col("cb"))
        .select(F.col("ca").cast("string").alias("_comm"), "ProductA", "ProductB", "Weight")
    )
    parts = connected_components(inner, ["_comm"])
    return membership.join(parts.select("StockCode", F.col("Component").alias("_part")), "StockCode", "left").select(
        "StockCode", F.coalesce("_part", "StockCode").alias("Community")
    )


def _number_communities(membership: DataFrame) -> DataFrame:
    sizes = membership.groupBy("Community").agg(
        F.count(F.lit(1)).alias("_size"), F.min("StockCode").alias("_first")
    )
    numbered = global_row_number(sizes, [F.col("_size").desc(), F.col("_first").asc()], "_num").select(
        "Community", F.col("_num").cast("int").alias("_num")
    )
    return membership.join(numbered, "Community").select("StockCode", F.col("_num").alias("Community"))


def first_character_membership(edges: DataFrame) -> DataFrame:
    """Rule-based membership: the first character of the code."""
    ends = edges.select(F.col("ProductA").alias("StockCode")).union(edges.select(F.col("ProductB").alias("StockCode")))
    return ends.distinct().select("StockCode", F.substring("StockCode", 1, 1).alias("Community"))


def community_summary(edges: DataFrame, membership: DataFrame, scores: DataFrame, labels: DataFrame, top: int = 5) -> DataFrame:
    """Per community: members, internal edges and weight, and its ``top`` members by score as 'code: label'."""
    mem_a = membership.select(F.col("StockCode").alias("ProductA"), F.col("Community").alias("ca"))
    mem_b = membership.select(F.col("StockCode").alias("ProductB"), F.col("Community").alias("cb"))
    internal = (
        edges.join(mem_a, "ProductA")
        .join(mem_b, "ProductB")
        .where(F.col("ca") == F.col("cb"))
        .groupBy(F.col("ca").alias("Community"))
        .agg(F.count(F.lit(1)).alias("InternalEdges"), F.sum("Weight").alias("InternalWeight"))
    )
    ranked = (
        membership.join(scores.select("StockCode", "PageRank"), "StockCode", "left")
        .join(labels, "StockCode", "left")
        .withColumn(
            "_r",
            F.row_number().over(
                Window.partitionBy("Community").orderBy(F.col("PageRank").desc_nulls_last(), F.col("StockCode").asc())
            ),
        )
    )
    sizes = membership.groupBy("Community").agg(F.count(F.lit(1)).cast("bigint").alias("Nodes"))
    tops = (
        ranked.where(F.col("_r") <= top)
        .groupBy("Community")
        .agg(
            F.array_join(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("_r", F.concat_ws(": ", "StockCode", F.coalesce("Label", F.lit(""))).alias("t")))),
                    lambda s: s["t"],
                ),
                " | ",
            ).alias("TopProducts")
        )
    )
    return sizes.join(internal, "Community", "left").join(tops, "Community", "left").select(
        F.col("Community").cast("string"),
        "Nodes",
        F.coalesce("InternalEdges", F.lit(0)).cast("bigint").alias("InternalEdges"),
        F.coalesce("InternalWeight", F.lit(0)).cast("bigint").alias("InternalWeight"),
        "TopProducts",
    )


def community_graph(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """One node per community; summed weights between different communities."""
    mem_a = membership.select(F.col("StockCode").alias("ProductA"), F.col("Community").cast("string").alias("ca"))
    mem_b = membership.select(F.col("StockCode").alias("ProductB"), F.col("Community").cast("string").alias("cb"))
    sizes = membership.groupBy(F.col("Community").cast("string").alias("c")).agg(F.count(F.lit(1)).cast("bigint").alias("s"))
    between = (
        edges.join(mem_a, "ProductA")
        .join(mem_b, "ProductB")
        .where(F.col("ca") != F.col("cb"))
        .groupBy(F.least("ca", "cb").alias("CommunityA"), F.greatest("ca", "cb").alias("CommunityB"))
        .agg(F.sum("Weight").cast("bigint").alias("Weight"))
    )
    return (
        between.join(sizes.select(F.col("c").alias("CommunityA"), F.col("s").alias("SizeA")), "CommunityA")
        .join(sizes.select(F.col("c").alias("CommunityB"), F.col("s").alias("SizeB")), "CommunityB")
        .select("CommunityA", "CommunityB", "Weight", "SizeA", "SizeB")
    )


def normalized_laplacian(edges: DataFrame) -> DataFrame:
    """Non-zero entries of I − D^(−1/2) W D^(−1/2): (RowCode, ColumnCode, Value)."""
    deg = node_degrees(edges).select("StockCode", F.col("WeightedDegree").cast("double").alias("d"))
    d = _directed(edges, [])
    off = (
        d.join(deg.select(F.col("StockCode").alias("src"), F.col("d").alias("di")), "src")
        .join(deg.select(F.col("StockCode").alias("dst"), F.col("d").alias("dj")), "dst")
        .select(
            F.col("src").alias("RowCode"),
            F.col("dst").alias("ColumnCode"),
            (-F.col("w") / F.sqrt(F.col("di") * F.col("dj"))).alias("Value"),
        )
    )
    diag = deg.where(F.col("d") > 0).select(F.col("StockCode").alias("RowCode"), F.col("StockCode").alias("ColumnCode"), F.lit(1.0).alias("Value"))
    return diag.unionByName(off)


#: Directions that the search for eigenvalues holds at most, each with a number for every product.
MOST_DIRECTIONS = 400


def laplacian_spectrum(laplacian: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` smallest eigenvalues of a normalised Laplacian: (Position, Eigenvalue).

    The spectrum of L lies in [0, 2], so those of M = 2I − L are largest where
    those of L are smallest. A block Lanczos search finds them: each pass
    multiplies the stored rows of M with a few vectors in tasks, and the driver
    holds vectors only. A block is wider than ``k``, so repeated eigenvalues count
    as often as they occur.
    """
    spark = laplacian.sparkSession
    space = Workspace(spark, "spectrum")
    codes = laplacian.select(F.col("RowCode").alias("code")).distinct()
    index = space.write("index", global_row_number(codes, [F.col("code")], "idx", 0))
    n = index.count()
    if n == 0:
        return spark.createDataFrame([], "Position int, Eigenvalue double")
    shifted = (
        laplacian.join(index.select(F.col("code").alias("RowCode"), F.col("idx").alias("r")), "RowCode")
        .join(index.select(F.col("code").alias("ColumnCode"), F.col("idx").alias("c")), "ColumnCode")
        .select("r", "c", F.when(F.col("r") == F.col("c"), F.lit(2.0) - F.col("Value")).otherwise(-F.col("Value")).alias("v"))
    )
    rows = shifted.groupBy("r").agg(F.collect_list(F.struct("c", "v")).alias("row")).select("r", "row.c", "row.v")
    rows = space.write("rows", rows.repartition(spark.sparkContext.defaultParallelism, "r"))
    values = 2.0 - _largest_eigenvalues(lambda vectors: _product(rows, vectors), n, min(k, n))
    values = [0.0 if abs(v) < 1e-10 else float(v) for v in values]
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "Position int, Eigenvalue double")


def _product(rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """The matrix stored as ``r, c, v`` (row, its columns, their values) times ``vectors``."""

    def multiply(batches):
        for batch in batches:
            yield pd.DataFrame({"r": batch["r"], "y": [v @ vectors[c] for c, v in zip(batch["c"], batch["v"])]})

    found = rows.mapInPandas(multiply, "r long, y array<double>").toPandas()
    out = np.zeros_like(vectors)
    out[found["r"].to_numpy()] = np.stack(found["y"].to_numpy())
    return out


def _largest_eigenvalues(times: Callable[[np.ndarray], np.ndarray], n: int, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, descending, of the symmetric matrix that ``times`` multiplies with."""
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((n, min(n, k + 2))))[0]
    basis = image = np.zeros((n, 0))
    while True:
        fresh = times(block)
        basis, image = np.hstack([basis, block]), np.hstack([image, fresh])
        small = basis.T @ image
        values, mix = np.linalg.eigh((small + small.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        error = np.linalg.norm(image @ mix[:, :k] - basis @ mix[:, :k] * values[:k], axis=0).max()
        for _ in range(2):  # once leaves rounding errors
            fresh = fresh - basis @ (basis.T @ fresh)
        directions, sizes, _ = np.linalg.svd(fresh, full_matrices=False)
        block = directions[:, sizes > 1e-10]
        if error <= 1e-8 or not block.size:
            return values[:k]
        if basis.shape[1] + block.shape[1] > MOST_DIRECTIONS:
            kept = mix[:, : MOST_DIRECTIONS // 4]
            basis, image = basis @ kept, image @ kept
