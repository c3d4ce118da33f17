"""Products that a customer may want next, from the co-purchase graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_row_number
from ledgerlens.functions.text import strip_blank
from ledgerlens.operators.baskets import COUNTED_CELLS, both_orders
from ledgerlens.session import Workspace

#: Customers that one task scores at most, about.
CUSTOMERS_PER_TASK = 2**15


def purchases(clean: DataFrame) -> DataFrame:
    """The different products (stripped, upper case) that each known customer bought."""
    sold = clean.where((F.col("TransactionType") == "Sale") & F.col("CustomerID").isNotNull())
    return sold.select("CustomerID", F.upper(strip_blank("StockCode")).alias("StockCode")).distinct()


def recommend_products(bought: DataFrame, edges: DataFrame, labels: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products not yet bought that are tied most strongly to a customer's purchases.

    ``bought`` is :func:`purchases`, ``edges`` a product graph. The score of a
    product is the weight of all edges between it and what the customer bought.
    Ties go by StockCode. Customers get fewer rows, or none, where there are
    fewer such products.

    Products are numbered, and customers are dealt to tasks. A task holds the
    edges as a table with a row for each product, adds up the rows of what a
    customer bought, and keeps the best, so no row is made for each tie. Large
    catalogues are scored in blocks of at most COUNTED_CELLS.
    """
    spark = bought.sparkSession
    space = Workspace(spark, "recommendations")
    ties = space.write("ties", both_orders(edges))
    codes = global_row_number(ties.select(F.col("ProductA").alias("StockCode")).distinct(), [F.col("StockCode")], "_code", 0)
    codes = space.write("codes", codes.select("StockCode", F.col("_code").cast("int")))
    number = codes.count()
    own = bought.join(codes, "StockCode").groupBy("CustomerID").agg(F.collect_set("_code").alias("_codes"))
    own = space.write("own", own)
    block = min(max(1, number), max(1, COUNTED_CELLS // max(1, number)))
    blocks, customers = max(1, -(-number // block)), own.count()
    slices = max(1, -(-customers // CUSTOMERS_PER_TASK), min(customers // 512, spark.sparkContext.defaultParallelism))

    first, second = (codes.select(F.col("StockCode").alias(name), F.col("_code").alias(to)) for name, to in (("ProductA", "_a"), ("ProductB", "_b")))
    tied = ties.join(first, "ProductA").join(second, "ProductB").groupBy("_a", F.floor(F.col("_b") / block).cast("int").alias("_block"))
    tied = tied.agg(F.collect_list(F.struct("_b", "Weight")).alias("_t"))
    table = tied.select("*", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice")).select(
        "_slice", "_block", F.lit(0).alias("_side"), F.col("_a").cast("bigint").alias("_id"), F.col("_t._b").alias("_codes"), F.col("_t.Weight").alias("_weights")
    )
    slice_of = F.pmod(F.xxhash64("CustomerID"), F.lit(slices)).cast("int")
    asked = own.select(
        slice_of.alias("_slice"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"), F.lit(1).alias("_side"),
        F.col("CustomerID").alias("_id"), "_codes", F.lit(None).cast("array<bigint>").alias("_weights"),
    )
    dealt = table.unionByName(asked).withColumn("_part", F.col("_slice") * blocks + F.col("_block"))
    dealt = dealt.repartitionById(slices * blocks, "_part").sortWithinPartitions("_side")
    scored = dealt.mapInArrow(_best_ties(number, block, n), "CustomerID bigint, _code int, Score bigint")
    order = Window.partitionBy("CustomerID").orderBy(F.desc("Score"), "_code")
    return (
        scored.withColumn("Rank", F.row_number().over(order))
        .where(F.col("Rank") <= n)
        .join(codes, "_code")
        .join(labels, "StockCode", "left")
        .select("CustomerID", F.col("Rank").cast("int"), "StockCode", F.coalesce("Label", F.lit("")).alias("Label"), "Score")
    )


def _best_ties(number: int, block: int, n: int):
    """Score the products of a block for customers (side 1), which come after the edges (side 0).

    Products are numbered by StockCode, so equal scores go by number.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = None
        for batch in batches:
            side, of, ids = (batch.column(c).to_numpy() for c in ("_side", "_block", "_id"))
            lists = batch.column("_codes")
            codes, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            starts = np.concatenate([[0], ends[:-1]])
            if weights is None:
                start = int(of[0]) * block
                weights = np.zeros((number, min(block, number - start)), np.int64)
            edges = int((side == 0).sum())
            if edges:
                rows = np.repeat(ids[:edges], ends[:edges] - starts[:edges])
                weights[rows, codes[: ends[edges - 1]] - start] = batch.column("_weights").slice(0, edges).flatten().to_numpy()
            found = []
            for i in range(edges, len(ids)):
                has = codes[starts[i] : ends[i]]
                score = weights[has].sum(axis=0)
                score[has[(has >= start) & (has < start + len(score))] - start] = 0
                least = max(1, np.partition(score, -n)[-n]) if len(score) > n else 1
                at = np.flatnonzero(score >= least)
                at = at[np.argsort(-score[at], kind="stable")][:n]
                found.append((np.full(len(at), ids[i]), at + start, score[at]))
            if found:
                customer, code, score = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(customer, pa.int64()), pa.array(code, pa.int32()), pa.array(score, pa.int64())], names=["CustomerID", "_code", "Score"])

    return best
