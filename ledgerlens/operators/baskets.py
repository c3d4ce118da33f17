"""Baskets and product co-purchase counts.

Pair counting costs the sum of squared basket sizes, which no sparse method
avoids because every pair is part of the answer. So a pair costs one addition in
an array: tasks add up their baskets, and only sums are shuffled, whose number the
catalogue bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_row_number
from ledgerlens.functions.text import strip_blank
from ledgerlens.session import Workspace

# Codes that are postage, fees or manual adjustments rather than products.
NON_PRODUCT_CODES = ["POST", "DOT", "M", "C2", "23444", "AMAZONFEE", "S", "B"]

#: Cells of the table in which a task counts pairs; 128 MB.
COUNTED_CELLS = 2**24


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based Rank.

    ``orderBy().limit()`` runs as a per-partition top-n followed by a merge of
    at most n rows per partition, so no task sees the whole input.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(clean: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` raw codes on the most distinct sale invoices (ties by code)."""
    per_code = (
        clean.where(F.col("TransactionType") == "Sale")
        .groupBy("StockCode", "InvoiceNo")
        .agg(F.lit(1).alias("_one"))
        .groupBy("StockCode")
        .agg(F.count(F.lit(1)).cast("bigint").alias("Invoices"))
    )
    top = _ranked_top(per_code, [F.col("Invoices").desc(), F.col("StockCode").asc()], n)
    return top.select("Rank", "StockCode", "Invoices")


def _explode_pairs(df: DataFrame, codes: str, keep: list[str] | None = None) -> DataFrame:
    """All pairs (ProductA, ProductB), A before B, of a sorted array column of distinct codes.

    Built from ``posexplode`` and ``slice`` rather than lambda functions, so the
    generation runs in generated code.
    """
    keep = keep or []
    first = df.select(*keep, F.posexplode(codes).alias("_i", "ProductA"), F.col(codes).alias("_codes"))
    return first.select(
        *keep, "ProductA", F.explode(F.slice("_codes", F.col("_i") + 2, F.size("_codes"))).alias("ProductB")
    )


def top_cooccurrence_matrix(clean: DataFrame, n: int = 15) -> DataFrame:
    """Shared sale invoices of every ordered pair of the top ``n`` raw codes, zeros and diagonal included."""
    top = top_products(clean, n).select("StockCode")
    codes = top.agg(F.sort_array(F.collect_list("StockCode")).alias("_codes"))
    items = (
        clean.where(F.col("TransactionType") == "Sale")
        .select("InvoiceNo", "StockCode")
        .join(F.broadcast(top), "StockCode", "left_semi")
        .distinct()
    )
    baskets = items.groupBy("InvoiceNo").agg(F.sort_array(F.collect_list("StockCode")).alias("_b"))
    pairs = _explode_pairs(baskets, "_b").groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("n"))
    both = pairs.unionByName(
        pairs.select(F.col("ProductB").alias("ProductA"), F.col("ProductA").alias("ProductB"), "n")
    )
    grid = codes.select(F.explode("_codes").alias("ProductA"), "_codes").select(
        "ProductA", F.explode("_codes").alias("ProductB")
    )
    full = grid.join(both, ["ProductA", "ProductB"], "left").select(
        "ProductA",
        "ProductB",
        F.when(F.col("ProductA") == F.col("ProductB"), F.lit(0))
        .otherwise(F.coalesce(F.col("n"), F.lit(0)))
        .cast("bigint")
        .alias("SharedInvoices"),
    )
    mx = full.agg(F.coalesce(F.max("SharedInvoices"), F.lit(0)).cast("bigint").alias("MatrixMax"))
    return full.crossJoin(F.broadcast(mx))


def merchandise_baskets(clean: DataFrame, excluded: list[str] = NON_PRODUCT_CODES) -> DataFrame:
    """Distinct (invoice, normalised code) pairs of sale lines, without fee codes.

    Codes are stripped and upper-cased; the description is the smallest
    stripped non-null description of the pair's lines.
    """
    code = F.upper(strip_blank("StockCode"))
    return (
        clean.where(F.col("TransactionType") == "Sale")
        .select("InvoiceNo", code.alias("StockCode"), strip_blank("Description").alias("Description"))
        .where(~F.col("StockCode").isin(*excluded))
        .groupBy("InvoiceNo", "StockCode")
        .agg(F.min("Description").alias("Description"))
    )


def basket_incidence(baskets: DataFrame) -> DataFrame:
    """Each invoice's sorted product set and size, with whole-input totals on every row."""
    per_invoice = baskets.groupBy("InvoiceNo").agg(F.sort_array(F.collect_set("StockCode")).alias("Products"))
    totals = baskets.agg(
        F.count_distinct("InvoiceNo").cast("bigint").alias("TotalInvoices"),
        F.count_distinct("StockCode").cast("bigint").alias("TotalProducts"),
        F.count(F.lit(1)).cast("bigint").alias("TotalPairs"),
    )
    return per_invoice.crossJoin(F.broadcast(totals)).select(
        "InvoiceNo", "Products", F.size("Products").cast("int").alias("Size"), "TotalInvoices", "TotalProducts", "TotalPairs"
    )


def pair_counts(baskets: DataFrame, block: int | None = None, min_product_invoices: int = 1) -> DataFrame:
    """Invoices shared by each unordered pair of different products, ProductA < ProductB.

    ``min_product_invoices`` drops products seen on fewer invoices before
    pairing; a pair can never weigh more than either product's invoice count,
    so with a weight threshold t, passing t loses nothing and prunes work.

    Products are numbered. Every task adds up the pairs of its baskets in a
    table with a row for each of ``block`` products, by default as many as
    COUNTED_CELLS allow, and Spark adds up the tasks. A catalogue with more
    products is counted block by block, and a basket goes to each block that it
    has products of, so a huge invoice is spread over many tasks.
    """
    spark = baskets.sparkSession
    space = Workspace(spark, "pairs")
    items = space.write("items", baskets.select("InvoiceNo", "StockCode").distinct())
    sold = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_product_invoices)
    codes = space.write("codes", global_row_number(sold.select("StockCode"), [F.col("StockCode")], "_code", 0))
    number = codes.count()
    block = block or max(1, COUNTED_CELLS // max(1, number))
    held = items.join(codes, "StockCode").groupBy("InvoiceNo").agg(F.sort_array(F.collect_list(F.col("_code").cast("int"))).alias("_codes"))
    blocks = F.array_distinct(F.transform("_codes", lambda c: F.floor(c / block).cast("int"))) if number > block else F.array(F.lit(0))
    held = held.where(F.size("_codes") > 1).select("InvoiceNo", "_codes", F.explode(blocks).alias("_block"))
    held = held.repartition(spark.sparkContext.defaultParallelism, "InvoiceNo", "_block").sortWithinPartitions("_block")
    counted = held.select("_block", "_codes").mapInArrow(_pair_counter(number, block), "a int, b array<int>, n array<int>")
    total = counted.groupBy("a").applyInPandas(_summed, "a int, b int, Weight bigint")
    first, second = (codes.select(F.col("_code").cast("int").alias(i), F.col("StockCode").alias(name)) for i, name in (("a", "ProductA"), ("b", "ProductB")))
    return total.join(first, "a").join(second, "b").select("ProductA", "ProductB", "Weight")


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of all tasks for one product, added up."""
    others = np.concatenate(rows["b"].to_numpy())
    total = np.bincount(others, np.concatenate(rows["n"].to_numpy())).astype(np.int64)
    found = np.flatnonzero(total)
    return pd.DataFrame({"a": rows["a"].iloc[0], "b": found, "Weight": total[found]})


def _pair_counter(number: int, block: int):
    """Count the pairs of baskets ``_block, _codes`` whose first product is in the block; blocks come one after another.

    Gives a row for each first product, with the others and their counts.
    """

    def counted(current: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(counts), 256):
            of, others = np.nonzero(counts[start : start + 256])
            firsts, at = np.unique(of, return_index=True)
            ends = pa.array(np.append(at, len(of)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (others, counts[start + of, others])]
            yield pa.RecordBatch.from_arrays([pa.array(current * block + start + firsts, pa.int32()), *lists], names=["a", "b", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = -1, np.zeros((0, number), np.int64)
        for batch in batches:
            of, lists = batch.column(0).to_numpy(), batch.column(1)
            codes, ends = lists.flatten().to_numpy().astype(np.int64), np.cumsum(lists.value_lengths().to_numpy())
            sizes = np.diff(ends, prepend=0)
            item_block, item_end = np.repeat(of, sizes), np.repeat(ends, sizes)
            for now in np.unique(of):
                if now != current:
                    yield from counted(current, counts)
                    current, counts = now, np.zeros((min(block, number - now * block), number), np.int64)
                first = np.flatnonzero((item_block == now) & (codes // block == now))
                # Each product with the next one of its basket, then with the one after that, and so on.
                step = 1
                while len(first := first[first + step < item_end[first]]):
                    np.add.at(counts.reshape(-1), (codes[first] - now * block) * number + codes[first + step], 1)
                    step += 1
        yield from counted(current, counts)

    return count


def both_orders(pairs: DataFrame) -> DataFrame:
    """Pair counts stored in both orders, as a symmetric co-occurrence."""
    return pairs.unionByName(
        pairs.select(F.col("ProductB").alias("ProductA"), F.col("ProductA").alias("ProductB"), "Weight")
    )


def product_labels(baskets: DataFrame) -> DataFrame:
    """Most frequent non-null description per code, smallest on ties, empty if none."""
    counts = (
        baskets.where(F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = counts.groupBy("StockCode").agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("Description").alias("d")))["d"].alias("Label"))
    codes = baskets.select("StockCode").distinct()
    return codes.join(best, "StockCode", "left").select("StockCode", F.coalesce("Label", F.lit("")).alias("Label"))


def strongest_pairs(pairs: DataFrame, labels: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` heaviest pairs with both labels; ties by ProductA, then ProductB."""
    top = _ranked_top(pairs, [F.col("Weight").desc(), F.col("ProductA").asc(), F.col("ProductB").asc()], n)
    la = labels.select(F.col("StockCode").alias("ProductA"), F.col("Label").alias("LabelA"))
    lb = labels.select(F.col("StockCode").alias("ProductB"), F.col("Label").alias("LabelB"))
    return (
        F.broadcast(top)
        .join(la, "ProductA", "left")
        .join(lb, "ProductB", "left")
        .select("Rank", "ProductA", "ProductB", "Weight", "LabelA", "LabelB")
    )
