"""Groups of products that are often bought together, and what follows from part of a group.

Single products and pairs are counted directly. Larger sets are found with Spark's
FP-growth over what pairs leave of the baskets: every two products of a frequent set
are a frequent pair, so a basket only needs the products that form such pairs with two
others of it that are a frequent pair themselves.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.baskets import both_orders, pair_counts
from ledgerlens.session import Workspace, cut_lineage


class ProductSets(NamedTuple):
    """All frequent sets (``Products, Size, Invoices``), single products included, and the number of invoices."""

    sets: DataFrame
    invoices: int


def frequent_sets(baskets: DataFrame, least_invoices: int = 100, least_per_mille: int = 5) -> ProductSets:
    """Find every set of products that enough invoices hold together.

    ``baskets`` has distinct ``InvoiceNo, StockCode``. Enough is ``least_invoices``,
    and ``least_per_mille`` thousandths of all invoices. ``Products`` are in
    ascending order.
    """
    space = Workspace(baskets.sparkSession, "product_sets")
    items = space.write("items", baskets.select("InvoiceNo", "StockCode"))
    number = items.select("InvoiceNo").distinct().count()
    least = max(least_invoices, -(-number * least_per_mille // 1000), 1)
    singles = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("Invoices")).where(F.col("Invoices") >= least)
    pairs = space.write("pairs", pair_counts(items, min_product_invoices=least).where(F.col("Weight") >= least))
    partners = both_orders(pairs).groupBy(F.col("ProductA").alias("StockCode")).count().where("count > 1").select("StockCode")
    held = items.join(partners, "StockCode", "left_semi").groupBy("InvoiceNo").agg(F.collect_list("StockCode").alias("items"))
    tied = held.where(F.size("items") > 2).select("items").mapInPandas(_tied_products(pairs), "items array<string>")
    held = space.write("held", tied)
    # Half an invoice less keeps the share from being rounded above the number that it stands for.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, held.count())), minConfidence=1.0)
    larger = growth.fit(held).freqItemsets.where((F.col("freq") >= least) & (F.size("items") > 2))
    sets = (
        singles.select(F.array("StockCode").alias("Products"), "Invoices")
        .unionByName(pairs.select(F.array("ProductA", "ProductB").alias("Products"), F.col("Weight").alias("Invoices")))
        .unionByName(larger.select(F.array_sort("items").alias("Products"), F.col("freq").alias("Invoices")))
    )
    return ProductSets(cut_lineage(sets.select("Products", F.size("Products").alias("Size"), "Invoices")), number)


def _tied_products(pairs: DataFrame):
    """Leave each basket the products that can be in a larger frequent set with others of the basket.

    Every task holds the frequent pairs. An invoice of usual size has few of them, and each
    is on a fixed share of all invoices, so their number does not grow with the invoices.
    """
    partners = defaultdict(set)
    for a, b in pairs.select("ProductA", "ProductB").toPandas().itertuples(index=False):
        partners[a].add(b)
        partners[b].add(a)

    def keep(batches):
        for batch in batches:
            kept = []
            for items in batch["items"]:
                basket = partners.keys() & set(items)
                near = {p: partners[p] & basket for p in basket}
                tied = [p for p, others in near.items() if any(not others.isdisjoint(near[o]) for o in others)]
                if tied:
                    kept.append(tied)
            yield pd.DataFrame({"items": pd.Series(kept, dtype=object)})

    return keep


def product_rules(found: ProductSets) -> DataFrame:
    """For each frequent set and each product in it, how often buyers of the others also take that product.

    Returns ``Antecedent`` (the others), ``Consequent``, ``Invoices`` with the whole set, ``Confidence``, the
    share among invoices with the others, and ``Lift``, that share by the product's share of all invoices.
    """
    rules = found.sets.where("Size > 1").select("Products", "Invoices", F.explode("Products").alias("Consequent"))
    rules = rules.select(F.array_remove("Products", F.col("Consequent")).alias("Antecedent"), "Consequent", "Invoices")
    others = found.sets.select(F.col("Products").alias("Antecedent"), F.col("Invoices").alias("OfOthers"))
    single = found.sets.where("Size = 1").select(F.col("Products")[0].alias("Consequent"), F.col("Invoices").alias("OfProduct"))
    confidence = F.col("Invoices") / F.col("OfOthers")
    return (
        rules.join(others, "Antecedent")
        .join(single, "Consequent")
        .select("Antecedent", "Consequent", "Invoices", confidence.alias("Confidence"), (confidence * found.invoices / F.col("OfProduct")).alias("Lift"))
    )
