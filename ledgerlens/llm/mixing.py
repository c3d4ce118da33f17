"""Mixing sources to target weights, with a limit on how often a source repeats.

Every source gets its share of the words by weight, but never more than
``epochs`` times what it has. What the limit cuts off goes to the other sources
by weight, until no target is above its limit. A source's documents are then
taken a whole number of times each, and a seeded choice of them once more.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_row_number
from ledgerlens.session import Workspace

WORD = r"[^\x20\x09-\x0D]+"
SEED = 17
#: A draw is a number of 63 bits; its first 12 name the bin that it is counted in.
BIN_SHIFT = 51


def word_count(text: Column) -> Column:
    """Words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def draw(seed: int) -> Column:
    """A document's seeded place in the order in which documents are taken once more."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def rotating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give ``weights`` in turn to the sources by code point, null last."""
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "place", start=0)
    given = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.get(given, (F.col("place") % len(weights)).cast("int"))).drop("place")


def word_targets(sources: DataFrame, epochs: int) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``, a stored table.

    Each round sets the level, words for one unit of weight, that the sources
    below their limit can share, and limits those that it lifts too high. No
    source leaves its limit again, so the rounds end.
    """
    limit, level, limited = F.col("source_size") * F.lit(float(epochs)), 0.0, -1
    while True:
        high = F.col("weight") * F.lit(level) >= limit
        now = sources.agg(
            F.sum("source_size").alias("words"),
            F.coalesce(F.sum(F.when(high, limit)), F.lit(0.0)).alias("fixed"),
            F.sum(F.when(~high, F.col("weight"))).alias("open_weight"),
            F.count(F.when(high, 1)).alias("limited"),
        ).first()
        if now["limited"] == limited or not now["open_weight"]:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level, limited = (now["words"] - now["fixed"]) / now["open_weight"], now["limited"]


def mixing_plan(records: DataFrame, weights: list[float], epochs: int, space: Workspace) -> DataFrame:
    """How each source of ``records(source, size, draw)`` is taken.

    Returns ``source, source_size, target, whole, last_draw``: every document
    is taken ``whole`` times, and once more if its draw is below ``last_draw``.
    The draws are counted in bins; only the bin in which a source's target is
    reached is put in order, so no source is ever sorted as a whole.
    """
    bins = space.write(
        "bins",
        records.groupBy("source", F.shiftright("draw", BIN_SHIFT).alias("bin")).agg(F.sum("size").alias("bin_size")),
    )
    totals = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    sources = space.write("sources", rotating_weights(totals, weights))
    targets = word_targets(sources, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = space.write(
        "targets",
        targets.withColumn("whole", whole.cast("int")).withColumn(
            "rest", F.col("target") - F.col("whole") * F.col("source_size")
        ),
    )
    upto = Window.partitionBy("source").orderBy("bin")
    reached = (
        bins.withColumn("filled", F.sum("bin_size").over(upto) - F.col("bin_size"))
        .alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .where((F.col("filled") <= F.col("rest")) & (F.col("rest") < F.col("filled") + F.col("bin_size")))
        .select("b.source", "bin", (F.col("rest") - F.col("filled")).alias("left"))
    )
    inside = (
        records.withColumn("bin", F.shiftright("draw", BIN_SHIFT))
        .alias("r")
        .join(reached.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.bin") == F.col("e.bin")))
        .groupBy("r.source", "r.bin", "left", "draw")
        .agg(F.sum("size").alias("size"))
    )
    by_draw = Window.partitionBy("source").orderBy("draw")
    cuts = (
        inside.withColumn("middle", F.sum("size").over(by_draw) - F.col("size") / 2)
        .groupBy("source")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("middle") <= F.col("left"), F.col("draw") + 1)),
                F.shiftleft(F.min("bin"), BIN_SHIFT),
            ).alias("last_draw")
        )
    )
    return space.write(
        "plan",
        targets.alias("t")
        .join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .select(
            *["t.source", "source_size", "target", "whole"],
            # A source at its greatest number of repeats takes no document once more, not even one without words.
            F.when(F.col("whole") < epochs, F.coalesce("last_draw", F.lit(0))).otherwise(0).alias("last_draw"),
        ),
    )


def _taken(records: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan, which is stored and so broadcast only while it is small, and add ``copies``."""
    return (
        records.alias("d")
        .join(plan.withColumnRenamed("source", "plan_source"), F.col("d.source").eqNullSafe(F.col("plan_source")))
        .withColumn("copies", F.col("whole") + (F.col("draw") < F.col("last_draw")).cast("int"))
        .drop("plan_source", "whole", "last_draw")
    )


def mix_sizes(documents: DataFrame, weights: list[float], epochs: int, seed: int = SEED) -> DataFrame:
    """What a mix takes of every document, in words.

    Takes ``doc_id, text, source``; other columns are ignored. Returns
    ``doc_id, source, size, source_size, target, copies, taken``. A null text
    has no words, a null source is a source of its own that comes last, and
    documents without words are taken like the others of their source. A
    source's taken words miss its target by half a document at most, or by
    half the rows that repeat one doc_id, since those share one draw. The
    same table and seed give the same mix. An empty table gives no rows.
    """
    space = Workspace(documents.sparkSession, "mix")
    records = space.write(
        "records", documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw"))
    )
    taken = _taken(records, mixing_plan(records, weights, epochs, space))
    return taken.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(documents: DataFrame, weights: list[float], epochs: int, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as :func:`mix_sizes` takes it, columns as they were."""
    space = Workspace(documents.sparkSession, "mix")
    records = space.write(
        "records", documents.select("source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw"))
    )
    plan = mixing_plan(records, weights, epochs, space)
    columns = [F.col(f"document.{c}") for c in documents.columns]
    rows = documents.select(F.struct("*").alias("document"), "source", draw(seed).alias("draw"))
    return _taken(rows, plan).select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*columns)
