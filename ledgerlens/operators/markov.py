"""The daily activity-state Markov model.

Open days are labelled Low, Medium or High by their count relative to their
weekday's mean, consecutive labelled days are paired into transitions, and
the 3 × 3 chain is summarised by persistence, a chi-square independence test
and its stationary distribution (closed form for three states, as column
arithmetic per key). A key with equal cut points or empty states yields empty
counts and null statistics instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import chi2_upper_tail, safe_ratio
from ledgerlens.operators.arrivals import open_days

STATES = ["Low", "Medium", "High"]


def activity_states(counts: DataFrame, keys: list[str] | None = None, closed_weekdays=(5,), digits: int = 9) -> DataFrame:
    """Label open days by activity ratio against the 1/3 and 2/3 quantiles of all ratios.

    Ratios and cut points are rounded to ``digits`` decimals before comparing,
    because many days sit exactly on a cut.
    """
    keys = list(keys or [])
    days = open_days(counts, keys, closed_weekdays)
    ratio = safe_ratio(F.col("Invoices").cast("double"), F.col("WeekdayMean"))
    days = days.withColumn("ActivityRatio", ratio)
    cuts = days.where(F.col("ActivityRatio").isNotNull()).groupBy(*keys).agg(
        F.percentile("ActivityRatio", F.array(F.lit(1.0 / 3.0), F.lit(2.0 / 3.0))).alias("_q")
    )
    joined = days.join(cuts, keys, "left") if keys else days.crossJoin(F.broadcast(cuts))
    r = F.round("ActivityRatio", digits)
    q1 = F.round(F.col("_q")[0], digits)
    q2 = F.round(F.col("_q")[1], digits)
    state = (
        F.when(F.col("ActivityRatio").isNull(), F.lit(None))
        .when(r <= q1, "Low")
        .when(r <= q2, "Medium")
        .otherwise("High")
    )
    return joined.select(
        *keys,
        "Date",
        "Invoices",
        F.col("WeekdayNumber").cast("int"),
        "WeekdayMean",
        "ActivityRatio",
        F.col("_q")[0].alias("Q1"),
        F.col("_q")[1].alias("Q2"),
        state.alias("State"),
    )


def _state_grid(spark, keys_frame: DataFrame | None, two: bool = False) -> DataFrame:
    s = spark.createDataFrame([(x, i) for i, x in enumerate(STATES)], "State string, _order int")
    if two:
        t = s.select(F.col("State").alias("ToState"), F.col("_order").alias("_to"))
        s = s.select(F.col("State").alias("FromState"), F.col("_order").alias("_from")).crossJoin(t)
    return keys_frame.crossJoin(F.broadcast(s)) if keys_frame is not None else s


def state_summary(states: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per state (all three, empty ones included): days, mean and median count, mean ratio."""
    keys = list(keys or [])
    spark = states.sparkSession
    grid = _state_grid(spark, states.select(*keys).distinct() if keys else None)
    per = states.where(F.col("State").isNotNull()).groupBy(*keys, "State").agg(
        F.count(F.lit(1)).alias("Days"),
        F.avg("Invoices").alias("MeanInvoices"),
        F.median(F.col("Invoices").cast("double")).alias("MedianInvoices"),
        F.avg("ActivityRatio").alias("MeanRatio"),
    )
    return grid.join(per, [*keys, "State"], "left").select(
        *keys, "State", F.coalesce("Days", F.lit(0)).cast("bigint").alias("Days"), "MeanInvoices", "MedianInvoices", "MeanRatio"
    )


def state_transitions(states: DataFrame, keys: list[str] | None = None, max_gap_days: int = 3) -> DataFrame:
    """Each labelled day paired with the next labelled day at most ``max_gap_days`` later."""
    keys = list(keys or [])
    stated = states.where(F.col("State").isNotNull())
    w = Window.partitionBy(*keys).orderBy("Date")
    nxt = stated.select(
        *keys,
        "Date",
        F.col("State").alias("FromState"),
        F.lead("State").over(w).alias("ToState"),
        F.lead("Date").over(w).alias("_next"),
    )
    return nxt.where(F.col("ToState").isNotNull() & (F.datediff("_next", "Date") <= max_gap_days)).select(
        *keys, "Date", "FromState", "ToState"
    )


def transition_matrix(transitions: DataFrame, keys_frame: DataFrame | None = None, keys: list[str] | None = None) -> DataFrame:
    """All nine (FromState, ToState) cells: counts, and probabilities normalised by row."""
    keys = list(keys or [])
    spark = transitions.sparkSession
    grid = _state_grid(spark, keys_frame, two=True)
    counts = transitions.groupBy(*keys, "FromState", "ToState").agg(F.count(F.lit(1)).alias("n"))
    full = grid.join(counts, [*keys, "FromState", "ToState"], "left").withColumn(
        "Transitions", F.coalesce("n", F.lit(0)).cast("bigint")
    )
    row_total = F.sum("Transitions").over(Window.partitionBy(*keys, "FromState"))
    return full.select(
        *keys,
        "FromState",
        "ToState",
        "Transitions",
        safe_ratio(F.col("Transitions").cast("double"), row_total.cast("double")).alias("Probability"),
        "_from",
        "_to",
    )


def transition_statistics(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Persistence, Pearson chi-square of state against next state, and the stationary distribution."""
    keys = list(keys or [])
    rows = Window.partitionBy(*keys, "_from")
    cols = Window.partitionBy(*keys, "_to")
    everything = Window.partitionBy(*keys)
    m = matrix.select(
        "*",
        F.sum("Transitions").over(rows).alias("_r"),
        F.sum("Transitions").over(cols).alias("_c"),
        F.sum("Transitions").over(everything).alias("_n"),
    )
    expected = F.col("_r") * F.col("_c") / F.col("_n")
    cell = F.when(expected > 0, F.pow(F.col("Transitions") - expected, 2) / expected).otherwise(F.lit(0.0))

    def p(i: int, j: int):
        return F.max(F.when((F.col("_from") == i) & (F.col("_to") == j), F.col("Probability")))

    agg = m.groupBy(*keys).agg(
        F.first("_n").alias("Transitions"),
        F.sum(F.when(F.col("_from") == F.col("_to"), F.col("Transitions")).otherwise(0)).alias("_same"),
        F.sum(F.when(F.col("_n") > 0, cell)).alias("_chi"),
        F.min(F.when(F.col("_from") == F.col("_to"), F.col("_r"))).alias("_min_row"),
        *[p(i, j).alias(f"p{i}{j}") for i in range(3) for j in range(3)],
    )
    pc = {f"{i}{j}": F.col(f"p{i}{j}") for i in range(3) for j in range(3)}
    w_low = pc["10"] * pc["20"] + pc["12"] * pc["20"] + pc["21"] * pc["10"]
    w_med = pc["01"] * pc["21"] + pc["02"] * pc["21"] + pc["20"] * pc["01"]
    w_high = pc["02"] * pc["12"] + pc["01"] * pc["12"] + pc["10"] * pc["02"]
    total = w_low + w_med + w_high
    ok = F.col("_min_row") > 0
    return agg.select(
        *keys,
        F.col("Transitions").cast("bigint"),
        F.when(F.col("Transitions") > 0, F.col("_same") / F.col("Transitions")).alias("Persistence"),
        F.when(ok, F.col("_chi")).alias("ChiSquare"),
        F.lit(4).alias("Df"),
        F.when(ok, chi2_upper_tail(F.col("_chi"), F.lit(4.0))).alias("PValue"),
        F.when(ok, safe_ratio(w_low, total)).alias("PiLow"),
        F.when(ok, safe_ratio(w_med, total)).alias("PiMedium"),
        F.when(ok, safe_ratio(w_high, total)).alias("PiHigh"),
    )
