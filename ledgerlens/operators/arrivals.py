"""The invoice arrival process: arrival log, daily counts and their statistics.

Every operator takes ``keys`` (for example ``["Country"]``) so one job
describes a separate series per key; ``keys=[]`` describes the whole shop.
Windows only ever run over aggregated tables (one row per key and day, or per
key and hour bucket), whose size is bounded by the calendar, never by the
number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import minutes_between, weekday_number
from ledgerlens.functions.stats import safe_ratio
from ledgerlens.operators.profiling import calendar_frame, exact_percentiles
from ledgerlens.session import cut_lineage

DEFAULT_LAGS = (1, 2, 7, 14, 28)


def invoice_arrivals(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One arrival per sale invoice, at its earliest sale line.

    With keys, each invoice is keyed by the values of its earliest sale line
    (smallest on ties).
    """
    keys = list(keys or [])
    sales = clean.where(F.col("TransactionType") == "Sale")
    if not keys:
        return sales.groupBy("InvoiceNo").agg(F.min("InvoiceDate").alias("InvoiceDate"))
    first = F.min(F.struct("InvoiceDate", *keys)).alias("_first")
    return sales.groupBy("InvoiceNo").agg(first).select(
        *[F.col(f"_first.{k}").alias(k) for k in keys], "InvoiceNo", F.col("_first.InvoiceDate").alias("InvoiceDate")
    )


def daily_counts(arrivals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Arrivals per calendar day from each key's first to last arrival date, gaps filled with 0."""
    keys = list(keys or [])
    per_day = arrivals.groupBy(*keys, F.to_date("InvoiceDate").alias("Date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("Invoices")
    )
    full = calendar_frame(per_day, keys, {"Invoices": 0})
    return full.select(*keys, "Date", F.col("Invoices").cast("bigint"), weekday_number("Date").alias("WeekdayNumber"))


def dispersion_statistics(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Days, active and zero days, mean, sample variance, variance/mean, min, median, max."""
    keys = list(keys or [])
    x = F.col("Invoices")
    agg = counts.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("Days"),
        F.sum(F.when(x > 0, 1).otherwise(0)).cast("bigint").alias("ActiveDays"),
        F.sum(F.when(x == 0, 1).otherwise(0)).cast("bigint").alias("ZeroDays"),
        F.avg(x).alias("Mean"),
        F.when(F.count(F.lit(1)) >= 2, F.var_samp(x)).alias("Variance"),
        F.min(x).cast("bigint").alias("Min"),
        F.median(x.cast("double")).alias("Median"),
        F.max(x).cast("bigint").alias("Max"),
    )
    return agg.select(
        *keys,
        "Days",
        "ActiveDays",
        "ZeroDays",
        "Mean",
        "Variance",
        safe_ratio(F.col("Variance"), F.col("Mean")).alias("DispersionIndex"),
        "Min",
        "Median",
        "Max",
    )


def autocorrelations(counts: DataFrame, lags=DEFAULT_LAGS, keys: list[str] | None = None) -> DataFrame:
    """Pearson correlation of (x(t), x(t + lag)) over all pairs, each side with its own mean.

    The series is gap-free, so a lag of k positions is a lag of k days: each
    day is joined with the day k later. Null if fewer than two pairs or a side
    is constant (no division by zero under ANSI mode).
    """
    keys = list(keys or [])
    lagged = counts.select(*keys, "Date", F.col("Invoices").alias("x"), F.explode(F.array(*[F.lit(int(k)) for k in lags])).alias("Lag"))
    ahead = counts.select(*keys, F.col("Date").alias("_d2"), F.col("Invoices").alias("y"))
    pairs = lagged.join(ahead, [*[lagged[k] == ahead[k] for k in keys], F.date_add(lagged["Date"], lagged["Lag"]) == ahead["_d2"]])
    pairs = pairs.select(*[lagged[k] for k in keys], "Lag", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    agg = pairs.groupBy(*keys, "Lag").agg(
        F.count(F.lit(1)).cast("bigint").alias("Pairs"),
        F.covar_samp("x", "y").alias("_cov"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    all_lags = counts.select(*keys).distinct().select(*keys, F.explode(F.array(*[F.lit(int(k)) for k in lags])).alias("Lag"))
    out = all_lags.join(agg, [*keys, "Lag"], "left")
    return out.select(
        *keys,
        F.col("Lag").cast("int"),
        F.when(F.col("Pairs") >= 2, safe_ratio(F.col("_cov"), F.col("_sx") * F.col("_sy"))).alias("Autocorrelation"),
        F.coalesce("Pairs", F.lit(0)).cast("bigint").alias("Pairs"),
    )


def _weekday_moments(counts: DataFrame, keys: list[str]) -> DataFrame:
    x = F.col("Invoices")
    return counts.groupBy(*keys, "WeekdayNumber").agg(
        F.count(F.lit(1)).cast("bigint").alias("Days"),
        F.avg(x).alias("Mean"),
        F.median(x.cast("double")).alias("Median"),
        F.when(F.count(F.lit(1)) >= 2, F.var_samp(x)).alias("Variance"),
        F.min(x).cast("bigint").alias("Min"),
        F.max(x).cast("bigint").alias("Max"),
    )


def weekday_statistics(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per weekday present: days, mean, median, sample variance, min and max, zero days included."""
    keys = list(keys or [])
    return _weekday_moments(counts, keys).select(
        *keys, F.col("WeekdayNumber").cast("int"), "Days", "Mean", "Median", "Variance", "Min", "Max"
    )


def weekday_dispersion(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """For all seven weekdays: days, mean, sample variance and variance/mean."""
    keys = list(keys or [])
    spark = counts.sparkSession
    week = spark.range(7).select(F.col("id").cast("int").alias("WeekdayNumber"))
    grid = counts.select(*keys).distinct().crossJoin(F.broadcast(week)) if keys else week
    m = _weekday_moments(counts, keys)
    out = grid.join(m, [*keys, "WeekdayNumber"], "left")
    return out.select(
        *keys,
        "WeekdayNumber",
        F.coalesce("Days", F.lit(0)).cast("bigint").alias("Days"),
        "Mean",
        "Variance",
        safe_ratio(F.col("Variance"), F.col("Mean")).alias("DispersionRatio"),
    )


def _gaps(arrivals: DataFrame, keys: list[str], within_day: bool) -> DataFrame:
    """Gaps in minutes between consecutive arrivals: (keys..., gap, n) with multiplicities.

    Arrivals at equal times are collapsed first: k equal times give k − 1 zero
    gaps. Positive gaps are taken between consecutive distinct times inside
    hour buckets, plus one gap across each boundary between consecutive
    non-empty buckets (of the same day when ``within_day``).
    """
    times = arrivals.groupBy(*keys, "InvoiceDate").agg(F.count(F.lit(1)).alias("_k"))
    zero = times.where(F.col("_k") > 1).select(*keys, F.lit(0.0).alias("gap"), (F.col("_k") - 1).alias("n"))
    bucketed = times.withColumn("_bucket", F.date_trunc("hour", F.col("InvoiceDate")))
    w = Window.partitionBy(*keys, "_bucket").orderBy("InvoiceDate")
    inner = (
        bucketed.withColumn("_prev", F.lag("InvoiceDate").over(w))
        .where(F.col("_prev").isNotNull())
        .select(*keys, minutes_between(F.col("_prev"), F.col("InvoiceDate")).alias("gap"), F.lit(1).alias("n"))
    )
    bounds = bucketed.groupBy(*keys, "_bucket").agg(F.min("InvoiceDate").alias("_lo"), F.max("InvoiceDate").alias("_hi"))
    part = [*keys, F.to_date("_bucket")] if within_day else keys
    wb = Window.partitionBy(*part).orderBy("_bucket")
    across = (
        bounds.withColumn("_prev_hi", F.lag("_hi").over(wb))
        .where(F.col("_prev_hi").isNotNull())
        .select(*keys, minutes_between(F.col("_prev_hi"), F.col("_lo")).alias("gap"), F.lit(1).alias("n"))
    )
    return zero.unionByName(inner.select(*keys, "gap", F.col("n").cast("long"))).unionByName(
        across.select(*keys, "gap", F.col("n").cast("long"))
    )


def _positive_gap_stats(gaps: DataFrame, keys: list[str]) -> DataFrame:
    """Moments and percentiles of the positive gaps, each of which is one row."""
    pos = cut_lineage(gaps.where(F.col("gap") > 0))
    percentiles = exact_percentiles(pos, "gap", keys, [0.5, 0.9], ["MedianMinutes", "P90Minutes"])
    moments = pos.groupBy(*keys).agg(
        F.avg("gap").alias("MeanMinutes"),
        F.max("gap").alias("_max"),
        F.stddev_samp("gap").alias("_sd"),
    )
    return moments.join(percentiles, keys, "left") if keys else moments.crossJoin(percentiles)


def _gap_counts(gaps: DataFrame, keys: list[str]) -> DataFrame:
    return gaps.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("Gaps"),
        F.sum(F.when(F.col("gap") == 0, F.col("n")).otherwise(0)).cast("bigint").alias("ZeroGaps"),
        F.sum(F.when(F.col("gap") > 0, F.col("n")).otherwise(0)).cast("bigint").alias("PositiveGaps"),
    )


def _key_frame(arrivals: DataFrame, keys: list[str]) -> DataFrame:
    if keys:
        return arrivals.select(*keys).distinct()
    return arrivals.sparkSession.range(1).select()


def interarrival_statistics(arrivals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Gaps between consecutive arrivals over the whole log, crossing days."""
    keys = list(keys or [])
    gaps = _gaps(arrivals, keys, within_day=False)
    base = _key_frame(arrivals, keys)
    counts = _gap_counts(gaps, keys)
    stats = _positive_gap_stats(gaps, keys)
    out = base.join(counts, keys, "left").join(stats, keys, "left") if keys else base.crossJoin(counts).crossJoin(stats)
    return out.select(
        *keys,
        F.coalesce("Gaps", F.lit(0)).cast("bigint").alias("Gaps"),
        F.coalesce("ZeroGaps", F.lit(0)).cast("bigint").alias("ZeroGaps"),
        F.coalesce("PositiveGaps", F.lit(0)).cast("bigint").alias("PositiveGaps"),
        "MedianMinutes",
        "MeanMinutes",
        "P90Minutes",
        (F.col("_max") / 60.0).alias("MaxHours"),
    )


def within_day_interarrivals(arrivals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Gaps between consecutive arrivals on the same calendar day only."""
    keys = list(keys or [])
    gaps = _gaps(arrivals, keys, within_day=True)
    base = _key_frame(arrivals, keys)
    counts = _gap_counts(gaps, keys)
    stats = _positive_gap_stats(gaps, keys)
    out = base.join(counts, keys, "left").join(stats, keys, "left") if keys else base.crossJoin(counts).crossJoin(stats)
    return out.select(
        *keys,
        F.coalesce("Gaps", F.lit(0)).cast("bigint").alias("Gaps"),
        F.coalesce("ZeroGaps", F.lit(0)).cast("bigint").alias("ZeroGaps"),
        F.coalesce("PositiveGaps", F.lit(0)).cast("bigint").alias("PositiveGaps"),
        "MeanMinutes",
        "MedianMinutes",
        "P90Minutes",
        safe_ratio(F.col("_sd"), F.col("MeanMinutes")).alias("CoefficientOfVariation"),
    )


def open_days(counts: DataFrame, keys: list[str], closed_weekdays=(5,)) -> DataFrame:
    """Days of open weekdays with their weekday mean (E) over those days."""
    kept = counts.where(~F.col("WeekdayNumber").isin(*closed_weekdays)) if closed_weekdays else counts
    means = kept.groupBy(*keys, "WeekdayNumber").agg(F.avg("Invoices").alias("WeekdayMean"))
    return kept.join(means, [*keys, "WeekdayNumber"])


def poisson_fit(counts: DataFrame, keys: list[str] | None = None, closed_weekdays=(5,)) -> DataFrame:
    """Poisson check of open-day counts against weekday means: zeros, X², df, ratio and p-value."""
    from ledgerlens.functions.stats import chi2_upper_tail

    keys = list(keys or [])
    days = open_days(counts, keys, closed_weekdays)
    e = F.col("WeekdayMean")
    x = F.col("Invoices")
    agg = days.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("Days"),
        F.sum(F.when(x == 0, 1).otherwise(0)).cast("bigint").alias("ObservedZeroDays"),
        F.sum(F.exp(-e)).alias("ExpectedZeroDays"),
        F.sum(F.when(e > 0, F.pow(x - e, 2) / e).otherwise(F.lit(0.0))).alias("ChiSquare"),
        (F.count(F.lit(1)) - F.count_distinct("WeekdayNumber")).cast("bigint").alias("Df"),
    )
    return agg.select(
        *keys,
        "Days",
        "ObservedZeroDays",
        "ExpectedZeroDays",
        "ChiSquare",
        "Df",
        F.when(F.col("Df") > 0, F.col("ChiSquare") / F.col("Df")).alias("DispersionRatio"),
        chi2_upper_tail(F.col("ChiSquare"), F.col("Df")).alias("PValue"),
    )
