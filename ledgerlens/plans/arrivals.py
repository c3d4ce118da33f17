"""Arrival-process, Markov and forecasting jobs over sale invoices, for the shop or per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import arrivals, checks, forecast, intensity, markov, reconcile, sarima
from ledgerlens.plans.common import CLEAN_LINES_CTE, lines_with_copies, stored_report
from ledgerlens.session import cut_lineage

COUNTRY = ["Country"]


def _arrivals(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    return arrivals.invoice_arrivals(lines_with_copies(spark, root), keys)


def _counts(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    return arrivals.daily_counts(_arrivals(spark, root, keys), keys)


def invoice_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One arrival per sale invoice."""
    return _arrivals(spark, root)


def arrival_process_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The arrival-process job: log, validated daily counts and their statistics."""
    log = cut_lineage(_arrivals(spark, root))
    counts = cut_lineage(arrivals.daily_counts(log))
    return {
        "validation": checks.raise_on_failure(checks.check_daily_counts(log, counts)),
        "counts": counts,
        "dispersion": arrivals.dispersion_statistics(counts),
        "autocorrelations": arrivals.autocorrelations(counts),
        "weekdays": arrivals.weekday_statistics(counts),
        "interarrivals": arrivals.interarrival_statistics(log),
    }


def arrival_process_analysis(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The gap-free daily count series of sale invoices, stored with its check and statistics."""
    return stored_report(spark, "arrival_process", arrival_process_report(spark, root), "counts", output)


def check_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Validation of the arrival log and the daily counts."""
    log = _arrivals(spark, root)
    return checks.check_daily_counts(log, arrivals.daily_counts(log))


def dispersion_statistics(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.dispersion_statistics(_counts(spark, root))


def count_autocorrelations(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.autocorrelations(_counts(spark, root))


def weekday_statistics(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.weekday_statistics(_counts(spark, root))


def interarrival_statistics(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.interarrival_statistics(_arrivals(spark, root))


def weekday_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.weekday_dispersion(_counts(spark, root))


def within_day_interarrivals(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.within_day_interarrivals(_arrivals(spark, root))


def poisson_arrival_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    log = cut_lineage(_arrivals(spark, root))
    counts = cut_lineage(arrivals.daily_counts(log))
    return {
        "poisson": arrivals.poisson_fit(counts),
        "weekdays": arrivals.weekday_dispersion(counts),
        "within_day": arrivals.within_day_interarrivals(log),
    }


def poisson_arrival_diagnostics(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Poisson check of open-day counts against weekday means, stored with weekday and same-day statistics."""
    return stored_report(spark, "poisson_arrivals", poisson_arrival_report(spark, root), "poisson", output)


def activity_states(spark: SparkSession, root: str) -> DataFrame:
    return markov.activity_states(_counts(spark, root))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    return markov.state_summary(markov.activity_states(_counts(spark, root)))


def _matrix(states: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = list(keys or [])
    frame = states.select(*keys).distinct() if keys else None
    return markov.transition_matrix(markov.state_transitions(states, keys), frame, keys)


def arrival_intensity(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Expected and actual invoices of every open hour, stored with their dispersion."""
    fitted = cut_lineage(intensity.arrival_intensity(intensity.hourly_counts(cut_lineage(_arrivals(spark, root)))))
    tables = {"intensity": fitted, "dispersion": intensity.intensity_dispersion(fitted)}
    return stored_report(spark, "arrival_intensity", tables, "intensity", output)


def markov_activity_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    states = cut_lineage(markov.activity_states(_counts(spark, root)))
    matrix = cut_lineage(_matrix(states))
    return {
        "states": states,
        "summary": markov.state_summary(states),
        "matrix": matrix.drop("_from", "_to"),
        "statistics": markov.transition_statistics(matrix),
    }


def markov_activity_analysis(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Transition counts and probabilities between activity states, stored with states and statistics."""
    return stored_report(spark, "markov_activity", markov_activity_report(spark, root), "matrix", output)


def transition_statistics(spark: SparkSession, root: str) -> DataFrame:
    return markov.transition_statistics(_matrix(markov.activity_states(_counts(spark, root))))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Training days and the final 56 test days; a series of 63 days or fewer is an error."""
    counts = _counts(spark, root)
    days = counts.count()
    if days < forecast.MIN_DAYS:
        raise forecast.SeriesTooShort(f"the series has {days} days; at least {forecast.MIN_DAYS} are needed")
    return forecast.holdout_split(counts)


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the seasonal naive forecast on the test days."""
    return forecast.forecast_metrics(forecast.seasonal_naive(holdout_split(spark, root)))


def ljung_box(spark: SparkSession, root: str) -> DataFrame:
    """Ljung-Box test of the seasonal differences of the log training counts."""
    return forecast.ljung_box(forecast.seasonal_differences(holdout_split(spark, root)))


def daily_forecast_report(spark: SparkSession, root: str, keys: list[str] | None = None) -> dict[str, DataFrame]:
    """Naive and SARIMA forecasts of the test days, candidates, metrics, improvement, residual test."""
    keys = list(keys or [])
    counts = _counts(spark, root, keys)
    if not keys:
        days = counts.count()
        if days < forecast.MIN_DAYS:
            raise forecast.SeriesTooShort(f"the series has {days} days; at least {forecast.MIN_DAYS} are needed")
    split = cut_lineage(forecast.holdout_split(counts, keys))
    naive = forecast.seasonal_naive(split, keys)
    fitted = cut_lineage(sarima.select_candidates(sarima.fit_candidates(split, keys), keys))
    if not keys and fitted.where("Selected").limit(1).count() == 0:
        raise RuntimeError("every SARIMA candidate failed to fit")
    model = sarima.selected_forecast(fitted, split, keys)
    table = naive.join(model, [*keys, "Date"], "left").select(
        *keys, "Date", "Actual", F.col("Forecast").alias("NaiveForecast"), "SarimaForecast"
    )
    naive_m = forecast.forecast_metrics(table, keys, forecast="NaiveForecast")
    model_m = forecast.forecast_metrics(table.where(F.col("SarimaForecast").isNotNull()), keys, forecast="SarimaForecast")
    return {
        "forecasts": table,
        "candidates": fitted.select(*keys, "Order", "SeasonalOrder", "AIC", "BIC", "Converged", "Error", "Selected"),
        "naive_metrics": naive_m,
        "model_metrics": model_m,
        "improvement": forecast.forecast_improvement(naive_m, model_m, keys),
        "ljung_box": forecast.ljung_box(sarima.selected_residuals(fitted, keys), keys),
    }


def daily_invoice_forecast(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Actual, seasonal naive and SARIMA forecasts of the last 56 days, stored with models, scores and tests."""
    return stored_report(spark, "daily_forecast", daily_forecast_report(spark, root), "forecasts", output)


def sarima_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The six SARIMA candidates with their criteria and the selected one."""
    return daily_forecast_report(spark, root)["candidates"]


def forecast_improvement(spark: SparkSession, root: str) -> DataFrame:
    """Percentage improvement of the SARIMA forecast over the seasonal naive baseline."""
    return daily_forecast_report(spark, root)["improvement"]


def country_daily_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Naive and SARIMA forecasts of the last 56 days of every long enough country series."""
    return daily_forecast_report(spark, root, COUNTRY)["forecasts"]


def country_naive_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal naive metrics per country."""
    split = forecast.holdout_split(_counts(spark, root, COUNTRY), COUNTRY)
    return forecast.forecast_metrics(forecast.seasonal_naive(split, COUNTRY), COUNTRY)


def country_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every country's naive and SARIMA forecasts on the same test days."""
    report = daily_forecast_report(spark, root, COUNTRY)
    scores = ["MAE", "RMSE", "SMAPE"]
    naive = report["naive_metrics"].select("Country", *[F.col(c).alias(f"Naive{c}") for c in scores])
    model = report["model_metrics"].select("Country", *[F.col(c).alias(f"Sarima{c}") for c in scores])
    days = report["forecasts"].groupBy("Country").agg(F.count(F.lit(1)).alias("Days"))
    return days.join(naive, "Country").join(model, "Country", "left")


def country_arrival_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Dispersion statistics of every country's daily series in one job."""
    return arrivals.dispersion_statistics(_counts(spark, root, COUNTRY), COUNTRY)


def country_activity_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Activity-state transition counts and probabilities per country."""
    counts = cut_lineage(_counts(spark, root, COUNTRY))
    states = markov.activity_states(counts, COUNTRY)
    keys_frame = counts.select("Country").distinct()
    matrix = markov.transition_matrix(markov.state_transitions(states, COUNTRY), keys_frame, COUNTRY)
    return matrix.drop("_from", "_to")


def reconciled_country_forecasts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Country forecasts that add up to the shop's, stored with the scores of all forecasts before and after."""
    series = reconcile.SERIES
    counts = cut_lineage(reconcile.nested_counts(_arrivals(spark, root, COUNTRY), "Country"))
    days = counts.where("IsWhole").count()
    if days < forecast.MIN_DAYS:
        raise forecast.SeriesTooShort(f"the series has {days} days; at least {forecast.MIN_DAYS} are needed")
    split = cut_lineage(forecast.holdout_split(counts, series))
    fitted = cut_lineage(sarima.select_candidates(sarima.fit_candidates(split, series), series))
    base = (
        forecast.seasonal_naive(split, series)
        .join(sarima.selected_forecast(fitted, split, series), [*series, "Date"], "left")
        .join(reconcile.error_variances(split), series)
        .select(*series, "Date", "Actual", F.coalesce("SarimaForecast", "Forecast").alias("BaseForecast"), "ErrorVariance")
    )
    base = cut_lineage(base)
    parts = cut_lineage(reconcile.reconciled(base))
    table = parts.select(
        F.col("Part").alias("Country"),
        *["Date", "Actual", "BaseForecast", "ReconciledForecast", "ErrorVariance"],
        *[F.col(f"Whole{c}").alias(f"Shop{c}") for c in ("BaseForecast", "ReconciledForecast", "ErrorVariance")],
    )
    whole = parts.select("Date", F.col("WholeReconciledForecast").alias("ReconciledForecast")).distinct()
    whole = base.where("IsWhole").join(whole.groupBy("Date").agg(F.max("ReconciledForecast").alias("ReconciledForecast")), "Date")
    both = whole.select(*series, "Actual", "BaseForecast", "ReconciledForecast").unionByName(
        parts.select(F.lit(False).alias("IsWhole"), "Part", "Actual", "BaseForecast", "ReconciledForecast")
    )
    scores = [
        forecast.forecast_metrics(both, series, forecast=f"{kind}Forecast").withColumn("Forecast", F.lit(kind)) for kind in ("Base", "Reconciled")
    ]
    tables = {"forecasts": table, "scores": scores[0].unionByName(scores[1])}
    return stored_report(spark, "reconciled_forecasts", tables, "forecasts", output)


# Reference SQL (DuckDB).


def _series_sql(keys: list[str]) -> str:
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    if keys:
        arr = f"SELECT InvoiceNo, arg_min({k}, (InvoiceDate, {k})) AS {k}, min(InvoiceDate) AS InvoiceDate"
    else:
        arr = "SELECT InvoiceNo, min(InvoiceDate) AS InvoiceDate"
    part = f"PARTITION BY {k}" if keys else ""
    return f"""
, arrivals AS ({arr} FROM clean WHERE TransactionType = 'Sale' GROUP BY InvoiceNo),
per_day AS (SELECT {kc}CAST(InvoiceDate AS DATE) AS Date, count(*) AS n FROM arrivals GROUP BY ALL),
bounds AS (SELECT {kc}min(Date) AS lo, max(Date) AS hi FROM per_day GROUP BY ALL),
cal AS (SELECT {kc}CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date FROM bounds),
counts AS (
  SELECT {', '.join('cal.' + x for x in keys) + ', ' if keys else ''}cal.Date, CAST(coalesce(n, 0) AS BIGINT) AS Invoices,
         CAST(isodow(cal.Date) - 1 AS INTEGER) AS WeekdayNumber
  FROM cal LEFT JOIN per_day USING ({kc}Date)
),
positions AS (SELECT *, row_number() OVER ({part} ORDER BY Date) AS pos FROM counts)
"""


_SERIES = _series_sql([])
_COUNTRY_SERIES = _series_sql(["Country"])

INVOICE_ARRIVALS_SQL = CLEAN_LINES_CTE + _SERIES + "SELECT InvoiceNo, InvoiceDate FROM arrivals"

ARRIVAL_PROCESS_ANALYSIS_SQL = CLEAN_LINES_CTE + _SERIES + "SELECT Date, Invoices, WeekdayNumber FROM counts"

_DISPERSION = """
SELECT {k}count(*) AS Days, count(*) FILTER (WHERE Invoices > 0) AS ActiveDays,
  count(*) FILTER (WHERE Invoices = 0) AS ZeroDays, avg(Invoices) AS Mean,
  CASE WHEN count(*) >= 2 THEN var_samp(Invoices) END AS Variance,
  CASE WHEN count(*) >= 2 AND avg(Invoices) <> 0 THEN var_samp(Invoices) / avg(Invoices) END AS DispersionIndex,
  min(Invoices) AS Min, median(CAST(Invoices AS DOUBLE)) AS Median, max(Invoices) AS Max
FROM counts {g}
"""

DISPERSION_STATISTICS_SQL = CLEAN_LINES_CTE + _SERIES + _DISPERSION.format(k="", g="")

COUNTRY_ARRIVAL_DISPERSION_SQL = CLEAN_LINES_CTE + _COUNTRY_SERIES + _DISPERSION.format(k="Country, ", g="GROUP BY Country")

COUNT_AUTOCORRELATIONS_SQL = (
    CLEAN_LINES_CTE
    + _SERIES
    + """
, lags AS (SELECT * FROM (VALUES (1), (2), (7), (14), (28)) AS t(Lag)),
pairs AS (
  SELECT l.Lag, CAST(a.Invoices AS DOUBLE) AS x, CAST(b.Invoices AS DOUBLE) AS y
  FROM lags l JOIN positions a ON true JOIN positions b ON b.pos = a.pos + l.Lag
)
SELECT CAST(l.Lag AS INTEGER) AS Lag,
  CASE WHEN count(p.x) >= 2 AND stddev_samp(p.x) > 0 AND stddev_samp(p.y) > 0
       THEN covar_samp(p.x, p.y) / (stddev_samp(p.x) * stddev_samp(p.y)) END AS Autocorrelation,
  count(p.x) AS Pairs
FROM lags l LEFT JOIN pairs p ON p.Lag = l.Lag GROUP BY l.Lag
"""
)

WEEKDAY_STATISTICS_SQL = (
    CLEAN_LINES_CTE
    + _SERIES
    + """
SELECT WeekdayNumber, count(*) AS Days, avg(Invoices) AS Mean, median(CAST(Invoices AS DOUBLE)) AS Median,
  CASE WHEN count(*) >= 2 THEN var_samp(Invoices) END AS Variance, min(Invoices) AS Min, max(Invoices) AS Max
FROM counts GROUP BY WeekdayNumber
"""
)

WEEKDAY_DISPERSION_SQL = (
    CLEAN_LINES_CTE
    + _SERIES
    + """
, wd AS (SELECT CAST(range AS INTEGER) AS WeekdayNumber FROM range(7)),
m AS (
  SELECT WeekdayNumber, count(*) AS Days, avg(Invoices) AS Mean,
         CASE WHEN count(*) >= 2 THEN var_samp(Invoices) END AS Variance
  FROM counts GROUP BY WeekdayNumber
)
SELECT wd.WeekdayNumber, CAST(coalesce(Days, 0) AS BIGINT) AS Days, Mean, Variance,
  CASE WHEN Mean <> 0 THEN Variance / Mean END AS DispersionRatio
FROM wd LEFT JOIN m USING (WeekdayNumber)
"""
)

_GAP_STATS = """
SELECT count(g) AS Gaps, count(g) FILTER (WHERE g = 0) AS ZeroGaps, count(g) FILTER (WHERE g > 0) AS PositiveGaps,
  {cols}
FROM gaps
"""

INTERARRIVAL_STATISTICS_SQL = (
    CLEAN_LINES_CTE
    + _SERIES
    + """
, gaps AS (
  SELECT (epoch_us(InvoiceDate) - epoch_us(lag(InvoiceDate) OVER (ORDER BY InvoiceDate))) / 60000000.0 AS g
  FROM arrivals QUALIFY g IS NOT NULL
)
"""
    + _GAP_STATS.format(
        cols="quantile_cont(g, 0.5) FILTER (WHERE g > 0) AS MedianMinutes, avg(g) FILTER (WHERE g > 0) AS MeanMinutes, "
        "quantile_cont(g, 0.9) FILTER (WHERE g > 0) AS P90Minutes, max(g) FILTER (WHERE g > 0) / 60.0 AS MaxHours"
    )
)

WITHIN_DAY_INTERARRIVALS_SQL = (
    CLEAN_LINES_CTE
    + _SERIES
    + """
, gaps AS (
  SELECT (epoch_us(InvoiceDate)
          - epoch_us(lag(InvoiceDate) OVER (PARTITION BY CAST(InvoiceDate AS DATE) ORDER BY InvoiceDate))) / 60000000.0 AS g
  FROM arrivals QUALIFY g IS NOT NULL
)
"""
    + _GAP_STATS.format(
        cols="avg(g) FILTER (WHERE g > 0) AS MeanMinutes, quantile_cont(g, 0.5) FILTER (WHERE g > 0) AS MedianMinutes, "
        "quantile_cont(g, 0.9) FILTER (WHERE g > 0) AS P90Minutes, "
        "CASE WHEN avg(g) FILTER (WHERE g > 0) <> 0 THEN stddev_samp(g) FILTER (WHERE g > 0) / avg(g) FILTER (WHERE g > 0) END "
        "AS CoefficientOfVariation"
    )
)

CHECK_DAILY_COUNTS_SQL = """
SELECT * FROM (VALUES ('invoices_unique', 0::BIGINT, true), ('invoices_dated', 0::BIGINT, true),
  ('counts_non_negative', 0::BIGINT, true), ('counts_sum', 0::BIGINT, true), ('no_gaps', 0::BIGINT, true))
  AS t("Check", Violations, Passed)
"""


def _states_sql(keys: list[str]) -> str:
    kc = "".join(f"{k}, " for k in keys)
    using = f"USING ({', '.join(keys)})" if keys else "ON true"
    return f"""
, open_days AS (SELECT * FROM counts WHERE WeekdayNumber <> 5),
wmean AS (SELECT {kc}WeekdayNumber, avg(Invoices) AS WeekdayMean FROM open_days GROUP BY ALL),
rat AS (
  SELECT o.*, w.WeekdayMean, CASE WHEN w.WeekdayMean <> 0 THEN o.Invoices / w.WeekdayMean END AS ActivityRatio
  FROM open_days o JOIN wmean w USING ({kc}WeekdayNumber)
),
cuts AS (
  SELECT {kc}quantile_cont(ActivityRatio, 1.0 / 3) AS Q1, quantile_cont(ActivityRatio, 2.0 / 3) AS Q2
  FROM rat WHERE ActivityRatio IS NOT NULL GROUP BY ALL
),
states AS (
  SELECT rat.*, Q1, Q2,
    CASE WHEN ActivityRatio IS NULL THEN NULL
         WHEN round(ActivityRatio, 9) <= round(Q1, 9) THEN 'Low'
         WHEN round(ActivityRatio, 9) <= round(Q2, 9) THEN 'Medium'
         ELSE 'High' END AS State
  FROM rat LEFT JOIN cuts {using}
),
stated AS (SELECT * FROM states WHERE State IS NOT NULL),
nxt AS (
  SELECT {kc}Date, State AS FromState,
         lead(State) OVER (PARTITION BY {', '.join(keys) if keys else '1'} ORDER BY Date) AS ToState,
         lead(Date) OVER (PARTITION BY {', '.join(keys) if keys else '1'} ORDER BY Date) AS nd
  FROM stated
),
trans AS (SELECT * FROM nxt WHERE ToState IS NOT NULL AND date_diff('day', Date, nd) <= 3),
st AS (SELECT * FROM (VALUES ('Low', 0), ('Medium', 1), ('High', 2)) AS t(State, o)),
grid AS (
  SELECT {''.join(f'k.{k}, ' for k in keys)}a.State AS FromState, b.State AS ToState, a.o AS fo, b.o AS tco
  FROM {'(SELECT DISTINCT ' + ', '.join(keys) + ' FROM counts) k CROSS JOIN ' if keys else ''}st a CROSS JOIN st b
),
cnt AS (SELECT {kc}FromState, ToState, count(*) AS n FROM trans GROUP BY ALL),
matrix AS (
  SELECT grid.*, CAST(coalesce(cnt.n, 0) AS BIGINT) AS Transitions FROM grid LEFT JOIN cnt USING ({kc}FromState, ToState)
),
probs AS (
  SELECT *, CASE WHEN sum(Transitions) OVER (PARTITION BY {kc}FromState) > 0
                 THEN Transitions / sum(Transitions) OVER (PARTITION BY {kc}FromState) END AS Probability
  FROM matrix
)
"""


ACTIVITY_STATES_SQL = (
    CLEAN_LINES_CTE
    + _SERIES
    + _states_sql([])
    + "SELECT Date, Invoices, WeekdayNumber, WeekdayMean, ActivityRatio, Q1, Q2, State FROM states"
)

STATE_SUMMARY_SQL = (
    CLEAN_LINES_CTE
    + _SERIES
    + _states_sql([])
    + """
SELECT st.State, count(s.Date) AS Days, avg(s.Invoices) AS MeanInvoices, median(CAST(s.Invoices AS DOUBLE)) AS MedianInvoices,
  avg(s.ActivityRatio) AS MeanRatio
FROM st LEFT JOIN stated s ON s.State = st.State GROUP BY st.State
"""
)

MARKOV_ACTIVITY_ANALYSIS_SQL = (
    CLEAN_LINES_CTE + _SERIES + _states_sql([]) + "SELECT FromState, ToState, Transitions, Probability FROM probs"
)

COUNTRY_ACTIVITY_TRANSITIONS_SQL = (
    CLEAN_LINES_CTE
    + _COUNTRY_SERIES
    + _states_sql(["Country"])
    + "SELECT Country, FromState, ToState, Transitions, Probability FROM probs"
)

# The chi-square tail with 4 degrees of freedom has the closed form exp(−x/2)(1 + x/2).
TRANSITION_STATISTICS_SQL = (
    CLEAN_LINES_CTE
    + _SERIES
    + _states_sql([])
    + """
, m AS (
  SELECT *, sum(Transitions) OVER (PARTITION BY FromState) AS r, sum(Transitions) OVER (PARTITION BY ToState) AS c,
         sum(Transitions) OVER () AS n
  FROM probs
),
p AS (SELECT fo * 3 + tco AS cell, Probability AS v FROM probs),
agg AS (
  SELECT max(n) AS n, sum(CASE WHEN FromState = ToState THEN Transitions ELSE 0 END) AS same,
    sum(CASE WHEN r * c / n > 0 THEN (Transitions - r * c / n) ^ 2 / (r * c / n) ELSE 0 END) AS chi,
    min(r) AS min_r
  FROM m
),
pv AS (
  SELECT max(CASE WHEN cell = 1 THEN v END) AS p01, max(CASE WHEN cell = 2 THEN v END) AS p02,
         max(CASE WHEN cell = 3 THEN v END) AS p10, max(CASE WHEN cell = 5 THEN v END) AS p12,
         max(CASE WHEN cell = 6 THEN v END) AS p20, max(CASE WHEN cell = 7 THEN v END) AS p21
  FROM p
),
w AS (
  SELECT p10 * p20 + p12 * p20 + p21 * p10 AS wl, p01 * p21 + p02 * p21 + p20 * p01 AS wm,
         p02 * p12 + p01 * p12 + p10 * p02 AS wh
  FROM pv
)
SELECT CAST(n AS BIGINT) AS Transitions, CASE WHEN n > 0 THEN same / n END AS Persistence,
  CASE WHEN min_r > 0 THEN chi END AS ChiSquare, 4 AS Df,
  CASE WHEN min_r > 0 THEN exp(-chi / 2) * (1 + chi / 2) END AS PValue,
  CASE WHEN min_r > 0 THEN wl / (wl + wm + wh) END AS PiLow,
  CASE WHEN min_r > 0 THEN wm / (wl + wm + wh) END AS PiMedium,
  CASE WHEN min_r > 0 THEN wh / (wl + wm + wh) END AS PiHigh
FROM agg, w
"""
)

_SPLIT = """
, span AS (SELECT {kc}min(Date) AS lo, max(Date) AS hi FROM counts GROUP BY ALL HAVING date_diff('day', min(Date), max(Date)) + 1 >= 64),
split AS (
  SELECT {ckc}c.Date, c.Invoices,
    CASE WHEN date_diff('day', c.Date, s.hi) < 56 THEN 'test' ELSE 'train' END AS Split,
    CAST(CASE WHEN date_diff('day', c.Date, s.hi) < 56 THEN 56 - date_diff('day', c.Date, s.hi)
              ELSE date_diff('day', s.lo, c.Date) + 1 END AS INTEGER) AS Step
  FROM counts c JOIN span s {on}
),
ntrain AS (SELECT {kc}max(Step) AS nt FROM split WHERE Split = 'train' GROUP BY ALL),
naive AS (
  SELECT {tkc}t.Date, CAST(t.Invoices AS DOUBLE) AS Actual, CAST(r.Invoices AS DOUBLE) AS Forecast
  FROM split t JOIN ntrain n {on_tn}
  JOIN split r ON r.Split = 'train' {and_tr} AND r.Step = n.nt - 6 + (t.Step - 1) % 7
  WHERE t.Split = 'test'
)
"""

_SPLIT_ONE = _SPLIT.format(kc="", ckc="", on="ON true", tkc="", on_tn="ON true", and_tr="")
_SPLIT_COUNTRY = _SPLIT.format(
    kc="Country, ",
    ckc="c.Country, ",
    on="ON s.Country = c.Country",
    tkc="t.Country, ",
    on_tn="ON n.Country = t.Country",
    and_tr="AND r.Country = t.Country",
)

HOLDOUT_SPLIT_SQL = CLEAN_LINES_CTE + _SERIES + _SPLIT_ONE + "SELECT * FROM split"

_METRICS = """
SELECT {k}count(*) AS Days, avg(abs(Actual - Forecast)) AS MAE, sqrt(avg((Actual - Forecast) ^ 2)) AS RMSE,
  100.0 * avg(CASE WHEN abs(Actual) + abs(Forecast) > 0 THEN 2 * abs(Actual - Forecast) / (abs(Actual) + abs(Forecast)) END)
    AS SMAPE
FROM naive {g}
"""

FORECAST_METRICS_SQL = CLEAN_LINES_CTE + _SERIES + _SPLIT_ONE + _METRICS.format(k="", g="")

COUNTRY_NAIVE_METRICS_SQL = (
    CLEAN_LINES_CTE + _COUNTRY_SERIES + _SPLIT_COUNTRY + _METRICS.format(k="Country, ", g="GROUP BY Country")
)
