"""Customer jobs: RFM values, scaled features, K-means segments, profiles, PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import STRIP_PATTERN
from ledgerlens.operators import cancellations, checks, cleaning, profiling, reorders, repurchase, segmentation, trends
from ledgerlens.operators.baskets import NON_PRODUCT_CODES
from ledgerlens.plans.common import CLEAN_LINES_CTE, clean_lines, stored_report
from ledgerlens.session import cut_lineage


def _sale_rfm(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.sale_rfm(cleaning.identified_sales(clean_lines(spark, root)))


def sale_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer over identified sales."""
    return _sale_rfm(spark, root)


def net_rfm(spark: SparkSession, root: str) -> DataFrame:
    """RFM over all transaction types, cancellations included; recency can be 0."""
    return segmentation.net_rfm(clean_lines(spark, root))


def signed_log_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Log frequency and sign-preserving log of net monetary value per customer."""
    return segmentation.signed_log_features(segmentation.net_rfm(clean_lines(spark, root)))


def scaled_rfm_features(spark: SparkSession, root: str) -> DataFrame:
    """Log-transformed, standardised R, F and M per customer."""
    return segmentation.scaled_rfm_features(_sale_rfm(spark, root))


def check_rfm_features(spark: SparkSession, root: str) -> DataFrame:
    """Validation of the sale RFM values and their scaled features."""
    rfm = _sale_rfm(spark, root)
    return checks.check_rfm(rfm, segmentation.scaled_rfm_features(rfm))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics with exact percentiles of sale R, F and M."""
    rfm = _sale_rfm(spark, root)
    return profiling.describe_numeric(rfm, ["Recency", "Frequency", "Monetary"])


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means segments (k = 2, best of 20 starts, seed 42) on the scaled features."""
    rfm = _sale_rfm(spark, root)
    features = segmentation.scaled_rfm_features(rfm)
    return segmentation.kmeans_segments(features, rfm, k=2, starts=20, seed=42)


def silhouette_score(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean silhouette of the default labelling (above-average frequency)."""
    features = segmentation.scaled_rfm_features(_sale_rfm(spark, root))
    return segmentation.silhouette(features, segmentation.default_labelling(features))


def kmeans_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Inertia and silhouette for k = 2..10, flagging the best k."""
    features = segmentation.scaled_rfm_features(_sale_rfm(spark, root))
    return segmentation.kmeans_sweep(features)


def _frequency_labels(rfm: DataFrame) -> DataFrame:
    """Rule-based labelling: repeat customers (two or more invoices) against one-off ones."""
    return rfm.select("CustomerID", (F.col("Frequency") >= 2).cast("int").alias("Segment"))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, share, median and mean raw R, F, M of each segment (default: repeat customers)."""
    rfm = _sale_rfm(spark, root)
    return segmentation.cluster_profile(rfm, _frequency_labels(rfm))


def segment_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Most and least recently active segments of the default labelling."""
    rfm = _sale_rfm(spark, root)
    return segmentation.segment_extremes(segmentation.cluster_profile(rfm, _frequency_labels(rfm)))


def pca_projection(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Customers on the first two principal components, stored with explained variance and loadings."""
    features = segmentation.scaled_rfm_features(_sale_rfm(spark, root))
    tables = {"projection": segmentation.pca_projection(features), "components": segmentation.pca_summary(features)}
    return stored_report(spark, "pca_projection", tables, "projection", output)


def rfm_segmentation_report(spark: SparkSession, root: str, with_sweep: bool = True) -> dict[str, DataFrame]:
    """The full segmentation job: validated RFM, K-means segments, sweep, profile, extremes, PCA."""
    rfm = cut_lineage(_sale_rfm(spark, root))
    features = cut_lineage(segmentation.scaled_rfm_features(rfm))
    validation = checks.raise_on_failure(checks.check_rfm(rfm, features))
    segments = segmentation.kmeans_segments(features, rfm, k=2)
    profile = segmentation.cluster_profile(rfm, segments)
    report = {
        "validation": validation,
        "segments": rfm.join(segments.select("CustomerID", "Segment"), "CustomerID").select(
            "CustomerID", "Recency", "Frequency", "Monetary", "Segment"
        ),
        "profile": profile,
        "extremes": segmentation.segment_extremes(profile),
        "projection": segmentation.pca_projection(features),
        "components": segmentation.pca_summary(features),
    }
    if with_sweep:
        report["sweep"] = segmentation.kmeans_sweep(features)
    return report


def rfm_segmentation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Customers with their RFM values and K-means segment; all tables of the report are stored."""
    return stored_report(spark, "rfm_segmentation", rfm_segmentation_report(spark, root), "segments", output)


def customer_transitions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """RFM and segment of every customer in an earlier and a later period, stored with counts of the moves."""
    moves = cut_lineage(trends.customer_transitions(cleaning.identified_sales(clean_lines(spark, root))))
    counts = moves.groupBy("EarlierSegment", "LaterSegment").agg(F.count(F.lit(1)).alias("Customers"))
    return stored_report(spark, "customer_transitions", {"customers": moves, "moves": counts}, "customers", output)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each monthly cohort keep buying, and what they spend."""
    return trends.cohort_retention(cleaning.identified_sales(clean_lines(spark, root)))


def cancelled_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every cancellation line with the sale that it undoes."""
    return cancellations.cancelled_sales(clean_lines(spark, root))


def due_reorders(spark: SparkSession, root: str) -> DataFrame:
    """Products that each customer buys regularly, when they are due again and how far overdue."""
    return reorders.due_reorders(clean_lines(spark, root))


def repurchase_scores(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each customer's chance to buy again within 56 days, stored with the score of an earlier model on days it had not seen."""
    identified = cut_lineage(cleaning.identified_sales(clean_lines(spark, root)))
    tables = {"customers": repurchase.repurchase_scores(identified), "held_out": repurchase.held_out_score(identified)}
    return stored_report(spark, "repurchase_scores", tables, "customers", output)


# Reference SQL (DuckDB).

_IDENTIFIED = """
, ids AS (
  SELECT InvoiceNo, InvoiceDate, CustomerID, CAST(Quantity AS DOUBLE) * UnitPrice AS TotalAmount
  FROM clean WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL
),
rfm AS (
  SELECT CustomerID,
    CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE),
         (SELECT CAST(max(InvoiceDate) AS DATE) + 1 FROM ids)) AS INTEGER) AS Recency,
    count(DISTINCT InvoiceNo) AS Frequency,
    CAST(sum(CAST(TotalAmount AS DECIMAL(28,4))) AS DOUBLE) AS Monetary
  FROM ids GROUP BY CustomerID
)
"""

SALE_RFM_SQL = CLEAN_LINES_CTE + _IDENTIFIED + "SELECT CustomerID, Recency, Frequency, Monetary FROM rfm"

_NET_RFM = """
, starts AS (
  SELECT CustomerID, InvoiceNo, min(InvoiceDate) AS s, sum(CAST(TotalAmount AS DECIMAL(28,4))) AS amt
  FROM clean WHERE CustomerID IS NOT NULL GROUP BY CustomerID, InvoiceNo
),
nrfm AS (
  SELECT CustomerID,
    CAST(date_diff('day', CAST(max(s) AS DATE), (SELECT CAST(max(InvoiceDate) AS DATE) FROM clean)) AS INTEGER)
      AS Recency,
    count(*) AS Frequency,
    CAST(sum(amt) AS DOUBLE) AS Monetary,
    max(s) AS LastPurchase
  FROM starts GROUP BY CustomerID
)
"""

NET_RFM_SQL = CLEAN_LINES_CTE + _NET_RFM + "SELECT * FROM nrfm"

SIGNED_LOG_RFM_SQL = (
    CLEAN_LINES_CTE
    + _NET_RFM
    + """
SELECT CustomerID, ln(1 + Frequency) AS LogFrequency,
       sign(Monetary) * ln(1 + abs(Monetary)) AS SignedLogMonetary
FROM nrfm
"""
)

_SCALED = """
, logs AS (
  SELECT CustomerID, ln(1 + Recency) AS LogRecency, ln(1 + Frequency) AS LogFrequency, ln(1 + Monetary) AS LogMonetary
  FROM rfm
),
m AS (
  SELECT avg(LogRecency) AS mr, stddev_pop(LogRecency) AS sr, avg(LogFrequency) AS mf, stddev_pop(LogFrequency) AS sf,
         avg(LogMonetary) AS mm, stddev_pop(LogMonetary) AS sm FROM logs
),
scaled AS (
  SELECT CustomerID, LogRecency, LogFrequency, LogMonetary,
    CASE WHEN sr > 0 THEN (LogRecency - mr) / sr ELSE 0 END AS ScaledRecency,
    CASE WHEN sf > 0 THEN (LogFrequency - mf) / sf ELSE 0 END AS ScaledFrequency,
    CASE WHEN sm > 0 THEN (LogMonetary - mm) / sm ELSE 0 END AS ScaledMonetary
  FROM logs CROSS JOIN m
)
"""

SCALED_RFM_FEATURES_SQL = CLEAN_LINES_CTE + _IDENTIFIED + _SCALED + "SELECT * FROM scaled"

CHECK_RFM_FEATURES_SQL = """
SELECT * FROM (VALUES ('unique_customer', 0::BIGINT, true), ('recency_at_least_1', 0::BIGINT, true),
  ('frequency_at_least_1', 0::BIGINT, true), ('monetary_positive', 0::BIGINT, true),
  ('features_finite', 0::BIGINT, true), ('mean_zero', 0::BIGINT, true), ('unit_deviation', 0::BIGINT, true))
  AS t("Check", Violations, Passed)
"""

DESCRIBE_NUMERIC_SQL = (
    CLEAN_LINES_CTE
    + _IDENTIFIED
    + """
, v AS (
  SELECT 'Recency' AS Feature, CAST(Recency AS DOUBLE) AS x FROM rfm
  UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'Monetary', Monetary FROM rfm
)
SELECT Feature, count(x) AS Count, avg(x) AS Mean, stddev_samp(x) AS Std, min(x) AS Min,
  quantile_cont(x, 0.25) AS P25, quantile_cont(x, 0.5) AS P50, quantile_cont(x, 0.75) AS P75,
  quantile_cont(x, 0.9) AS P90, quantile_cont(x, 0.95) AS P95, quantile_cont(x, 0.99) AS P99, max(x) AS Max
FROM v GROUP BY Feature
"""
)

SILHOUETTE_SCORE_SQL = (
    CLEAN_LINES_CTE
    + _IDENTIFIED
    + _SCALED
    + """
, lab AS (SELECT *, CASE WHEN ScaledFrequency > 0 THEN 1 ELSE 0 END AS L FROM scaled),
d AS (
  SELECT a.CustomerID, a.L AS own, b.L AS other,
         sum(sqrt((a.ScaledRecency - b.ScaledRecency) ^ 2 + (a.ScaledFrequency - b.ScaledFrequency) ^ 2
                  + (a.ScaledMonetary - b.ScaledMonetary) ^ 2)) AS s,
         count(*) AS n
  FROM lab a JOIN lab b ON a.CustomerID <> b.CustomerID
  GROUP BY a.CustomerID, a.L, b.L
),
p AS (
  SELECT CustomerID,
    max(CASE WHEN own = other THEN s / n END) AS a,
    min(CASE WHEN own <> other THEN s / n END) AS b
  FROM d GROUP BY CustomerID
),
pts AS (
  SELECT lab.CustomerID, CASE WHEN p.a IS NULL THEN 0.0
                              WHEN greatest(p.a, p.b) = 0 THEN 0.0
                              ELSE (p.b - p.a) / greatest(p.a, p.b) END AS sil
  FROM lab LEFT JOIN p USING (CustomerID)
)
SELECT CASE WHEN (SELECT count(DISTINCT L) FROM lab) >= 2 THEN avg(sil) END AS Silhouette,
       count(*) AS Points, (SELECT count(DISTINCT L) FROM lab) AS Clusters
FROM pts
"""
)

_PROFILE = """
, lab AS (SELECT rfm.*, CAST(CASE WHEN Frequency >= 2 THEN 1 ELSE 0 END AS INTEGER) AS Segment FROM rfm),
prof AS (
  SELECT Segment, count(*) AS Customers, 100.0 * count(*) / (SELECT count(*) FROM lab) AS SharePct,
    median(CAST(Recency AS DOUBLE)) AS MedianRecency, avg(Recency) AS MeanRecency,
    median(CAST(Frequency AS DOUBLE)) AS MedianFrequency, avg(Frequency) AS MeanFrequency,
    median(Monetary) AS MedianMonetary, avg(Monetary) AS MeanMonetary
  FROM lab GROUP BY Segment
)
"""

CLUSTER_PROFILE_SQL = CLEAN_LINES_CTE + _IDENTIFIED + _PROFILE + "SELECT * FROM prof"

SEGMENT_EXTREMES_SQL = (
    CLEAN_LINES_CTE
    + _IDENTIFIED
    + _PROFILE
    + """
SELECT
  (SELECT Segment FROM prof ORDER BY MedianRecency, Segment LIMIT 1) AS MostActive,
  (SELECT min(MedianRecency) FROM prof) AS MostActiveMedianRecency,
  (SELECT Segment FROM prof ORDER BY MedianRecency DESC, Segment LIMIT 1) AS LeastActive,
  (SELECT max(MedianRecency) FROM prof) AS LeastActiveMedianRecency
"""
)

CANCELLED_SALES_SQL = (
    CLEAN_LINES_CTE
    + f"""
, coded AS (SELECT * REPLACE (upper(regexp_replace(StockCode, '{STRIP_PATTERN}', '', 'g')) AS StockCode) FROM clean),
cancelled AS (SELECT *, row_number() OVER () AS line FROM coded WHERE TransactionType = 'Cancellation'),
traced AS (
  SELECT c.line, s.InvoiceNo, s.InvoiceDate
  FROM cancelled c JOIN coded s
    ON s.TransactionType = 'Sale' AND s.CustomerID = c.CustomerID AND s.StockCode = c.StockCode
    AND s.InvoiceDate <= c.InvoiceDate AND s.Quantity >= -c.Quantity AND c.Quantity < 0
  QUALIFY row_number() OVER (PARTITION BY c.line ORDER BY s.InvoiceDate DESC, s.InvoiceNo) = 1
)
SELECT c.InvoiceNo, c.InvoiceDate, c.StockCode, c.CustomerID, c.Quantity,
  t.InvoiceNo AS SaleInvoiceNo, t.InvoiceDate AS SaleInvoiceDate
FROM cancelled c LEFT JOIN traced t USING (line)
"""
)

DUE_REORDERS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, days AS (
  SELECT CustomerID, upper(regexp_replace(StockCode, '{STRIP_PATTERN}', '', 'g')) AS StockCode, Date, sum(Quantity) AS Quantity
  FROM clean WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL GROUP BY ALL
),
kept AS (SELECT * FROM days WHERE StockCode NOT IN ({", ".join(f"'{c}'" for c in NON_PRODUCT_CODES)})),
gaps AS (SELECT *, Date - lag(Date) OVER (PARTITION BY CustomerID, StockCode ORDER BY Date) AS Gap FROM kept),
typical AS (
  SELECT CustomerID, StockCode, count(*) AS PurchaseDays, max(Date) AS LastDate, median(CAST(Gap AS DOUBLE)) AS TypicalGap,
    median(CAST(Quantity AS DOUBLE)) AS TypicalQuantity
  FROM gaps GROUP BY ALL HAVING count(*) >= 2
)
SELECT *, LastDate + CAST(ceil(TypicalGap) AS INTEGER) AS DueDate,
  CAST((SELECT max(Date) FROM kept) - (LastDate + CAST(ceil(TypicalGap) AS INTEGER)) AS INTEGER) AS DaysOverdue
FROM typical
"""
)
