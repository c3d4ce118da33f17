"""Small hand-built inputs with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import arrivals, baskets, cleaning, profiling, segmentation
from ledgerlens.schema import RAW_LINES


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


# Eleven invented invoice lines: a duplicate, padded text, a lower-case code,
# anonymous customers, a cancellation, an adjustment, a free item and a write-off.
ELEVEN = [
    ("1001", "A1", " mug ", 2, ts("2024-01-01 09:00:00"), 2.5, 1, "Spain"),
    ("1001", "A1", " mug ", 2, ts("2024-01-01 09:00:00"), 2.5, 1, "Spain"),
    ("1001", "B2", "plate", 1, ts("2024-01-01 09:01:00"), 4.0, 1, "Spain"),
    ("1001", "POST", "postage", 1, ts("2024-01-01 09:01:00"), 3.0, 1, "Spain"),
    ("1002", "a1", "mug", 4, ts("2024-01-01 09:30:00"), 2.5, None, "France"),
    ("1002", "B2", "plate", 1, ts("2024-01-01 09:30:00"), 4.0, None, "France"),
    ("1003", "A1", "mug", 1, ts("2024-01-03 10:00:00"), 2.5, 2, "Spain"),
    ("C1004", "A1", "mug", -1, ts("2024-01-04 11:00:00"), 2.5, 1, "Spain"),
    ("1005", "B2", None, -3, ts("2024-01-04 12:00:00"), 0.0, None, "Spain"),
    ("1006", "B2", "plate", 5, ts("2024-01-05 12:00:00"), 0.0, None, "Spain"),
    ("1007", "B", "write-off", 1, ts("2024-01-05 13:00:00"), -10.0, None, "Spain"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ELEVEN, RAW_LINES)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_transactions(raw).cache()


def test_quality_audit_counts(raw):
    row = cleaning.quality_audit(raw).first()
    assert tuple(row) == (11, 1, 1, 5, 1, 2, 1, 2, 1)


def test_clean_table_types_and_amount(clean):
    assert clean.count() == 10
    types = {r["TransactionType"]: r["count"] for r in clean.groupBy("TransactionType").count().collect()}
    assert types == {"Sale": 6, "Cancellation": 1, "Adjustment": 1, "Other": 2}
    net = profiling.dataset_overview(clean).first()["NetAmount"]
    assert net == pytest.approx(16.0)
    assert clean.where(F.col("Description") == "mug").count() == 4


def test_net_and_sale_rfm(clean):
    net = {r["CustomerID"]: (r["Recency"], r["Frequency"], r["Monetary"]) for r in segmentation.net_rfm(clean).collect()}
    assert net == {1: (1, 2, 9.5), 2: (2, 1, 2.5)}
    sale = {
        r["CustomerID"]: (r["Recency"], r["Frequency"], r["Monetary"])
        for r in segmentation.sale_rfm(cleaning.identified_sales(clean)).collect()
    }
    assert sale == {1: (3, 1, 12.0), 2: (1, 1, 2.5)}


def test_merchandise_pairs(clean):
    b = baskets.merchandise_baskets(clean)
    pairs = [tuple(r) for r in baskets.pair_counts(b).collect()]
    assert pairs == [("A1", "B2", 2)]


def test_daily_counts_and_gaps(clean):
    log = arrivals.invoice_arrivals(clean)
    counts = {r["Date"]: r["Invoices"] for r in arrivals.daily_counts(log).collect()}
    assert [counts[dt.date(2024, 1, d)] for d in (1, 2, 3)] == [2, 0, 1]
    across = arrivals.interarrival_statistics(log).first()
    assert across["Gaps"] == 2 and across["PositiveGaps"] == 2
    assert across["MedianMinutes"] == pytest.approx((30 + 2910) / 2)
    within = arrivals.within_day_interarrivals(log).first()
    assert within["Gaps"] == 1 and within["MeanMinutes"] == pytest.approx(30.0)


def test_padding_variants_survive_deduplication(spark):
    rows = [ELEVEN[0], ("1001", "A1", "mug", 2, ts("2024-01-01 09:00:00"), 2.5, 1, "Spain")]
    raw = spark.createDataFrame(rows, RAW_LINES)
    assert cleaning.drop_exact_duplicates(raw).count() == 2
    clean = cleaning.clean_transactions(raw)
    assert clean.count() == 2
    assert clean.select("Description").distinct().count() == 1


def test_whitespace_of_every_kind_is_stripped(spark):
    # Made-up descriptions padded with tabs, no-break and ideographic spaces.
    rows = [("1", "A", "\t mug　 ", 1, ts("2024-01-01 09:00:00"), 1.0, None, "Spain ")]
    clean = cleaning.clean_transactions(spark.createDataFrame(rows, RAW_LINES)).first()
    assert clean["Description"] == "mug" and clean["Country"] == "Spain"


def test_lower_case_c_is_not_a_cancellation(spark):
    rows = [("c1", "A", "x", -1, ts("2024-01-01 09:00:00"), 1.0, None, "Spain")]
    row = cleaning.clean_transactions(spark.createDataFrame(rows, RAW_LINES)).first()
    assert row["IsCancellation"] is False and row["TransactionType"] == "Adjustment"


def test_calendar_parts(clean):
    row = clean.where(F.col("InvoiceNo") == "1003").first()
    assert (row["Year"], row["Month"], row["Day"], row["Hour"], row["Weekday"]) == (2024, 1, 3, 10, "Wednesday")
