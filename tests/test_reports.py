"""Reports store all of their tables; trends and streams follow their inputs."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from ledgerlens.operators import profiling, trends
from ledgerlens.plans import arrivals, customers
from ledgerlens.streaming import workbook_stream


def test_percentiles_where_most_values_are_equal(spark):
    values = [3.0] * 900 + [float(i) for i in range(101)]
    df = spark.createDataFrame([(g, v) for g in ("a", "b") for v in values] + [("b", None)], "g string, v double")
    values.sort()

    def expected(p):
        place = p * (len(values) - 1)
        low = int(place)
        return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])

    probs = [0.0, 0.01, 0.5, 0.95, 0.9505, 1.0]
    out = profiling.exact_percentiles(df, "v", ["g"], probs, [f"p{i}" for i in range(6)]).collect()
    assert sorted(r["g"] for r in out) == ["a", "b"]
    for row in out:
        assert list(row)[1:] == pytest.approx([expected(p) for p in probs])


def identified(spark, sales):
    rows = [(f"I{i}", dt.datetime.fromisoformat(day), customer, amount) for i, (customer, day, amount) in enumerate(sales)]
    return spark.createDataFrame(rows, "InvoiceNo string, InvoiceDate timestamp_ntz, CustomerID long, TotalAmount double")


def test_cohorts_hold_quiet_months(spark):
    sales = [(1, "2024-01-31", 5.0), (1, "2024-03-01", 7.5), (2, "2024-01-02", 1.25), (3, "2024-02-10", 4.0)]
    out = sorted(map(tuple, trends.cohort_retention(identified(spark, sales)).collect()))
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert out == [(jan, 0, 2, 2, 6.25), (jan, 1, 2, 0, 0.0), (jan, 2, 2, 1, 7.5), (feb, 0, 1, 1, 4.0), (feb, 1, 1, 0, 0.0)]


def test_transitions_use_the_days_of_their_half(spark):
    sales = [(1, "2024-01-01", 10.0), (1, "2024-01-08", 20.0), (2, "2024-01-03", 5.0), (3, "2024-01-11", 1.0), (3, "2024-01-11", 2.0)]
    rows = {r["CustomerID"]: r for r in trends.customer_transitions(identified(spark, sales), starts=3).collect()}
    # 11 days: the earlier half ends on 5 January.
    assert [rows[1][c] for c in ("EarlierRecency", "EarlierFrequency", "LaterRecency", "LaterMonetary")] == [5, 1, 4, 20.0]
    assert rows[2]["LaterRecency"] is None and rows[2]["LaterSegment"] is None and rows[2]["EarlierRecency"] == 3
    assert rows[3]["EarlierSegment"] is None and (rows[3]["LaterFrequency"], rows[3]["LaterMonetary"]) == (2, 3.0)
    used = {r[c] for r in rows.values() for c in ("EarlierSegment", "LaterSegment")} - {None}
    assert used == {0, 1}


def test_community_sales_add_up(spark):
    day = dt.datetime(2024, 1, 5)
    rows = [("1", " a1 ", "Sale", day, 2.0), ("1", "B2", "Sale", day, 3.0), ("2", "C3", "Sale", dt.datetime(2024, 3, 1), 4.0)]
    rows += [("3", "POST", "Sale", day, 9.0), ("C4", "A1", "Cancellation", day, -2.0)]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, TransactionType string, InvoiceDate timestamp_ntz, TotalAmount double")
    communities = spark.createDataFrame([("A1", 1), ("B2", 1)], "StockCode string, Community int")
    out = {(r["Community"], r["Month"].month): r for r in trends.community_trends(lines, communities).collect()}
    assert len(out) == 6
    assert (out[1, 1]["Products"], out[1, 1]["Invoices"], out[1, 1]["Amount"]) == (["A1", "B2"], 1, 5.0)
    assert (out[0, 3]["Products"], out[0, 3]["Invoices"], out[0, 3]["Amount"]) == (None, 1, 4.0)
    assert out[1, 2]["Amount"] == out[0, 1]["Amount"] == 0.0


def test_reports_store_every_table(spark, sf_dir, tmp_path):
    arrivals.markov_activity_analysis(spark, sf_dir, str(tmp_path / "markov"))
    assert set(os.listdir(tmp_path / "markov")) == {"states", "summary", "matrix", "statistics"}
    assert spark.read.parquet(str(tmp_path / "markov/states")).count() > 300
    projected = customers.pca_projection(spark, sf_dir, str(tmp_path / "pca"))
    components = spark.read.parquet(str(tmp_path / "pca/components")).collect()
    assert 0 < sum(r["ExplainedVarianceRatio"] for r in components) <= 1
    assert projected.count() > 0


def test_a_newer_export_replaces_rows_even_if_it_has_none(spark, tmp_path):
    cells = "file_name string, sheet_name string, exported_at timestamp_ntz, row_number long, InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string"
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)

    def row(name, at, quantity):
        return (name, "S", at, 2, "536365", "A1", "x", quantity, "2024-01-01 10:00:00", "2.5", "1", "UK")

    batches = [[row("a", old, "3"), row("b", old, "n/a")], [row("a", new, "n/a"), row("b", new, "4")]]
    files = [(f, at, "S", 1) for f in "ab" for at in (old, new)]
    manifest = spark.createDataFrame(files, "file_name string, exported_at timestamp_ntz, sheet_name string, declared_rows long")
    store = workbook_stream.WorkbookStore(str(tmp_path))
    handle = workbook_stream.make_batch_handler(spark, manifest, store)
    found = defaultdict(list)
    for epoch, batch in enumerate(batches):
        handle(spark.createDataFrame(batch, cells), epoch)
        found["lines"].append([r["file_name"] for r in workbook_stream.read_lines(spark, store).collect()])
        found["bad"].append([r["file_name"] for r in workbook_stream.read_quarantine(spark, store).collect()])
    assert found == {"lines": [["a"], ["b"]], "bad": [["b"], ["a"]]}
