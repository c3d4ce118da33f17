"""What is due next: reorders, busy hours, and corrections of exports."""

import datetime
import os

import numpy as np
import pytest

from helpers import assert_query_matches_sql
from ledgerlens.operators import intensity, reorders
from ledgerlens.plans import arrivals, customers, workbooks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(customers.due_reorders, customers.DUE_REORDERS_SQL), (workbooks.export_corrections, workbooks.EXPORT_CORRECTIONS_SQL)],
    ids=["due_reorders", "export_corrections"],
)
def test_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_query_matches_sql(job(spark, root), root, sql)


def test_due_date_follows_the_median_gap(spark):
    rows = [(1, day, code, 5) for day, code in [(1, "a1"), (1, " A1"), (4, "A1"), (10, "A1"), (3, "B2"), (2, "POST"), (9, "POST")]]
    rows += [(None, 28, "A1", 1), (2, 20, "C3", 1)]
    rows = [(customer, datetime.date(2024, 1, day), code, units, "Sale") for customer, day, code, units in rows]
    rows.append((1, datetime.date(2024, 1, 30), "A1", -5, "Cancellation"))
    clean = spark.createDataFrame(rows, "CustomerID long, Date date, StockCode string, Quantity long, TransactionType string")
    # Gaps of 3 and 6 days, rounded up to 5; the last day of sales is the 20th.
    expected = (1, "A1", 3, datetime.date(2024, 1, 10), 4.5, 5.0, datetime.date(2024, 1, 15), 5)
    assert [tuple(r) for r in reorders.due_reorders(clean).collect()] == [expected]
    assert reorders.due_reorders(clean.limit(0)).collect() == []


def test_intensity_adds_up_for_every_slot_and_month(spark, sf_dir, tmp_path):
    fitted = arrivals.arrival_intensity(spark, sf_dir, str(tmp_path / "report")).toPandas()
    dates = fitted["Date"].astype("datetime64[ns]")
    fitted["weekday"], fitted["month"] = dates.dt.dayofweek, dates.dt.to_period("M")
    assert set(fitted["weekday"]) == {0, 1, 2, 3, 4, 6}
    assert len(fitted) == 24 * fitted["Date"].nunique()
    for part in (["weekday", "Hour"], ["month"]):
        sums = fitted.groupby(part)[["Invoices", "Expected"]].sum()
        assert np.allclose(sums["Invoices"], sums["Expected"], rtol=1e-8, atol=1e-8)
    # The form: hours of one weekday stand in the same ratio in every month.
    busy = fitted[fitted["Expected"] > 0].groupby(["month", "weekday", "Hour"])["Expected"].agg(["min", "max"])
    assert np.allclose(busy["min"], busy["max"])
    logs = np.log(busy["min"]).unstack("month")
    steps = logs.sub(logs.iloc[:, 0], axis=0)
    assert np.nanmax(steps.max() - steps.min()) < 1e-8
    seen = fitted[fitted["Expected"] > 0]
    free = len(seen) - len(seen.groupby(["weekday", "Hour"])) - seen["month"].nunique() + 1
    stored = spark.read.parquet(str(tmp_path / "report" / "dispersion")).first()
    assert stored["Df"] == free
    assert stored["Dispersion"] == pytest.approx(((seen["Invoices"] - seen["Expected"]) ** 2 / seen["Expected"]).sum() / free)


def test_intensity_of_each_country(spark):
    rows = [(c, datetime.datetime(2024, 1, 1 + i % 28, 9 + i % 3)) for c, n in [("Norway", 90), ("Spain", 40)] for i in range(n)]
    log = spark.createDataFrame(rows, "Country string, InvoiceDate timestamp_ntz")
    fitted = intensity.arrival_intensity(intensity.hourly_counts(log, ["Country"]), ["Country"]).toPandas()
    sums = fitted.groupby("Country")[["Invoices", "Expected"]].sum()
    assert np.allclose(sums["Invoices"], sums["Expected"]) and set(sums.index) == {"Norway", "Spain"}
