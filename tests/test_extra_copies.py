from ledgerlens.operators import cleaning


def test_extra_copies_are_counted_in_full_rows(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("b", "c", 1.0), ("b", "c", 1.0), ("b", "c", 1.0), ("b", "c", None)]
    table = spark.createDataFrame(rows, "x string, y string, z double")
    assert cleaning.extra_copies(table).first()["extra"] == 3
    assert cleaning.extra_copies(table.limit(0)).first()["extra"] == 0
