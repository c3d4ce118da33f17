"""Row numbering in a total order spread over many partitions."""

import random

from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_row_number


def test_global_row_number_matches_a_sort(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 300)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "pos")
    got = {r["id"]: r["pos"] for r in ranked.collect()}
    expected = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected
    zero_based = global_row_number(df, [F.col("id")], "idx", 0)
    assert {r["id"]: r["idx"] for r in zero_based.collect()} == {i: i for i in range(2000)}
