import math

from ledgerlens.operators import profiling


def test_distinct_values_are_counted_column_by_column(spark, capsys):
    rows = [(0.0, "a"), (-0.0, None), (math.nan, "b"), (math.nan, "a"), (None, "b"), (2.5, "")]
    profile = profiling.field_profile(spark.createDataFrame(rows, "x double, y string"))
    assert {r["Field"]: (r["Missing"], r["Unique"]) for r in profile.collect()} == {"x": (1, 3), "y": (1, 3)}
    profile.explain()
    assert "explode" not in capsys.readouterr().out
