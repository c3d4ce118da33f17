"""Exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line amounts carry at most three decimals; four keep a guard digit while
# cutting binary noise such as 7.6499999999999995.
MONEY = "decimal(28,4)"


def exact_sum(col: Column | str) -> Column:
    """Sum amounts as decimals and return a double.

    A double sum depends on the order in which partitions are combined; a
    decimal sum does not, and a day that nets to zero is exactly 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast("double")
