"""Calendar helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_number(col: Column | str) -> Column:
    """Weekday of a date, Monday 0 to Sunday 6."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c)


def minutes_between(start: Column, end: Column) -> Column:
    """Exact minutes between two timestamps, as a double.

    ``TIMESTAMP_NTZ`` cannot be cast to a number, so the difference is taken
    in microseconds.
    """
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(60_000_000.0)
