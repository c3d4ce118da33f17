"""Column expressions shared by the operators: text, money, calendar, statistics."""

from ledgerlens.functions.calendar import weekday_number
from ledgerlens.functions.money import exact_sum
from ledgerlens.functions.text import strip_blank

__all__ = ["exact_sum", "strip_blank", "weekday_number"]
