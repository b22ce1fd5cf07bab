"""Column expressions shared by the staging models and the reports."""

from ledgerlake.functions.columns import (
    MONEY,
    TOTAL,
    calendar_day,
    exact_sum,
    money,
    rounded_ratio,
    trim_spaces,
)

__all__ = ["MONEY", "TOTAL", "calendar_day", "exact_sum", "money", "rounded_ratio", "trim_spaces"]
