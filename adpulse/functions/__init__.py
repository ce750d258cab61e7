"""Reusable column expressions: ratios, money sums, rounding, dates, nesting."""

from adpulse.functions.metrics import (
    MONEY_TYPE,
    count_sum,
    empty_if_null,
    event_date,
    greatest_load,
    latest_load,
    money_sum,
    month_of,
    nest_sorted,
    ratio,
    round_half_away,
    totals,
    week_of,
)

__all__ = [
    "MONEY_TYPE",
    "count_sum",
    "empty_if_null",
    "event_date",
    "greatest_load",
    "latest_load",
    "money_sum",
    "month_of",
    "nest_sorted",
    "ratio",
    "round_half_away",
    "totals",
    "week_of",
]
