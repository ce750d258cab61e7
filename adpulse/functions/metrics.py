"""Column expressions shared by the metric operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from adpulse.schemas import LOADED_AT

# Money is summed as an exact decimal so that totals do not depend on row order
# or partitioning; the result is handed back as a double.
MONEY_TYPE = DecimalType(38, 6)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Exact sum of a money column; NULL when every value is NULL."""
    return F.sum(col_of(c).cast(MONEY_TYPE)).cast(DoubleType())


def count_sum(c) -> Column:
    """Sum of a count column, kept as bigint."""
    return F.sum(col_of(c)).cast("bigint")


def ratio(numerator, denominator, scale: float | None = None) -> Column:
    """Ratio of two sums; NULL when the denominator is 0 or NULL."""
    num = col_of(numerator).cast(DoubleType())
    if scale is not None:
        num = num * F.lit(float(scale))
    return F.try_divide(num, col_of(denominator).cast(DoubleType()))


def round_half_away(c, digits: int = 2) -> Column:
    """Round half away from zero after scaling, as ``round(x * 10^d) / 10^d``.

    Scaling first means the decision is made on the scaled double, which is
    what SQL engines that round doubles arithmetically do.
    """
    factor = float(10 ** digits)
    return F.round(col_of(c) * F.lit(factor), 0) / F.lit(factor)


def latest_load() -> Column:
    return F.max(LOADED_AT).alias(LOADED_AT)


def greatest_load(*cols) -> Column:
    """Greatest of several load stamps, ignoring NULLs."""
    return F.greatest(*[col_of(c) for c in cols])


def event_date(c="timestamp") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col_of(c))


def month_of(c) -> Column:
    return F.trunc(col_of(c), "month")


def week_of(c) -> Column:
    """Monday on or before the date."""
    return F.trunc(col_of(c), "week")


def totals(prefix: str = "", impressions="impressions", clicks="clicks",
           conversions="conversions", revenue="revenue") -> list[Column]:
    """The four summed measures, named ``<prefix>impressions`` and so on."""
    return [
        count_sum(impressions).alias(f"{prefix}impressions"),
        count_sum(clicks).alias(f"{prefix}clicks"),
        count_sum(conversions).alias(f"{prefix}conversions"),
        F.sum(col_of(revenue).cast(MONEY_TYPE)).cast(DoubleType()).alias(f"{prefix}revenue"),
    ]


def nest_sorted(*fields: str, name: str) -> Column:
    """Collect child rows as structs, sorted by their first field (NULL first)."""
    return F.sort_array(F.collect_list(F.struct(*fields))).alias(name)


def empty_if_null(c, element_ddl: str) -> Column:
    """Replace a missing nested array by an empty one of the right type."""
    return F.coalesce(col_of(c), F.array().cast(f"array<{element_ddl}>"))


def wall_clock(value) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``), whatever the session time zone.

    A plain Python datetime literal is typed as a zoned timestamp and shifted
    by the local zone; comparing it with a wall-clock column would move the
    cut-off by hours in sessions whose zone differs.  Going through ISO text
    keeps the value exact.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
