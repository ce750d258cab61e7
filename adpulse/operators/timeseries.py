"""Whole-business daily, weekly and monthly trends.

Everything here starts from the campaign-day fact reduced to one row per date,
so the inputs of the windows and joins hold at most one row per calendar day
of history, whatever the size of the raw data.  The moving averages need one
global ordering by date; over that small daily table a single-partition
window is the right plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.functions.metrics import greatest_load, latest_load, month_of, ratio, totals, week_of
from adpulse.schemas import LOADED_AT

MEASURES = ("impressions", "clicks", "conversions", "revenue")


def daily_metrics(perf: DataFrame) -> DataFrame:
    """Daily totals and conversion rate over every fact row, in date order."""
    return (
        perf.groupBy("date")
        .agg(*totals("daily_"), latest_load())
        .select("date", *[f"daily_{m}" for m in MEASURES],
                ratio("daily_conversions", "daily_clicks").alias("daily_conversion_rate"),
                LOADED_AT)
        .orderBy(F.col("date").asc_nulls_last())
    )


def _period(daily: DataFrame, key: str, period_col, prefix: str, cvr_name: str) -> DataFrame:
    return (
        daily.groupBy(period_col.alias(key))
        .agg(*totals(prefix, *[f"daily_{m}" for m in MEASURES]), latest_load())
        .select(key, *[f"{prefix}{m}" for m in MEASURES],
                ratio(f"{prefix}clicks", f"{prefix}impressions").alias(f"{prefix}ctr"),
                ratio(f"{prefix}conversions", f"{prefix}clicks").alias(cvr_name),
                ratio(f"{prefix}revenue", f"{prefix}clicks").alias(f"{prefix}rpc"),
                LOADED_AT)
    )


def weekly_metrics(daily: DataFrame) -> DataFrame:
    """Totals and three ratios per Monday-based week."""
    return _period(daily, "week", week_of("date"), "weekly_", "weekly_cvr")


def monthly_metrics(daily: DataFrame) -> DataFrame:
    """Totals and three ratios per calendar month."""
    return _period(daily, "month", month_of("date"), "monthly_", "monthly_cvr")


def moving_averages(daily: DataFrame) -> DataFrame:
    """Trailing 7-row and 30-row means of the four daily measures.

    Frames count rows, not calendar days: missing dates are not filled and the
    first rows average fewer values.
    """
    order = Window.orderBy(F.col("date").asc_nulls_last())
    week = order.rowsBetween(-6, Window.currentRow)
    month = order.rowsBetween(-29, Window.currentRow)
    return daily.select(
        "date", *[f"daily_{m}" for m in MEASURES],
        *[F.avg(f"daily_{m}").over(week).alias(f"{m}_7d_avg") for m in MEASURES],
        *[F.avg(f"daily_{m}").over(month).alias(f"{m}_30d_avg") for m in MEASURES],
        LOADED_AT,
    )


def time_series(perf: DataFrame) -> DataFrame:
    """Daily trend table: moving averages plus the enclosing week's and month's figures."""
    daily = daily_metrics(perf)
    moving = moving_averages(daily).alias("d")
    weeks = weekly_metrics(daily).withColumnRenamed(LOADED_AT, "_week_loaded").alias("w")
    months = monthly_metrics(daily).withColumnRenamed(LOADED_AT, "_month_loaded").alias("m")
    joined = (
        moving.withColumn("_week", week_of("date")).withColumn("_month", month_of("date"))
        .join(weeks, F.col("_week") == F.col("w.week"), "left")
        .join(months, F.col("_month") == F.col("m.month"), "left")
    )
    day_cols = [c for c in moving_averages_columns() if c != LOADED_AT]
    week_cols = [c for c in weeks.columns if c != "_week_loaded"]
    month_cols = [c for c in months.columns if c != "_month_loaded"]
    return joined.select(
        *[F.col(f"d.{c}") for c in day_cols],
        *[F.col(f"w.{c}") for c in week_cols],
        *[F.col(f"m.{c}") for c in month_cols],
        greatest_load(F.col(f"d.{LOADED_AT}"), "_week_loaded", "_month_loaded").alias(LOADED_AT),
    ).orderBy(F.col("date").asc_nulls_last())


def moving_averages_columns() -> list[str]:
    return (["date"] + [f"daily_{m}" for m in MEASURES]
            + [f"{m}_7d_avg" for m in MEASURES] + [f"{m}_30d_avg" for m in MEASURES]
            + [LOADED_AT])
