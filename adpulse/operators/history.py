"""History: what a record looked like at any time, and how reported sales changed.

The raw tables are logs of versions.  ``periods`` turns such a log into periods
in which a record stayed the same, and ``as_of`` looks up the records of any
moment.  ``revenue_restatement`` replays the month-end closes of a year in one
pass over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from adpulse.functions.metrics import MONEY_TYPE, month_of
from adpulse.schemas import LOADED_AT

PERIOD_COLUMNS = ("valid_from", "valid_to", "changed_columns")


def periods(versions: DataFrame, key: str) -> DataFrame:
    """Each state a record was in, all columns unchanged, with the time it held.

    ``valid_to`` is NULL for the current state; ``changed_columns`` lists what
    differs from the state before, in table order, and is empty for the first.
    Repeated rows and versions that change nothing start no period.  Versions
    loaded at the same time compete as in staging.  Rows without a key are left out.

    The log is shuffled once, by key; a record has at most one version per load.
    """
    others = [c for c in versions.columns if c not in (key, LOADED_AT)]
    by_load = Window.partitionBy(key).orderBy(LOADED_AT)
    before = F.col("_before")
    changed = F.filter(
        F.array(*[F.when(~F.col("_state")[c].eqNullSafe(before[c]), F.lit(c)) for c in others]),
        lambda name: name.isNotNull())
    return (
        versions.filter(F.col(key).isNotNull()).repartition(F.col(key))
        .groupBy(key, LOADED_AT).agg(F.max(F.struct(*others)).alias("_state"))
        .withColumn("_before", F.lag("_state").over(by_load))
        .withColumn("changed_columns", F.when(before.isNull(), F.array().cast("array<string>"))
                    .otherwise(changed))
        .filter(before.isNull() | (F.size("changed_columns") > 0))
        .select(key, *[F.col("_state")[c].alias(c) for c in others],
                F.col(LOADED_AT).alias("valid_from"), F.lead(LOADED_AT).over(by_load).alias("valid_to"),
                "changed_columns")
    )


def as_of(history: DataFrame, moment) -> DataFrame:
    """The records as they stood at a moment, given as a ``timestamp_ntz`` column."""
    return history.filter(
        (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    ).drop(*PERIOD_COLUMNS)


CLOSE_DELAY = "INTERVAL 5 MINUTES"


def revenue_restatement(conversions: DataFrame) -> DataFrame:
    """Conversions and revenue of each month, as every month-end close reported them.

    ``conversions`` is the raw log.  A close, five minutes into each month, reports
    the versions loaded until then.  A version enters the report at the first close
    after its load and leaves it at the one that a later version enters.  So each
    conversion gives a few gains and losses, which are summed per close and month
    and then added up over the closes: the log is shuffled once, however many
    closes there are.
    """
    # The month that opens with the first close at or after the load.
    close = F.add_months(F.trunc(
        F.col(LOADED_AT) - F.expr(CLOSE_DELAY) - F.expr("INTERVAL '0.000001' SECOND"), "month"), 1)
    others = [c for c in conversions.columns if c not in ("conversion_id", LOADED_AT)]
    reported = (
        conversions.filter(F.col("conversion_id").isNotNull())
        .repartition(F.col("conversion_id"))
        .groupBy("conversion_id", close.alias("close"))
        .agg(F.max(F.struct(LOADED_AT, *others)).alias("_v"))
        .select("conversion_id", "close", month_of("_v.timestamp").alias("month"),
                F.coalesce(F.col("_v.revenue").cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)).alias("money"))
    )
    until = F.lead("close").over(Window.partitionBy("conversion_id").orderBy("close"))
    changes = (
        reported.withColumn("until", until)
        .select("month", F.inline(F.array(
            F.struct("close", F.lit(1).alias("n"), "money"),
            F.struct(F.col("until").alias("close"), F.lit(-1).alias("n"), (-F.col("money")).alias("money")))))
        .filter(F.col("close").isNotNull())
        .groupBy("close", "month").agg(F.sum("n").alias("n"), F.sum("money").alias("money"))
    )
    # From here on there is at most one row per close and month.
    by_close = Window.partitionBy("month").orderBy("close")
    next_change = F.coalesce(F.add_months(F.lead("close").over(by_close), -1), F.col("last_close"))
    revenue = F.round("money", 2)
    return (
        changes.withColumn("last_close", F.max("close").over(Window.partitionBy()))
        .filter(F.col("month").isNotNull())
        .select("month", F.sequence("close", next_change, F.expr("INTERVAL 1 MONTH")).alias("closes"),
                F.sum("n").over(by_close).alias("conversions"), F.sum("money").over(by_close).alias("money"))
        .select("month", F.explode("closes").alias("close"), "conversions", "money")
        .select((F.col("close").cast("timestamp_ntz") + F.expr(CLOSE_DELAY)).alias("close_time"), "month",
                "conversions", revenue.cast(DoubleType()).alias("revenue"),
                (revenue - F.coalesce(F.lag(revenue).over(by_close), F.lit(0))).cast(DoubleType())
                .alias("revenue_change"))
    )
