"""The sequences of channels that lead customers to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import MONEY_TYPE
from adpulse.operators.removal import journey_steps

SEPARATOR = " > "


def conversion_paths(campaigns: DataFrame, events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversions, their revenue and the days they took, per path of channels.

    A path lists the channels that a customer touched since the purchase before, in
    order; touches of the same channel in a row count as one.  It is empty text for a
    purchase without touches.  Purchases at one instant share a path.  Those without
    a customer or a time are left out.

    Journeys are found by ``journey_steps``, which spreads a customer with very many
    events.  Only touches that change the channel are gathered, per purchase.
    """
    turns = journey_steps(campaigns, events, conversions).filter(
        F.col("sale").isNotNull() & ~F.col("channel").eqNullSafe(F.col("before")))
    journeys = turns.groupBy("user_id", F.col("sale").alias("timestamp")).agg(
        F.min("at").alias("start"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "id", "channel"))),
                                 lambda touch: touch["channel"]), SEPARATOR).alias("path"))
    purchases = (
        conversions.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("money"))
    )
    seconds = (F.col("timestamp") - F.col("start")).cast("interval second").cast("decimal(18, 6)")
    return (
        purchases.join(journeys, ["user_id", "timestamp"], "left")
        .groupBy(F.coalesce("path", F.lit("")).alias("path"), F.col("start").isNotNull().alias("touched"))
        .agg(F.sum("n").alias("n"), F.sum("money").alias("money"), F.sum(seconds * F.col("n")).alias("seconds"))
        # A channel may itself be named by empty text.
        .groupBy("path")
        .agg(F.sum("n").alias("conversions"), F.sum("money").cast("double").alias("revenue"),
             (F.sum("seconds").cast("double") / F.sum(F.when(F.col("touched"), F.col("n"))) / 86400)
             .alias("avg_days"))
    )
