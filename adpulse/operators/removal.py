"""How many conversions would be lost without each channel.

The ads that a customer saw are cut into journeys: each ends with a purchase, or
was lost.  From one touch to the next, journeys make a Markov chain over the
channels, with a purchase and the loss as its ends.  A channel's removal effect
is the share of the chance to reach a purchase that is gone when every step into
that channel leads to the loss.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from adpulse.operators.journeys import TOUCH_TYPES, cut_long_timelines
from adpulse.session import written

RESULT = StructType([StructField("channel", StringType()), StructField("journeys", LongType()),
                     StructField("removal_effect", DoubleType()),
                     StructField("attributed_conversions", DoubleType())])
_TOUCH, _SALE = 0, 1


def _timeline(campaigns: DataFrame, events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Touches with their channel, and the times of purchases, of every customer."""
    timed = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    touches = events.where(timed & F.col("event_type").isin(*TOUCH_TYPES)).join(
        campaigns.where("channel is not null").select("campaign_id", "channel"), "campaign_id").select(
        "user_id", F.col("timestamp").alias("at"), F.lit(_TOUCH).alias("kind"), F.col("event_id").alias("id"),
        "channel")
    sales = conversions.where(timed).select(
        "user_id", F.col("timestamp").alias("at"), F.lit(_SALE), F.lit(""), F.lit(None).cast("string")).distinct()
    return touches.union(sales)


def journey_steps(campaigns: DataFrame, events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Each touch with the step that led to it and what came next.

    ``at`` and ``id`` are the touch's time and event;
    ``before`` is the channel of the journey's touch before, NULL at its start;
    ``end`` is ``converted`` or ``lost`` after a journey's last touch, else NULL;
    ``user_id`` and ``sale`` name the journey (``sale`` is NULL if none came).

    A long timeline is cut by the hour, and what happened just before and after an hour
    is added to it, so a placeholder customer with a large share of all events is
    spread over as many tasks as there are hours.
    """
    rows = cut_long_timelines(written(_timeline(campaigns, events, conversions), "timeline"), "at")
    row = F.struct("at", "kind", "id", "channel")
    hours = rows.where("hour is not null").groupBy("user_id", "hour").agg(
        F.min(row).alias("first"), F.max(row).alias("last"),
        F.min(F.when(F.col("kind") == _SALE, row)).alias("sale"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    later = by_hour.rowsBetween(1, Window.unboundedFollowing)
    around = hours.select(
        "user_id", "hour", F.lag("last").over(by_hour).alias("previous"), F.lead("first").over(by_hour).alias("next"),
        F.first("sale", ignorenulls=True).over(later).alias("sale"),
    ).select("user_id", "hour", F.explode(F.array("previous", "next", "sale")).alias("row")).where("row is not null")
    whole = rows.select("user_id", "hour", "at", "kind", "id", "channel", F.lit(True).alias("own")).union(
        around.select("user_id", "hour", "row.*", F.lit(False)).distinct())

    in_hour = Window.partitionBy("user_id", "hour").orderBy("at", "kind", "id")
    following = in_hour.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    after = F.lead("kind").over(in_hour)
    return whole.select(
        "user_id", "own", "kind", "at", "id", "channel", F.lag("channel").over(in_hour).alias("before"),
        F.when(after == _SALE, "converted").when(after.isNull(), "lost").alias("end"),
        F.first(F.when(F.col("kind") == _SALE, F.col("at")), ignorenulls=True).over(following).alias("sale"),
    ).where((F.col("kind") == _TOUCH) & F.col("own")).drop("own", "kind")


def _reach(steps: np.ndarray, converted: np.ndarray, removed: int | None = None) -> float:
    """The chance to convert from the start, which is the first state."""
    steps = steps.copy()
    if removed is not None:
        steps[:, removed] = 0
    return float(np.linalg.solve(np.eye(len(steps)) - steps, converted)[0])


def removal_effects(counts: dict[tuple[str | None, str], int], ends: dict[tuple[str, str], int],
                    journeys: dict[str, int]) -> list[tuple[str, int, float | None, float | None]]:
    """Solves the chain; ``counts`` has steps by (channel before, channel), ``ends`` by (channel, end)."""
    channels = sorted(journeys)
    place = {None: 0, **{channel: i for i, channel in enumerate(channels, 1)}}
    steps, converted = np.zeros((len(place), len(place))), np.zeros(len(place))
    leaving = np.zeros(len(place))
    for (before, channel), n in counts.items():
        steps[place[before], place[channel]] += n
        leaving[place[before]] += n
    for (channel, end), n in ends.items():
        converted[place[channel]] += n * (end == "converted")
        leaving[place[channel]] += n
    purchases = float(converted.sum())
    if not purchases:
        return [(channel, journeys[channel], None, None) for channel in channels]
    steps, converted = steps / leaving[:, None], converted / leaving
    chance = _reach(steps, converted)
    effects = [1 - _reach(steps, converted, place[channel]) / chance for channel in channels]
    return [(channel, journeys[channel], effect, purchases * effect / sum(effects))
            for channel, effect in zip(channels, effects)]


def channel_removal_effect(campaigns: DataFrame, events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Journeys per channel, its removal effect and the conversions credited to it.

    Only counts between channels reach the driver, which solves the chain.
    """
    steps = written(journey_steps(campaigns, events, conversions).drop("at", "id"), "journey-steps")
    counts = steps.groupBy("before", "channel").count().collect()
    ends = steps.where("end is not null").groupBy("channel", "end").count().collect()
    journeys = steps.select("channel", "user_id", "sale").distinct().groupBy("channel").count().collect()
    return steps.sparkSession.createDataFrame(removal_effects(
        {(r["before"], r["channel"]): r["count"] for r in counts},
        {(r["channel"], r["end"]): r["count"] for r in ends},
        {r["channel"]: r["count"] for r in journeys}), RESULT)
