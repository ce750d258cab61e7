"""What customers saw before they bought, and whether they came back.

All of these read staged records, so every event and conversion counts once,
in its current version.  Ids compare as exact text and need not exist among
the staged customers, products or campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from adpulse.functions.metrics import MONEY_TYPE, month_of, ratio
from adpulse.schemas import LOADED_AT
from adpulse.session import written

TOUCH_TYPES = ("impression", "click")
#: Rows from which on a customer's timeline is cut by the hour.
LONG_TIMELINE = 10_000


def campaign_reach(events: DataFrame) -> DataFrame:
    """Impressions, different viewers and viewers of no other campaign, per campaign.

    Events shrink to one row per viewer and campaign first, so a campaign with
    a large share of all events is spread over its viewers.
    """
    seen = (
        events.filter((F.col("event_type") == "impression")
                      & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "campaign_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    totals = seen.groupBy("campaign_id").agg(
        F.sum("views").alias("impressions"), F.count(F.lit(1)).alias("reach"))
    exclusive = (
        seen.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("campaigns"), F.min("campaign_id").alias("campaign_id"))
        .filter(F.col("campaigns") == 1)
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("exclusive_reach"))
    )
    return totals.join(exclusive, "campaign_id", "left").select(
        "campaign_id", "impressions", "reach", ratio("impressions", "reach").alias("frequency"),
        F.coalesce("exclusive_reach", F.lit(0).cast("bigint")).alias("exclusive_reach"))


def cohort_retention(conversions: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month who buy again in later months.

    A customer is reduced to one row per month before months are compared, so
    no customer brings more rows than there are months.
    """
    monthly = (
        conversions.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id", month_of("timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("bought"),
             F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("spent"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = ((F.year("month") - F.year("cohort_month")) * 12
                    + F.month("month") - F.month("cohort_month"))
    cells = monthly.groupBy("cohort_month", months_since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("bought").alias("conversions"),
        F.sum("spent").cast(DoubleType()).alias("revenue"))
    # Everyone buys in their first month, so its customers are the whole cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    return (
        cells.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month")))
        .select("cohort_month", "months_since", "cohort_size", "active_customers", "conversions",
                "revenue", ratio("active_customers", "cohort_size").alias("retention_rate"))
    )


def cut_long_timelines(rows: DataFrame, at: str) -> DataFrame:
    """Adds ``hour``: that of ``at`` for customers with very many rows, NULL for all others.

    Windows over ``user_id`` and ``hour`` then take most timelines whole, and spread
    those of placeholder customers over many tasks.  Only the ids of such customers are
    broadcast, one for every ``LONG_TIMELINE`` rows at most.
    """
    long = rows.groupBy("user_id").count().where(F.col("count") > LONG_TIMELINE).select(
        "user_id", F.lit(True).alias("_long"))
    # Text, since truncating a time would take the session's time zone into account.
    return rows.join(F.broadcast(long), "user_id", "left").withColumn(
        "hour", F.when(F.col("_long"), F.substring(F.col(at).cast("string"), 1, 13))).drop("_long")


_CARRIED, _TOUCH, _SALE = -1, 0, 1
_CREDITS = {"first_touch_conversions": "bigint", "first_touch_revenue": MONEY_TYPE,
            "last_touch_conversions": "bigint", "last_touch_revenue": MONEY_TYPE,
            "linear_conversions": "double", "linear_revenue": "double"}
# What a touch still needs from the hours after its own, and what a sale passes to the hours before.
_OPEN = {"touches": "bigint", "shares": "double", "share_revenue": "double"}


def _entry(campaign, **values) -> F.Column:
    """Credit of one campaign; what is not given is 0."""
    return F.struct(campaign.alias("campaign_id"), *[
        F.coalesce(values.get(name, F.lit(0)), F.lit(0)).cast(kind).alias(name)
        for name, kind in (_CREDITS | _OPEN).items()])


def _timeline(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Touches and conversions; conversions without a customer or a time too."""
    touches = events.filter(
        F.col("event_type").isin(*TOUCH_TYPES) & F.col("user_id").isNotNull()
        & F.col("campaign_id").isNotNull() & F.col("timestamp").isNotNull()
    ).select("user_id", "timestamp", F.lit(_TOUCH).alias("kind"), F.col("event_id").alias("id"),
             "campaign_id", F.lit(None).cast(MONEY_TYPE).alias("money"))
    sales = conversions.select(
        "user_id", "timestamp", F.lit(_SALE).alias("kind"), F.col("conversion_id").alias("id"),
        F.lit(None).cast("string").alias("campaign_id"),
        F.coalesce(F.col("revenue").cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)).alias("money"))
    return touches.unionByName(sales)


def _touches_before(timeline: DataFrame) -> DataFrame:
    """For each hour of a long timeline, the touches of all earlier hours, as one row at its start."""
    touch = F.when(F.col("kind") == _TOUCH, F.struct("timestamp", "id", "campaign_id"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return (
        timeline.filter(F.col("hour").isNotNull()).groupBy("user_id", "hour")
        .agg(F.count(touch).alias("n"), F.min(touch).alias("first"), F.max(touch).alias("last"))
        .select("user_id", "hour", F.lit(None).cast("timestamp_ntz").alias("timestamp"),
                F.lit(_CARRIED).alias("kind"), F.lit("").alias("id"), F.lit(None).cast(MONEY_TYPE).alias("money"),
                F.sum("n").over(earlier).alias("n"),
                F.min("first").over(earlier)["campaign_id"].alias("opening"),
                F.max("last").over(earlier)["campaign_id"].alias("closing"))
        .filter("n > 0")
    )


def _hourly_credits(timeline: DataFrame) -> DataFrame:
    """Credit per customer, hour and campaign, without equal shares of sales in later hours."""
    rows = timeline.select(
        "user_id", "hour", "timestamp", "kind", "id", "money", (F.col("kind") == _TOUCH).cast("bigint").alias("n"),
        F.col("campaign_id").alias("opening"), F.col("campaign_id").alias("closing"),
    ).unionByName(_touches_before(timeline))
    # A touch at the very moment of a conversion precedes it; carried touches, without a time, come first.
    hour = Window.partitionBy("user_id", "hour")
    so_far = hour.orderBy("timestamp", "kind", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_end = (hour.orderBy(F.desc("timestamp"), F.desc("kind"), F.desc("id"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    share = F.when((F.col("kind") == _SALE) & (F.col("touches") > 0), 1 / F.col("touches"))
    money, nobody, one = F.col("money"), F.lit(None).cast("string"), F.lit(1)
    seen = (
        rows.withColumn("touches", F.sum("n").over(so_far))
        .withColumn("first_campaign", F.first("opening", ignorenulls=True).over(so_far))
        .withColumn("last_campaign", F.last("closing", ignorenulls=True).over(so_far))
        .withColumn("share", share).withColumn("share_revenue", share * money.cast("double"))
        .withColumn("later_sales", F.sum("share").over(from_end))
        .withColumn("later_revenue", F.sum("share_revenue").over(from_end))
    )
    touched = F.array(_entry(F.col("opening"), touches=one, linear_conversions=F.col("later_sales"),
                             linear_revenue=F.col("later_revenue")))
    sold = F.array(_entry(F.col("first_campaign"), first_touch_conversions=one, first_touch_revenue=money),
                   _entry(F.col("last_campaign"), last_touch_conversions=one, last_touch_revenue=money),
                   _entry(nobody, shares=F.col("share"), share_revenue=F.col("share_revenue")))
    return seen.select("user_id", "hour", F.inline(
        F.when(F.col("kind") == _TOUCH, touched)
        .when((F.col("kind") == _SALE) & (F.col("touches") > 0), sold)
        .when(F.col("kind") == _SALE, F.array(_uncredited())))
    ).groupBy("user_id", "hour", "campaign_id").agg(*[F.sum(name).alias(name) for name in _CREDITS | _OPEN])


def _uncredited() -> F.Column:
    one, money = F.lit(1), F.col("money")
    return _entry(F.lit(None).cast("string"), first_touch_conversions=one, first_touch_revenue=money,
                  last_touch_conversions=one, last_touch_revenue=money, linear_conversions=one, linear_revenue=money)


def touch_attribution(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """First-touch, last-touch and equal-share credit of campaigns for conversions.

    Touches and conversions of a customer form one timeline, and running
    windows find the first touch, the last one and their number at every
    conversion.  For equal shares a touch needs the sum of ``1 / touches`` over
    the conversions after it, which is a running sum from the end.  So the work
    grows with the events and conversions, never with their pairs.

    Long timelines are cut by the hour.  Each hour gets the touches before it as one row,
    and the shares of sales after it as one sum, so a placeholder customer with a
    large share of all events is spread over as many tasks as there are hours.
    """
    timeline = written(_timeline(events, conversions), "touches")
    datable = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    cut = cut_long_timelines(timeline.filter(datable), "timestamp")
    whole = _hourly_credits(cut.filter(F.col("hour").isNull())).select("campaign_id", *_CREDITS)
    hourly = written(_hourly_credits(cut.filter(F.col("hour").isNotNull())), "touch-credits")
    later = Window.partitionBy("user_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    after = written(
        hourly.groupBy("user_id", "hour").agg(F.sum("shares").alias("s"), F.sum("share_revenue").alias("r"))
        .select("user_id", "hour", F.sum("s").over(later).alias("later_sales"), F.sum("r").over(later).alias("later_revenue"))
        .filter("later_sales > 0"), "later-sales")
    credits = hourly.join(after, ["user_id", "hour"], "left").select("campaign_id", *[
        (F.col(name) + F.col("touches") * F.coalesce(f"later_{what}", F.lit(0.0))).alias(name) if what else F.col(name)
        for name in _CREDITS
        for what in [{"linear_conversions": "sales", "linear_revenue": "revenue"}.get(name)]])
    undated = timeline.filter(~datable).select(F.inline(F.array(_uncredited()))).select("campaign_id", *_CREDITS)
    return (
        whole.unionByName(credits).unionByName(undated).groupBy("campaign_id").agg(*[F.sum(name).alias(name) for name in _CREDITS])
        .filter((F.col("first_touch_conversions") > 0) | (F.col("linear_conversions") > 0))
        .select("campaign_id", *[F.col(name).cast("double").alias(name) if name.endswith("revenue") else F.col(name)
                                 for name in _CREDITS])
    )


def _validity(versions: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Versions of a key with the time each one holds from and until.

    The first version also holds before it was loaded and the last one has no
    end.  Versions loaded at the same time compete as in staging.
    """
    others = [c for c in versions.columns if c not in (key, LOADED_AT)]
    by_load = Window.partitionBy(key).orderBy(LOADED_AT)
    return (
        versions.filter(F.col(key).isNotNull())
        .groupBy(key, LOADED_AT).agg(F.max(F.struct(*others)).alias("_v"))
        .select(F.col(key).alias(f"_{key}"),
                *[F.col(f"_v.{c}").alias(name) for c, name in columns.items()],
                F.when(F.lag(LOADED_AT).over(by_load).isNotNull(), F.col(LOADED_AT)).alias("_from"),
                F.lead(LOADED_AT).over(by_load).alias("_until"))
    )


def sales_as_of_purchase(conversions: DataFrame, users: DataFrame, products: DataFrame,
                         campaigns: DataFrame) -> DataFrame:
    """Staged conversions with the attributes that held when they were made.

    ``users``, ``products`` and ``campaigns`` are the raw logs of versions.  A
    conversion without a time takes the newest version of each.
    """
    sales = conversions
    for versions, key, columns in (
            (users, "user_id", {"segment": "segment"}),
            (products, "product_id", {"category": "category", "price": "list_price"}),
            (campaigns, "campaign_id", {"channel": "channel"})):
        held = _validity(versions, key, columns)
        at = F.col("timestamp")
        matches = ((F.col(key) == F.col(f"_{key}"))
                   & (F.col("_from").isNull() | at.isNull() | (at >= F.col("_from")))
                   & (F.col("_until").isNull() | (at < F.col("_until"))))
        sales = sales.join(held, matches, "left").drop(f"_{key}", "_from", "_until")
    return sales.select("conversion_id", "timestamp", "user_id", "segment", "product_id",
                        "category", "list_price", "campaign_id", "channel", "revenue")
