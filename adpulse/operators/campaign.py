"""Campaign-day fact and the marketing metrics built on it.

Every operator aggregates before it joins: ad events and conversions are
reduced to one row per campaign and day (partial aggregation on the map side,
so a campaign holding a large share of events costs no more than any other),
and only those small rows meet the campaign dimension.  Joins carry no
broadcast hint; adaptive execution broadcasts a side once its measured size is
under the threshold and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.functions.metrics import (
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
)
from adpulse.schemas import LOADED_AT

FACT_COLUMNS = ["campaign_id", "date", "impressions", "clicks", "conversions", "revenue", LOADED_AT]


def daily_event_counts(events: DataFrame) -> DataFrame:
    """All events, impressions and clicks per campaign and calendar day.

    Event types are matched as exact text, so case or space variants count
    only towards ``total_events``.
    """
    return (
        events.groupBy("campaign_id", event_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(F.col("event_type") == F.lit("impression")).alias("impressions"),
            F.count_if(F.col("event_type") == F.lit("click")).alias("clicks"),
            latest_load(),
        )
    )


def daily_conversion_totals(conversions: DataFrame) -> DataFrame:
    """Conversions and revenue per credited campaign and calendar day."""
    return (
        conversions.groupBy("campaign_id", event_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            money_sum("revenue").alias("revenue"),
            latest_load(),
        )
    )


def campaign_daily_performance(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """The campaign-day fact.

    One row per campaign-day that has at least one ad event.  Conversions join
    on the same campaign and date; those without ad activity that day, or
    without campaign, are left out here (product metrics keep them).
    """
    ev = daily_event_counts(events).alias("e")
    cv = (
        daily_conversion_totals(
            conversions.filter(F.col("campaign_id").isNotNull() & F.col("timestamp").isNotNull()))
        .alias("c")
    )
    return ev.join(cv, on=["campaign_id", "date"], how="left").select(
        "campaign_id",
        "date",
        F.col("e.impressions").alias("impressions"),
        F.col("e.clicks").alias("clicks"),
        F.coalesce(F.col("c.conversions"), F.lit(0).cast("bigint")).alias("conversions"),
        F.coalesce(F.col("c.revenue"), F.lit(0.0)).alias("revenue"),
        greatest_load(F.col(f"e.{LOADED_AT}"), F.col(f"c.{LOADED_AT}")).alias(LOADED_AT),
    )


def campaign_platform(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Staged campaigns with the platform most of their ad events ran on.

    Platforms compare as exact text; a tie goes to the smallest value; a
    campaign without any event platform gets NULL.
    """
    per_platform = (
        events.filter(F.col("campaign_id").isNotNull() & F.col("platform").isNotNull())
        .groupBy("campaign_id", "platform")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _with_top_platform(campaigns, per_platform)


def daily_platform_counts(events: DataFrame) -> DataFrame:
    """Ad events per campaign, day and platform, for events with both set.

    Kept per day so that an incremental refresh recomputes only the days that
    changed; summing it over days gives what ``campaign_platform`` counts.
    """
    return (
        events.filter(F.col("campaign_id").isNotNull() & F.col("platform").isNotNull())
        .groupBy("campaign_id", event_date("timestamp").alias("date"), "platform")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("campaign_id", "platform", "n", "date")
    )


def campaign_platform_from_counts(campaigns: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """``campaign_platform`` from stored per-day platform counts."""
    per_platform = daily_counts.groupBy("campaign_id", "platform").agg(
        F.sum("n").cast("bigint").alias("n"))
    return _with_top_platform(campaigns, per_platform)


def _with_top_platform(campaigns: DataFrame, per_platform: DataFrame) -> DataFrame:
    """Attach each campaign's most counted platform (ties to the smallest)."""
    pick = Window.partitionBy("campaign_id").orderBy(F.col("n").desc(), F.col("platform").asc())
    top = (
        per_platform.withColumn("_rank", F.row_number().over(pick))
        .filter(F.col("_rank") == 1)
        .select("campaign_id", "platform")
    )
    return campaigns.join(top, on="campaign_id", how="left").select(*campaigns.columns, "platform")


def _matched(perf: DataFrame, dims: DataFrame, *cols: str) -> DataFrame:
    """Fact rows of known campaigns, with the requested campaign attributes."""
    return perf.join(dims.select("campaign_id", *cols), on="campaign_id", how="inner")


def channel_performance(campaigns: DataFrame, perf: DataFrame) -> DataFrame:
    """Totals and conversion rate per marketing channel."""
    return (
        _matched(perf, campaigns, "channel")
        .groupBy("channel")
        .agg(*totals(), latest_load())
        .select("channel", "impressions", "clicks", "conversions", "revenue",
                ratio("conversions", "clicks").alias("conversion_rate"), LOADED_AT)
    )


def platform_performance(campaigns_with_platform: DataFrame, perf: DataFrame) -> DataFrame:
    """Totals and four ratios per campaign platform."""
    return (
        _matched(perf, campaigns_with_platform, "platform")
        .groupBy("platform")
        .agg(*totals(), latest_load())
        .select("platform", "impressions", "clicks", "conversions", "revenue",
                ratio("clicks", "impressions").alias("click_through_rate"),
                ratio("conversions", "clicks").alias("conversion_rate"),
                ratio("revenue", "conversions").alias("average_order_value"),
                ratio("revenue", "clicks").alias("revenue_per_click"),
                LOADED_AT)
    )


def campaign_insights(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign-day rows with name, channel and four rounded KPIs.

    ``ctr`` and ``conversion_rate`` are percentages; the money KPIs are per
    conversion and per impression.  Unknown campaigns keep their rows.
    """
    dims = campaigns.select("campaign_id", F.col("name").alias("campaign_name"), "channel")
    return perf.join(dims, on="campaign_id", how="left").select(
        "campaign_id", "campaign_name", "channel", "date",
        "impressions", "clicks", "conversions", "revenue",
        round_half_away(ratio("clicks", "impressions", scale=100)).alias("ctr"),
        round_half_away(ratio("conversions", "clicks", scale=100)).alias("conversion_rate"),
        round_half_away(ratio("revenue", "conversions")).alias("revenue_per_conversion"),
        round_half_away(ratio("revenue", "impressions")).alias("revenue_per_impression"),
        LOADED_AT,
    )


def campaign_summary(campaigns_with_platform: DataFrame, perf: DataFrame) -> DataFrame:
    """Lifetime totals and five ratios per campaign; idle campaigns get NULLs."""
    lifetime = perf.groupBy("campaign_id").agg(*totals("total_"), latest_load())
    return (
        campaigns_with_platform.select(
            "campaign_id", F.col("name").alias("campaign_name"), "channel", "platform",
            "start_date", "end_date")
        .join(lifetime, on="campaign_id", how="left")
        .select(
            "campaign_id", "campaign_name", "channel", "platform", "start_date", "end_date",
            "total_impressions", "total_clicks", "total_conversions", "total_revenue",
            ratio("total_clicks", "total_impressions").alias("ctr"),
            ratio("total_conversions", "total_clicks").alias("conversion_rate"),
            ratio("total_revenue", "total_conversions").alias("average_order_value"),
            ratio("total_revenue", "total_clicks").alias("revenue_per_click"),
            ratio("total_revenue", "total_impressions", scale=1000).alias("rpm"),
            LOADED_AT,
        )
    )


def channel_monthly(campaigns: DataFrame, perf: DataFrame) -> DataFrame:
    """Totals and four ratios per channel and calendar month."""
    return (
        _matched(perf, campaigns, "channel")
        .groupBy("channel", month_of("date").alias("month"))
        .agg(*totals("monthly_"), latest_load())
        .select("channel", "month",
                "monthly_impressions", "monthly_clicks", "monthly_conversions", "monthly_revenue",
                ratio("monthly_clicks", "monthly_impressions").alias("monthly_ctr"),
                ratio("monthly_conversions", "monthly_clicks").alias("monthly_conversion_rate"),
                ratio("monthly_revenue", "monthly_conversions").alias("monthly_aov"),
                ratio("monthly_revenue", "monthly_clicks").alias("monthly_rpc"),
                LOADED_AT)
    )


CHANNEL_MONTH_FIELDS = ("month", "monthly_impressions", "monthly_clicks", "monthly_conversions",
                        "monthly_revenue", "monthly_ctr", "monthly_conversion_rate", "monthly_aov",
                        "monthly_rpc")
CHANNEL_MONTH_DDL = ("struct<month:date,monthly_impressions:bigint,monthly_clicks:bigint,"
                     "monthly_conversions:bigint,monthly_revenue:double,monthly_ctr:double,"
                     "monthly_conversion_rate:double,monthly_aov:double,monthly_rpc:double>")


def _overall(prefix_totals: DataFrame, key: str) -> DataFrame:
    return prefix_totals.select(
        key, "total_impressions", "total_clicks", "total_conversions", "total_revenue",
        ratio("total_clicks", "total_impressions").alias("overall_ctr"),
        ratio("total_conversions", "total_clicks").alias("overall_conversion_rate"),
        ratio("total_revenue", "total_clicks").alias("overall_revenue_per_click"),
        ratio("total_revenue", "total_impressions", scale=1000).alias("overall_rpm"),
        LOADED_AT,
    )


def _nest(children: DataFrame, key: str, fields, name: str) -> DataFrame:
    """One row per non-NULL parent key holding its children sorted by first field.

    Children are already aggregated (a handful of months or channels per
    parent), so each collected array is small and bounded.
    """
    return (
        children.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(nest_sorted(*fields, name=name))
    )


def channel_metrics(campaigns: DataFrame, perf: DataFrame) -> DataFrame:
    """Channel totals and ratios with the channel's months nested in order."""
    matched = _matched(perf, campaigns, "channel")
    overall = _overall(matched.groupBy("channel").agg(*totals("total_"), latest_load()), "channel")
    months = _nest(channel_monthly(campaigns, perf), "channel", CHANNEL_MONTH_FIELDS,
                   "monthly_metrics")
    return (
        overall.join(months, on="channel", how="left")
        .select(
            *[c for c in overall.columns if c != LOADED_AT],
            empty_if_null("monthly_metrics", CHANNEL_MONTH_DDL).alias("monthly_metrics"),
            LOADED_AT,
        )
    )


def platform_monthly(campaigns_with_platform: DataFrame, perf: DataFrame) -> DataFrame:
    """Totals and three ratios per campaign platform and calendar month."""
    return (
        _matched(perf, campaigns_with_platform, "platform")
        .groupBy("platform", month_of("date").alias("month"))
        .agg(*totals("monthly_"), latest_load())
        .select("platform", "month",
                "monthly_impressions", "monthly_clicks", "monthly_conversions", "monthly_revenue",
                ratio("monthly_clicks", "monthly_impressions").alias("monthly_ctr"),
                ratio("monthly_conversions", "monthly_clicks").alias("monthly_conversion_rate"),
                ratio("monthly_revenue", "monthly_clicks").alias("monthly_rpc"),
                LOADED_AT)
    )


def platform_by_channel(campaigns_with_platform: DataFrame, perf: DataFrame) -> DataFrame:
    """Totals and three ratios per campaign platform and channel."""
    return (
        _matched(perf, campaigns_with_platform, "platform", "channel")
        .groupBy("platform", "channel")
        .agg(*totals(), latest_load())
        .select("platform", "channel", "impressions", "clicks", "conversions", "revenue",
                ratio("clicks", "impressions").alias("ctr"),
                ratio("conversions", "clicks").alias("conversion_rate"),
                ratio("revenue", "clicks").alias("revenue_per_click"),
                LOADED_AT)
    )


PLATFORM_CHANNEL_FIELDS = ("channel", "impressions", "clicks", "conversions", "revenue", "ctr",
                           "conversion_rate", "revenue_per_click")
PLATFORM_CHANNEL_DDL = ("struct<channel:string,impressions:bigint,clicks:bigint,conversions:bigint,"
                        "revenue:double,ctr:double,conversion_rate:double,revenue_per_click:double>")
PLATFORM_MONTH_FIELDS = ("month", "monthly_impressions", "monthly_clicks", "monthly_conversions",
                         "monthly_revenue", "monthly_ctr", "monthly_conversion_rate", "monthly_rpc")
PLATFORM_MONTH_DDL = ("struct<month:date,monthly_impressions:bigint,monthly_clicks:bigint,"
                      "monthly_conversions:bigint,monthly_revenue:double,monthly_ctr:double,"
                      "monthly_conversion_rate:double,monthly_rpc:double>")


def platform_metrics(campaigns_with_platform: DataFrame, perf: DataFrame) -> DataFrame:
    """Platform totals and ratios with channel and monthly breakdowns nested."""
    matched = _matched(perf, campaigns_with_platform, "platform")
    overall = _overall(matched.groupBy("platform").agg(*totals("total_"), latest_load()),
                       "platform")
    channels = _nest(platform_by_channel(campaigns_with_platform, perf), "platform",
                     PLATFORM_CHANNEL_FIELDS, "channel_metrics")
    months = _nest(platform_monthly(campaigns_with_platform, perf), "platform",
                   PLATFORM_MONTH_FIELDS, "monthly_metrics")
    return (
        overall.join(channels, on="platform", how="left")
        .join(months, on="platform", how="left")
        .select(
            *[c for c in overall.columns if c != LOADED_AT],
            empty_if_null("channel_metrics", PLATFORM_CHANNEL_DDL).alias("channel_metrics"),
            empty_if_null("monthly_metrics", PLATFORM_MONTH_DDL).alias("monthly_metrics"),
            LOADED_AT,
        )
    )


def _funnel_rates(df: DataFrame) -> DataFrame:
    return df.select(
        "segment", "impressions", "clicks", "conversions", "revenue",
        ratio("clicks", "impressions").alias("impression_to_click_rate"),
        ratio("conversions", "clicks").alias("click_to_conversion_rate"),
        ratio("conversions", "impressions").alias("impression_to_conversion_rate"),
        LOADED_AT,
    )


def conversion_funnel(perf: DataFrame, campaigns_with_platform: DataFrame) -> DataFrame:
    """Impression to click to conversion: overall, per channel, per platform.

    The fact is first reduced to one row per campaign; the three branches then
    re-aggregate that small result instead of scanning the fact three times.
    """
    per_campaign = perf.groupBy("campaign_id").agg(*totals(), latest_load())
    overall = per_campaign.agg(*totals(), latest_load()).select(
        F.lit("All Campaigns").alias("segment"), "*")
    matched = _matched(per_campaign, campaigns_with_platform, "channel", "platform")
    by_channel = matched.groupBy("channel").agg(*totals(), latest_load()).select(
        F.concat(F.lit("Channel: "), F.col("channel")).alias("segment"),
        "impressions", "clicks", "conversions", "revenue", LOADED_AT)
    by_platform = matched.groupBy("platform").agg(*totals(), latest_load()).select(
        F.concat(F.lit("Platform: "), F.col("platform")).alias("segment"),
        "impressions", "clicks", "conversions", "revenue", LOADED_AT)
    return _funnel_rates(overall.unionByName(by_channel).unionByName(by_platform))

