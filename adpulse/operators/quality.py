"""Data-quality checks over the raw and staged tables.

They answer the questions the metric tables raise: which conversions the
campaign-day fact leaves out and why, whether marketing and product revenue
agree per campaign, which references point nowhere, how late data arrives and
which load batches were appended twice.  Each is a set of aggregations and
anti/semi joins; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import MONEY_TYPE, event_date
from adpulse.schemas import DATASETS, LOADED_AT, key_of


def dropped_conversions(conversions: DataFrame, events: DataFrame) -> DataFrame:
    """Staged conversions that the campaign-day fact does not count, with the reason."""
    active_days = (
        events.filter(F.col("campaign_id").isNotNull())
        .select("campaign_id", event_date("timestamp").alias("date"))
        .filter(F.col("date").isNotNull())
        .distinct()
    )
    dated = conversions.withColumn("date", event_date("timestamp"))
    no_event = (
        dated.filter(F.col("campaign_id").isNotNull() & F.col("date").isNotNull())
        .join(active_days, on=["campaign_id", "date"], how="left_anti")
        .withColumn("reason", F.lit("no_ad_event_that_day"))
    )
    no_campaign = dated.filter(F.col("campaign_id").isNull()).withColumn(
        "reason", F.lit("no_campaign"))
    no_date = dated.filter(F.col("campaign_id").isNotNull() & F.col("date").isNull()).withColumn(
        "reason", F.lit("no_date"))
    return (
        no_campaign.unionByName(no_date).unionByName(no_event)
        .select(*conversions.columns, "reason")
    )


def revenue_reconciliation(perf: DataFrame, conversions: DataFrame) -> DataFrame:
    """Fact conversions and revenue per campaign against all staged conversions."""
    fact = (
        perf.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.sum("conversions").cast("bigint").alias("fact_conversions"),
             F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("_fact_revenue"))
    )
    staged = (
        conversions.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("staged_conversions"),
             F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("_staged_revenue"))
    )
    zero = F.lit(0).cast(MONEY_TYPE)
    return fact.join(staged, on="campaign_id", how="full").select(
        "campaign_id",
        F.coalesce("fact_conversions", F.lit(0).cast("bigint")).alias("fact_conversions"),
        F.coalesce("_fact_revenue", zero).cast("double").alias("fact_revenue"),
        F.coalesce("staged_conversions", F.lit(0).cast("bigint")).alias("staged_conversions"),
        F.coalesce("_staged_revenue", zero).cast("double").alias("staged_revenue"),
    )


# Checked references: (fact dataset, column, referenced dataset).
REFERENCES = (
    ("ad_events", "user_id", "users"),
    ("ad_events", "campaign_id", "campaigns"),
    ("conversions", "user_id", "users"),
    ("conversions", "product_id", "products"),
    ("conversions", "campaign_id", "campaigns"),
)


def orphan_references(staged: dict[str, DataFrame]) -> DataFrame:
    """References from staged facts to keys that staging does not hold.

    Each reference column is first reduced to one row per distinct value with
    its row count, and only then anti-joined to the referenced keys.
    """
    out = None
    for dataset, column, target in REFERENCES:
        counts = (
            staged[dataset].filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("referenced_id"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        keys = staged[target].select(F.col(key_of(target)).alias("referenced_id"))
        part = counts.join(keys, on="referenced_id", how="left_anti").select(
            F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"),
            "referenced_id", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def late_arrivals(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per dataset and event date: staged rows, rows loaded after that day, worst delay."""
    def per_day(df: DataFrame, name: str) -> DataFrame:
        dated = df.filter(F.col("timestamp").isNotNull()).select(
            event_date("timestamp").alias("date"), "timestamp", LOADED_AT)
        delay_hours = (F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col(LOADED_AT))
                       / F.lit(3_600_000_000.0))
        return dated.groupBy("date").agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(F.to_date(F.col(LOADED_AT)) > F.col("date")).alias("late_rows"),
            F.max(delay_hours).alias("max_delay_hours"),
        ).select(F.lit(name).alias("dataset"), "date", "staged_rows", "late_rows",
                 "max_delay_hours")

    return per_day(events, "ad_events").unionByName(per_day(conversions, "conversions"))


def duplicate_loads(raws: dict[str, DataFrame]) -> DataFrame:
    """Load batches of the raw tables in which some row occurs more than once.

    Rows are first grouped on all their columns (NULL equal to NULL), which
    gives each distinct row with its multiplicity; batches are then summed.
    """
    out = None
    for name in DATASETS:
        raw = raws[name]
        distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        part = (
            distinct_rows.groupBy(F.col(LOADED_AT).alias("loaded_at"))
            .agg(F.sum("_copies").cast("bigint").alias("batch_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("batch_rows") > F.col("distinct_rows"))
            .select(F.lit(name).alias("dataset"), "loaded_at", "batch_rows", "distinct_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def campaign_flight_activity(campaigns: DataFrame, events: DataFrame,
                             conversions: DataFrame) -> DataFrame:
    """Activity of each staged campaign inside and outside its flight dates.

    The flight runs from ``start_date`` to ``end_date`` inclusive; a NULL bound
    is open.  Events and conversions are first reduced to one row per campaign
    and day, so the comparison with the dates runs on small rows.  Rows
    without a date count nowhere; an idle campaign gets zeros.
    """
    ev = (events.groupBy("campaign_id", event_date("timestamp").alias("date"))
          .agg(F.count(F.lit(1)).alias("_events"),
               F.lit(0).cast("bigint").alias("_conversions"),
               F.lit(None).cast(MONEY_TYPE).alias("_revenue")))
    cv = (conversions.groupBy("campaign_id", event_date("timestamp").alias("date"))
          .agg(F.lit(0).cast("bigint").alias("_events"),
               F.count(F.lit(1)).alias("_conversions"),
               F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("_revenue")))
    days = ev.unionByName(cv).filter(F.col("date").isNotNull())
    dims = campaigns.select("campaign_id", "name", "start_date", "end_date")
    before = F.col("start_date").isNotNull() & (F.col("date") < F.col("start_date"))
    after = (F.col("end_date").isNotNull() & (F.col("date") > F.col("end_date"))
             & ~F.coalesce(before, F.lit(False)))
    inside = ~F.coalesce(before, F.lit(False)) & ~F.coalesce(after, F.lit(False))
    zero = F.lit(0).cast("bigint")

    def total(cond, column):
        return F.coalesce(F.sum(F.when(cond, F.col(column))), zero)

    per_campaign = days.join(dims, on="campaign_id", how="inner").groupBy("campaign_id").agg(
        total(inside, "_events").cast("bigint").alias("events_in_flight"),
        total(before, "_events").cast("bigint").alias("events_before_start"),
        total(after, "_events").cast("bigint").alias("events_after_end"),
        total(inside, "_conversions").cast("bigint").alias("conversions_in_flight"),
        total(~inside, "_conversions").cast("bigint").alias("conversions_outside_flight"),
        F.coalesce(F.sum(F.when(~inside, F.col("_revenue"))), F.lit(0).cast(MONEY_TYPE))
        .cast("double").alias("revenue_outside_flight"),
    )
    counts = [c for c in per_campaign.columns if c != "campaign_id"]
    return dims.join(per_campaign, on="campaign_id", how="left").select(
        "campaign_id", "name", "start_date", "end_date",
        *[F.coalesce(F.col(c), F.lit(0).cast("double" if c.startswith("revenue") else "bigint"))
          .alias(c) for c in counts])
