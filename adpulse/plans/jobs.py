"""Ready-to-run jobs over a folder of dataset tables.

Each job takes a Spark session and a folder holding one Parquet table per
dataset (``users.parquet``, ``products.parquet``, ``campaigns.parquet``,
``ad_events.parquet``, ``conversions.parquet``, ``load_markers.parquet``) and
returns a DataFrame.  Raw tables are read with their fixed schemas and staged
in the same plan; jobs whose result is a stored table write it to a fresh
warehouse under the cluster's shared folder and return it read back by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import (
    baskets,
    campaign,
    customers,
    history,
    identity,
    journeys,
    paths,
    products,
    propensity,
    quality,
    removal,
    timeseries,
)
from adpulse.operators.staging import all_key_violations, stage
from adpulse.plans import models
from adpulse.plans.staged_store import store_staged
from adpulse.schemas import DATASETS, LOAD_MARKER_SCHEMA, key_of, raw_schema
from adpulse.sources.catalog import (
    HISTORY,
    MARTS_MARKETING,
    MARTS_PRODUCT,
    RAW,
    WAREHOUSE,
    Warehouse,
    materialize,
)
from adpulse.sources.datasets import land_batches as land_dataset
from adpulse.sources.datasets import latest_batch, read_dataset as read_fixed
from adpulse.sources.markers import read_load_marker as parse_markers
from adpulse.session import join_path, new_run_dir


def table_path(folder: str, dataset: str) -> str:
    return join_path(folder, f"{dataset}.parquet")


def raw(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """A raw table of the folder, read with its fixed schema."""
    return read_fixed(spark, table_path(folder, dataset), dataset)


def staged(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Current records of a dataset of the folder."""
    return stage(raw(spark, folder, dataset), dataset)


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse of its own: fresh folder, catalog databases named after it."""
    root = new_run_dir(spark, "warehouse")
    return Warehouse(spark, root, prefix=root.rsplit("/", 1)[-1].replace("-", "_") + "_")


class _Inputs:
    """Staged inputs of one job, built lazily from the folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getattr__(self, dataset: str) -> DataFrame:
        if dataset not in DATASETS:
            raise AttributeError(dataset)
        return staged(self.spark, self.folder, dataset)

    @property
    def perf(self) -> DataFrame:
        return campaign.campaign_daily_performance(self.ad_events, self.conversions)

    @property
    def with_platform(self) -> DataFrame:
        return campaign.campaign_platform(self.campaigns, self.ad_events)

    @property
    def product_perf(self) -> DataFrame:
        return products.product_performance(self.products, self.conversions)

    @property
    def daily(self) -> DataFrame:
        return timeseries.daily_metrics(self.perf)


# ------------------------------------------------------------ staging

def _stage_and_store(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return store_staged(fresh_warehouse(spark), staged(spark, folder, dataset), dataset)


def stg_users(spark, folder):
    return _stage_and_store(spark, folder, "users")


def stg_products(spark, folder):
    return _stage_and_store(spark, folder, "products")


def stg_campaigns(spark, folder):
    return _stage_and_store(spark, folder, "campaigns")


def stg_ad_events(spark, folder):
    return _stage_and_store(spark, folder, "ad_events")


def stg_conversions(spark, folder):
    return _stage_and_store(spark, folder, "conversions")


# ------------------------------------------------------------ marketing

def daily_event_counts(spark, folder):
    return campaign.daily_event_counts(_Inputs(spark, folder).ad_events)


def daily_conversion_totals(spark, folder):
    return campaign.daily_conversion_totals(_Inputs(spark, folder).conversions)


def campaign_daily_performance(spark, folder):
    wh = fresh_warehouse(spark)
    return wh.replace(_Inputs(spark, folder).perf.select(*campaign.FACT_COLUMNS), WAREHOUSE,
                      models.FACT, partition_by=["date"])


def channel_performance(spark, folder):
    i = _Inputs(spark, folder)
    return campaign.channel_performance(i.campaigns, i.perf)


def campaign_platform(spark, folder):
    return _Inputs(spark, folder).with_platform


def platform_performance(spark, folder):
    i = _Inputs(spark, folder)
    return campaign.platform_performance(i.with_platform, i.perf)


def campaign_insights(spark, folder):
    i = _Inputs(spark, folder)
    return fresh_warehouse(spark).replace(campaign.campaign_insights(i.perf, i.campaigns),
                                          MARTS_MARKETING, "campaign_insights")


def campaign_summary(spark, folder):
    i = _Inputs(spark, folder)
    return fresh_warehouse(spark).replace(campaign.campaign_summary(i.with_platform, i.perf),
                                          MARTS_MARKETING, "campaign_summary")


def channel_monthly(spark, folder):
    i = _Inputs(spark, folder)
    return campaign.channel_monthly(i.campaigns, i.perf)


def channel_metrics(spark, folder):
    i = _Inputs(spark, folder)
    return fresh_warehouse(spark).replace(campaign.channel_metrics(i.campaigns, i.perf),
                                          MARTS_MARKETING, "channel_metrics")


def platform_monthly(spark, folder):
    i = _Inputs(spark, folder)
    return campaign.platform_monthly(i.with_platform, i.perf)


def platform_by_channel(spark, folder):
    i = _Inputs(spark, folder)
    return campaign.platform_by_channel(i.with_platform, i.perf)


def platform_metrics(spark, folder):
    i = _Inputs(spark, folder)
    return fresh_warehouse(spark).replace(campaign.platform_metrics(i.with_platform, i.perf),
                                          MARTS_MARKETING, "platform_metrics")


def conversion_funnel(spark, folder):
    i = _Inputs(spark, folder)
    return fresh_warehouse(spark).replace(campaign.conversion_funnel(i.perf, i.with_platform),
                                          MARTS_MARKETING, "conversion_funnel")


# ------------------------------------------------------------ time series

def daily_metrics(spark, folder):
    return _Inputs(spark, folder).daily


def weekly_metrics(spark, folder):
    return timeseries.weekly_metrics(_Inputs(spark, folder).daily)


def monthly_metrics(spark, folder):
    return timeseries.monthly_metrics(_Inputs(spark, folder).daily)


def moving_averages(spark, folder):
    return timeseries.moving_averages(_Inputs(spark, folder).daily)


def time_series(spark, folder):
    stored = fresh_warehouse(spark).replace(timeseries.time_series(_Inputs(spark, folder).perf),
                                            MARTS_MARKETING, "time_series")
    return stored.orderBy(F.col("date").asc_nulls_last())


# ------------------------------------------------------------ products

def product_performance(spark, folder):
    return _Inputs(spark, folder).product_perf


def product_monthly_sales(spark, folder):
    i = _Inputs(spark, folder)
    return products.product_monthly_sales(i.products, i.conversions)


def product_channel_sales(spark, folder):
    i = _Inputs(spark, folder)
    return products.product_channel_sales(i.products, i.conversions, i.campaigns)


def product_platform_sales(spark, folder):
    i = _Inputs(spark, folder)
    return products.product_platform_sales(i.products, i.conversions, i.with_platform)


def product_sales(spark, folder):
    i = _Inputs(spark, folder)
    stored = fresh_warehouse(spark).replace(
        products.product_sales(i.products, i.conversions, i.with_platform),
        MARTS_PRODUCT, "product_sales")
    return stored.orderBy(F.col("total_revenue").desc_nulls_last())


def category_summary(spark, folder):
    return products.category_summary(_Inputs(spark, folder).product_perf)


def category_monthly(spark, folder):
    i = _Inputs(spark, folder)
    return products.category_monthly(i.products, i.conversions)


def category_by_channel(spark, folder):
    i = _Inputs(spark, folder)
    return products.category_by_channel(i.products, i.conversions, i.campaigns)


def top_products(spark, folder):
    return products.top_products(_Inputs(spark, folder).product_perf)


def category_performance(spark, folder):
    i = _Inputs(spark, folder)
    stored = fresh_warehouse(spark).replace(
        products.category_performance(i.products, i.conversions, i.campaigns),
        MARTS_PRODUCT, "category_performance")
    return stored.orderBy(F.col("total_revenue").desc_nulls_last())


# ------------------------------------------------------------ data quality

def revenue_reconciliation(spark, folder):
    i = _Inputs(spark, folder)
    return quality.revenue_reconciliation(i.perf, i.conversions)


def dropped_conversions(spark, folder):
    i = _Inputs(spark, folder)
    return quality.dropped_conversions(i.conversions, i.ad_events)


def orphan_references(spark, folder):
    i = _Inputs(spark, folder)
    return quality.orphan_references({d: getattr(i, d) for d in DATASETS})


def late_arrivals(spark, folder):
    i = _Inputs(spark, folder)
    return quality.late_arrivals(i.ad_events, i.conversions)


def campaign_flight_activity(spark, folder):
    """Ad activity inside and outside each campaign's flight dates."""
    i = _Inputs(spark, folder)
    return quality.campaign_flight_activity(i.campaigns, i.ad_events, i.conversions)


def segment_sales(spark, folder):
    """Customers, buyers, conversions and revenue per customer segment."""
    i = _Inputs(spark, folder)
    return customers.segment_sales(i.users, i.conversions)


def campaign_reach(spark, folder):
    """People each campaign reached, how often, and how many saw no other campaign."""
    return journeys.campaign_reach(_Inputs(spark, folder).ad_events)


def cohort_retention(spark, folder):
    """Buyers of each first-purchase month who came back, and what they spent."""
    return journeys.cohort_retention(_Inputs(spark, folder).conversions)


def touch_attribution(spark, folder):
    """First-touch, last-touch and equal-share credit per campaign."""
    i = _Inputs(spark, folder)
    return journeys.touch_attribution(i.ad_events, i.conversions)


def sales_as_of_purchase(spark, folder):
    """Sales with the customer, product and campaign as they stood at purchase time."""
    return journeys.sales_as_of_purchase(
        staged(spark, folder, "conversions"),
        *[raw(spark, folder, d) for d in ("users", "products", "campaigns")])


def resolve_customers(spark, folder):
    """The person behind each customer account, by shared email addresses."""
    return identity.resolve_customers(raw(spark, folder, "users"))


def bought_together(spark, folder):
    """The ten products that share the most customers with each product."""
    i = _Inputs(spark, folder)
    return baskets.bought_together(i.products, i.conversions)


def channel_removal_effect(spark, folder):
    """Conversions that would be lost without each channel."""
    i = _Inputs(spark, folder)
    return removal.channel_removal_effect(i.campaigns, i.ad_events, i.conversions)


def conversion_paths(spark, folder):
    """Sequences of channels that led to purchases, with revenue and days taken."""
    i = _Inputs(spark, folder)
    return paths.conversion_paths(i.campaigns, i.ad_events, i.conversions)


def purchase_propensity(spark, folder, now=dt.datetime(2026, 10, 1, 0, 5)):
    """The chance of every customer to buy in the 90 days after a moment."""
    return propensity.purchase_propensity(
        *(raw(spark, folder, dataset) for dataset in ("users", "ad_events", "conversions")), now)


def revenue_restatement(spark, folder):
    """Each month's conversions and revenue as reported at every month-end close."""
    return history.revenue_restatement(raw(spark, folder, "conversions"))


def dimension_history(spark, folder):
    """Store the full history of customers, products and campaigns; list every change."""
    wh = fresh_warehouse(spark)
    out = None
    for dataset in ("users", "products", "campaigns"):
        key = key_of(dataset)
        stored = wh.replace(history.periods(raw(spark, folder, dataset), key), HISTORY, dataset)
        part = stored.select(F.lit(dataset).alias("dataset"), F.col(key).alias("record_key"),
                             *history.PERIOD_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_loads(spark, folder):
    return quality.duplicate_loads({d: raw(spark, folder, d) for d in DATASETS})


def key_violations(spark, folder):
    return all_key_violations({d: raw(spark, folder, d) for d in DATASETS})


# ------------------------------------------------------------ sources and sinks

def read_dataset(spark, folder):
    """The raw ad events with the fixed schema enforced."""
    return raw(spark, folder, "ad_events")


def read_latest_batch(spark, folder):
    """The newest load of the raw ad events."""
    return latest_batch(raw(spark, folder, "ad_events"))


def read_load_marker(spark, folder):
    markers = spark.read.schema(LOAD_MARKER_SCHEMA).parquet(table_path(folder, "load_markers"))
    return parse_markers(markers)


def land_batches(spark, folder):
    """Land every dataset as one folder per load batch; report the folders written."""
    landing = new_run_dir(spark, "landing")
    out = None
    for dataset in DATASETS:
        part = land_dataset(raw(spark, folder, dataset), landing, dataset)
        out = part if out is None else out.unionByName(part)
    return out


def materialize_result(spark, folder):
    """Publish the daily campaign report as a table of ``marts_marketing``."""
    i = _Inputs(spark, folder)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return materialize(wh, campaign.campaign_insights(i.perf, i.campaigns), "campaign_insights",
                       kind="table", namespace=MARTS_MARKETING)


def build_models(spark, folder):
    """Name the folder's tables as the raw tables of a fresh warehouse; build all 18 results."""
    wh = fresh_warehouse(spark)
    for dataset in DATASETS:
        wh.register_external(RAW, dataset, table_path(folder, dataset),
                             raw_schema(dataset).toDDL())
    return models.build_models(wh)
