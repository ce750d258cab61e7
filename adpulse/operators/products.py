"""Product and category sales.

These read staged conversions, or the sums of them that ``daily_product_sales``
keeps, so a conversion counts here whatever its campaign, even on a day without
ad activity; that is why product revenue and marketing revenue do not reconcile.  Conversions are aggregated to the
product (or product-month, product-channel ...) grain before any dimension is
attached, so a product holding a large share of sales costs one partial
aggregate per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from adpulse.functions.metrics import (
    MONEY_TYPE,
    count_sum,
    empty_if_null,
    event_date,
    greatest_load,
    latest_load,
    month_of,
    nest_sorted,
    ratio,
)
from adpulse.schemas import LOADED_AT


def daily_product_sales(conversions: DataFrame) -> DataFrame:
    """Sales per product, campaign and day, which every report below can be made from.

    Kept per day so that an incremental refresh recomputes only the days that changed.
    Revenue stays an exact decimal, so reports from these sums equal those from conversions.
    """
    return (
        conversions.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "campaign_id", event_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("conversions"),
             F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("revenue"), latest_load())
        .select("product_id", "campaign_id", "conversions", "revenue", LOADED_AT, "date")
    )


def _is_daily(sales: DataFrame) -> bool:
    return "conversions" in sales.columns


def _month(sales: DataFrame) -> Column:
    return month_of("date" if _is_daily(sales) else "timestamp").alias("month")


def _sums(sales: DataFrame, *keys) -> DataFrame:
    """Sales of products reduced to one row per product and the given keys."""
    return (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", *keys)
        .agg((count_sum("conversions") if _is_daily(sales) else F.count(F.lit(1))).alias("_count"),
             F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("_money"), latest_load())
    )


def product_performance(products: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversions and revenue per staged product, unsold products included."""
    return (
        products.select("product_id", "name", "category")
        .join(_sums(conversions), on="product_id", how="left")
        .select("product_id", "name", "category",
                F.coalesce("_count", F.lit(0).cast("bigint")).alias("conversions"),
                F.col("_money").cast(DoubleType()).alias("revenue"), LOADED_AT)
    )


def _sales_by(sums: DataFrame, keys, count_name: str, revenue_name: str) -> DataFrame:
    """Add up reduced sales after their product or campaign gave them their keys."""
    return sums.groupBy(*keys).agg(
        count_sum("_count").alias(count_name),
        F.sum("_money").cast(DoubleType()).alias(revenue_name),
        latest_load(),
    )


def product_monthly_sales(products: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversions and revenue per product and calendar month."""
    sums = _sums(conversions, _month(conversions))
    return (
        sums.join(products.select("product_id"), on="product_id", how="left_semi")
        .select("product_id", "month", F.col("_count").alias("monthly_conversions"),
                F.col("_money").cast(DoubleType()).alias("monthly_revenue"), LOADED_AT)
    )


def _credited(products: DataFrame, conversions: DataFrame, campaigns: DataFrame,
              attribute: str, *product_columns: str) -> DataFrame:
    """Sales per product and campaign, with an attribute of the credited campaign."""
    return (
        _sums(conversions.filter(F.col("campaign_id").isNotNull()), "campaign_id")
        .join(products.select("product_id", *product_columns), on="product_id", how="inner")
        .join(campaigns.select("campaign_id", attribute), on="campaign_id", how="inner")
    )


def product_channel_sales(products: DataFrame, conversions: DataFrame,
                          campaigns: DataFrame) -> DataFrame:
    """Conversions and revenue per product and channel of the credited campaign."""
    return _sales_by(_credited(products, conversions, campaigns, "channel"),
                     ["product_id", "channel"], "channel_conversions", "channel_revenue")


def product_platform_sales(products: DataFrame, conversions: DataFrame,
                           campaigns_with_platform: DataFrame) -> DataFrame:
    """Conversions and revenue per product and platform of the credited campaign."""
    return _sales_by(_credited(products, conversions, campaigns_with_platform, "platform"),
                     ["product_id", "platform"], "platform_conversions", "platform_revenue")


MONTH_DDL = "struct<month:date,monthly_conversions:bigint,monthly_revenue:double>"
CHANNEL_DDL = "struct<channel:string,channel_conversions:bigint,channel_revenue:double>"
PLATFORM_DDL = "struct<platform:string,platform_conversions:bigint,platform_revenue:double>"


def _nested(children: DataFrame, key: str, fields, name: str) -> DataFrame:
    """Children of each parent as one sorted array, with their greatest load stamp.

    Children are already aggregated per month, channel or platform, so each
    array is small and bounded by the number of such values.
    """
    return children.groupBy(key).agg(
        nest_sorted(*fields, name=name), F.max(LOADED_AT).alias(f"_{name}_loaded"))


def product_sales(products: DataFrame, conversions: DataFrame,
                  campaigns_with_platform: DataFrame) -> DataFrame:
    """Product report with monthly, channel and platform sales nested."""
    perf = product_performance(products, conversions)
    months = _nested(product_monthly_sales(products, conversions), "product_id",
                     ("month", "monthly_conversions", "monthly_revenue"), "monthly_sales")
    channels = _nested(product_channel_sales(products, conversions, campaigns_with_platform),
                       "product_id", ("channel", "channel_conversions", "channel_revenue"),
                       "sales_by_channel")
    platforms = _nested(product_platform_sales(products, conversions, campaigns_with_platform),
                        "product_id", ("platform", "platform_conversions", "platform_revenue"),
                        "sales_by_platform")
    return (
        perf.join(months, "product_id", "left")
        .join(channels, "product_id", "left")
        .join(platforms, "product_id", "left")
        .select(
            "product_id", F.col("name").alias("product_name"), "category",
            F.col("conversions").alias("total_conversions"),
            F.col("revenue").alias("total_revenue"),
            empty_if_null("monthly_sales", MONTH_DDL).alias("monthly_sales"),
            empty_if_null("sales_by_channel", CHANNEL_DDL).alias("sales_by_channel"),
            empty_if_null("sales_by_platform", PLATFORM_DDL).alias("sales_by_platform"),
            greatest_load(LOADED_AT, "_monthly_sales_loaded", "_sales_by_channel_loaded",
                          "_sales_by_platform_loaded").alias(LOADED_AT),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


def category_summary(product_perf: DataFrame) -> DataFrame:
    """Product count, sales totals and two averages per category."""
    revenue = F.col("revenue").cast(MONEY_TYPE)
    return (
        product_perf.groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.sum("conversions").cast("bigint").alias("total_conversions"),
            F.sum(revenue).cast(DoubleType()).alias("total_revenue"),
            F.try_divide(F.sum(revenue).cast(DoubleType()), F.count(revenue).cast(DoubleType()))
            .alias("avg_revenue_per_product"),
            latest_load(),
        )
        .select("category", "product_count", "total_conversions", "total_revenue",
                "avg_revenue_per_product",
                ratio("total_revenue", "total_conversions").alias("avg_price"),
                LOADED_AT)
    )


def category_monthly(products: DataFrame, conversions: DataFrame) -> DataFrame:
    """Distinct conversions and revenue per category and calendar month.

    Staged conversions hold one row per conversion_id, so counting rows is
    counting distinct conversions, without a distinct aggregate.
    """
    rows = _sums(conversions, _month(conversions)).join(
        products.select("product_id", "category"), on="product_id", how="inner")
    return _sales_by(rows, ["category", "month"],
                     "monthly_conversions", "monthly_revenue")


def category_by_channel(products: DataFrame, conversions: DataFrame,
                        campaigns: DataFrame) -> DataFrame:
    """Distinct conversions and revenue per category and credited channel."""
    return _sales_by(_credited(products, conversions, campaigns, "channel", "category"),
                     ["category", "channel"], "channel_conversions", "channel_revenue")


TOP_DDL = "struct<product_id:string,product_name:string,conversions:bigint,revenue:double>"


def top_products(product_perf: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue products of each category, NULL revenue last.

    ``row_number() <= k`` is planned as a group limit that keeps only k rows
    per category in every task before the shuffle, so a category holding most
    products never sends them all to one task.
    """
    order = Window.partitionBy("category").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    ranked = (
        product_perf.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= k)
    )
    return (
        ranked.groupBy("category")
        .agg(F.sort_array(F.collect_list(F.struct(
            "_rank", "product_id", F.col("name").alias("product_name"), "conversions",
            "revenue"))).alias("_top"))
        .select("category", F.transform("_top", lambda s: F.struct(
            s["product_id"].alias("product_id"), s["product_name"].alias("product_name"),
            s["conversions"].alias("conversions"), s["revenue"].alias("revenue")))
            .alias("top_products"))
    )


def category_performance(products: DataFrame, conversions: DataFrame,
                         campaigns: DataFrame) -> DataFrame:
    """Category report with top products, months and channels nested."""
    perf = product_performance(products, conversions)
    summary = category_summary(perf).filter(F.col("category").isNotNull())
    top = top_products(perf)
    months = _nested(category_monthly(products, conversions), "category",
                     ("month", "monthly_conversions", "monthly_revenue"), "monthly_performance")
    channels = _nested(category_by_channel(products, conversions, campaigns), "category",
                       ("channel", "channel_conversions", "channel_revenue"),
                       "channel_performance")
    return (
        summary.join(top, "category", "left")
        .join(months, "category", "left")
        .join(channels, "category", "left")
        .select(
            "category", "product_count", "total_conversions", "total_revenue",
            "avg_revenue_per_product", "avg_price",
            empty_if_null("top_products", TOP_DDL).alias("top_products"),
            empty_if_null("monthly_performance", MONTH_DDL).alias("monthly_performance"),
            empty_if_null("channel_performance", CHANNEL_DDL).alias("channel_performance"),
            greatest_load(LOADED_AT, "_monthly_performance_loaded",
                          "_channel_performance_loaded").alias(LOADED_AT),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )
