"""Customer segments: who buys, and how much.

Staged customers carry a segment; no marketing or product metric reads it.
Conversions are first reduced to one row per buying customer (partial,
map-side aggregation), then meet the customer table at customer grain and
are summed per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import MONEY_TYPE, ratio


def segment_sales(users: DataFrame, conversions: DataFrame) -> DataFrame:
    """Customers, buyers, conversions and revenue per customer segment.

    The segment compares as exact text; NULL is its own row and also holds
    conversions of customers that staging does not know.  ``buyers`` counts
    distinct non-NULL buying customers; ``revenue_per_buyer`` is revenue over
    buyers.
    """
    per_buyer = conversions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_conversions"),
        F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("_revenue"))
    bought = (per_buyer.join(users.select("user_id", "segment"), on="user_id", how="left")
              .select("segment",
                      F.lit(0).cast("bigint").alias("_customers"),
                      F.when(F.col("user_id").isNotNull(), 1).otherwise(0).cast("bigint")
                      .alias("_buyers"),
                      "_conversions", "_revenue"))
    customers = users.select(
        "segment", F.lit(1).cast("bigint").alias("_customers"),
        F.lit(0).cast("bigint").alias("_buyers"), F.lit(0).cast("bigint").alias("_conversions"),
        F.lit(None).cast(MONEY_TYPE).alias("_revenue"))
    return (
        customers.unionByName(bought)
        .groupBy("segment")
        .agg(F.sum("_customers").cast("bigint").alias("customers"),
             F.sum("_buyers").cast("bigint").alias("buyers"),
             F.sum("_conversions").cast("bigint").alias("conversions"),
             F.sum("_revenue").cast("double").alias("revenue"))
        .select("segment", "customers", "buyers", "conversions", "revenue",
                ratio("revenue", "buyers").alias("revenue_per_buyer"))
    )
