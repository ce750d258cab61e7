"""Four results that dashboards read as views over the stored tables.

They are plain SQL, so the catalog keeps them: any session reads them by name,
and they show new figures as soon as staging or the daily tables change.
Each gives the same rows as the operator of its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import count_sum, money_sum
from adpulse.plans.staged_store import staged_name
from adpulse.sources.catalog import INTERMEDIATE, STAGING, WAREHOUSE, Warehouse

FACT = "campaign_daily_performance"
PLATFORM_DAILY = "campaign_platform_daily"
PRODUCT_DAILY = "product_daily_sales"


def _money(column: str) -> str:
    return f"CAST(sum(CAST({column} AS DECIMAL(38, 6))) AS DOUBLE)"


def _ratio(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


TOTALS = (f"sum(f.impressions) AS impressions, sum(f.clicks) AS clicks, "
          f"sum(f.conversions) AS conversions, {_money('f.revenue')} AS revenue, "
          f"max(f._loaded_at) AS _loaded_at")

CHANNEL_PERFORMANCE = f"""
SELECT channel, impressions, clicks, conversions, revenue,
       {_ratio('conversions', 'clicks')} AS conversion_rate, _loaded_at
FROM (SELECT c.channel, {TOTALS}
      FROM {{fact}} f JOIN {{campaigns}} c ON f.campaign_id = c.campaign_id GROUP BY c.channel)
"""

# A campaign counts for the platform with most of its ad events, ties to the smallest name.
PLATFORM_PERFORMANCE = f"""
WITH counts AS (
  SELECT campaign_id, platform, sum(n) AS n FROM {{platform_daily}} GROUP BY campaign_id, platform),
top AS (
  SELECT campaign_id, platform FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY n DESC, platform) AS place
    FROM counts) WHERE place = 1)
SELECT platform, impressions, clicks, conversions, revenue,
       {_ratio('clicks', 'impressions')} AS click_through_rate,
       {_ratio('conversions', 'clicks')} AS conversion_rate,
       {_ratio('revenue', 'conversions')} AS average_order_value,
       {_ratio('revenue', 'clicks')} AS revenue_per_click, _loaded_at
FROM (SELECT t.platform, {TOTALS}
      FROM {{fact}} f JOIN {{campaigns}} c ON f.campaign_id = c.campaign_id
      LEFT JOIN top t ON c.campaign_id = t.campaign_id GROUP BY t.platform)
"""

DAILY_METRICS = f"""
SELECT date, impressions AS daily_impressions, clicks AS daily_clicks,
       conversions AS daily_conversions, revenue AS daily_revenue,
       {_ratio('conversions', 'clicks')} AS daily_conversion_rate, _loaded_at
FROM (SELECT f.date, {TOTALS} FROM {{fact}} f GROUP BY f.date)
ORDER BY date ASC NULLS LAST
"""

PRODUCT_PERFORMANCE = f"""
SELECT p.product_id, p.name, p.category, coalesce(s.conversions, 0L) AS conversions, s.revenue,
       s._loaded_at
FROM {{products}} p LEFT JOIN (
  SELECT product_id, sum(conversions) AS conversions, {_money('revenue')} AS revenue,
         max(_loaded_at) AS _loaded_at
  FROM {{product_daily}} GROUP BY product_id) s
ON p.product_id = s.product_id
"""

VIEWS = {
    "channel_performance": CHANNEL_PERFORMANCE,
    "platform_performance": PLATFORM_PERFORMANCE,
    "daily_metrics": DAILY_METRICS,
    "product_performance": PRODUCT_PERFORMANCE,
}


def publish_views(warehouse: Warehouse) -> None:
    """Publish the four views over the warehouse's stored tables."""
    tables = {
        "fact": warehouse.name(WAREHOUSE, FACT),
        "platform_daily": warehouse.name(WAREHOUSE, PLATFORM_DAILY),
        "product_daily": warehouse.name(WAREHOUSE, PRODUCT_DAILY),
        **{d: warehouse.name(STAGING, staged_name(d)) for d in ("campaigns", "products")},
    }
    for name, query in VIEWS.items():
        warehouse.publish_view(query.format(**tables), INTERMEDIATE, name)


def view_totals(warehouse: Warehouse) -> DataFrame:
    """Rows, conversions and revenue of each view, as the warehouse's session reads them."""
    out = None
    for view in VIEWS:
        prefix = "daily_" if view == "daily_metrics" else ""
        part = warehouse.read(INTERMEDIATE, view).agg(
            F.count(F.lit(1)).alias("row_count"),
            count_sum(f"{prefix}conversions").alias("total_conversions"),
            money_sum(f"{prefix}revenue").alias("total_revenue"),
        ).select(F.lit(view).alias("view_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out
