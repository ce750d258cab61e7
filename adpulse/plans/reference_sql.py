"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL over the raw tables (registered as views
``users``, ``products``, ``campaigns``, ``ad_events``, ``conversions`` and
``load_markers``), what the job of the same name returns.  The tests run
both and compare.  Money is summed as DECIMAL(38, 6), as the jobs do, so
totals do not depend on summation order.
"""

from __future__ import annotations


def _money(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(38, 6))) AS DOUBLE)"


def _ratio(num: str, den: str, scale: str = "") -> str:
    head = f"{scale} * " if scale else ""
    return f"{head}CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0)"


def _latest(table: str, key: str, others: list[str]) -> str:
    order = ", ".join(["_loaded_at DESC"] + [f'"{c}" DESC NULLS LAST' for c in others])
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS _rn FROM {table} "
            f"WHERE {key} IS NOT NULL) WHERE _rn = 1")


def _totals(prefix: str = "", src: str = "") -> str:
    p = src
    return (f"CAST(sum({p}impressions) AS BIGINT) AS {prefix}impressions, "
            f"CAST(sum({p}clicks) AS BIGINT) AS {prefix}clicks, "
            f"CAST(sum({p}conversions) AS BIGINT) AS {prefix}conversions, "
            f"{_money(p + 'revenue')} AS {prefix}revenue")


BASE = f"""
WITH
stg_users AS ({_latest('users', 'user_id', ['name', 'email', 'segment', 'signup_date'])}),
stg_products AS ({_latest('products', 'product_id', ['name', 'category', 'price'])}),
stg_campaigns AS ({_latest('campaigns', 'campaign_id', ['name', 'channel', 'start_date', 'end_date'])}),
stg_ad_events AS ({_latest('ad_events', 'event_id', ['user_id', 'campaign_id', 'event_type', 'timestamp', 'platform'])}),
stg_conversions AS ({_latest('conversions', 'conversion_id', ['user_id', 'product_id', 'campaign_id', 'timestamp', 'revenue'])}),
event_counts AS (
  SELECT campaign_id, CAST("timestamp" AS DATE) AS date,
         CAST(count(*) AS BIGINT) AS total_events,
         CAST(count(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions,
         CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
         max(_loaded_at) AS _loaded_at
  FROM stg_ad_events GROUP BY 1, 2),
conversion_totals AS (
  SELECT campaign_id, CAST("timestamp" AS DATE) AS date,
         CAST(count(*) AS BIGINT) AS conversions, {_money('revenue')} AS revenue,
         max(_loaded_at) AS _loaded_at
  FROM stg_conversions GROUP BY 1, 2),
perf AS (
  SELECT e.campaign_id, e.date, e.impressions, e.clicks,
         CAST(coalesce(c.conversions, 0) AS BIGINT) AS conversions,
         coalesce(c.revenue, 0.0) AS revenue,
         greatest(e._loaded_at, c._loaded_at) AS _loaded_at
  FROM event_counts e LEFT JOIN conversion_totals c
    ON e.campaign_id = c.campaign_id AND e.date = c.date),
platform_counts AS (
  SELECT campaign_id, platform, count(*) AS n FROM stg_ad_events
  WHERE campaign_id IS NOT NULL AND platform IS NOT NULL GROUP BY 1, 2),
top_platform AS (
  SELECT campaign_id, platform FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY n DESC, platform ASC) AS rn
    FROM platform_counts) WHERE rn = 1),
campaign_platform AS (
  SELECT c.campaign_id, c.name, c.channel, c.start_date, c.end_date, c._loaded_at, t.platform
  FROM stg_campaigns c LEFT JOIN top_platform t ON c.campaign_id = t.campaign_id),
matched AS (
  SELECT p.*, cp.channel, cp.platform FROM perf p JOIN campaign_platform cp
    ON p.campaign_id = cp.campaign_id),
daily AS (
  SELECT date, {_totals('daily_')}, max(_loaded_at) AS _loaded_at FROM perf GROUP BY date),
daily_metrics AS (
  SELECT date, daily_impressions, daily_clicks, daily_conversions, daily_revenue,
         {_ratio('daily_conversions', 'daily_clicks')} AS daily_conversion_rate, _loaded_at
  FROM daily),
weekly AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week,
         {_totals('weekly_', 'daily_')}, max(_loaded_at) AS _loaded_at
  FROM daily GROUP BY 1),
weekly_metrics AS (
  SELECT week, weekly_impressions, weekly_clicks, weekly_conversions, weekly_revenue,
         {_ratio('weekly_clicks', 'weekly_impressions')} AS weekly_ctr,
         {_ratio('weekly_conversions', 'weekly_clicks')} AS weekly_cvr,
         {_ratio('weekly_revenue', 'weekly_clicks')} AS weekly_rpc, _loaded_at
  FROM weekly),
monthly AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month,
         {_totals('monthly_', 'daily_')}, max(_loaded_at) AS _loaded_at
  FROM daily GROUP BY 1),
monthly_metrics AS (
  SELECT month, monthly_impressions, monthly_clicks, monthly_conversions, monthly_revenue,
         {_ratio('monthly_clicks', 'monthly_impressions')} AS monthly_ctr,
         {_ratio('monthly_conversions', 'monthly_clicks')} AS monthly_cvr,
         {_ratio('monthly_revenue', 'monthly_clicks')} AS monthly_rpc, _loaded_at
  FROM monthly),
moving_averages AS (
  SELECT date, daily_impressions, daily_clicks, daily_conversions, daily_revenue,
         avg(daily_impressions) OVER w7 AS impressions_7d_avg,
         avg(daily_clicks) OVER w7 AS clicks_7d_avg,
         avg(daily_conversions) OVER w7 AS conversions_7d_avg,
         avg(daily_revenue) OVER w7 AS revenue_7d_avg,
         avg(daily_impressions) OVER w30 AS impressions_30d_avg,
         avg(daily_clicks) OVER w30 AS clicks_30d_avg,
         avg(daily_conversions) OVER w30 AS conversions_30d_avg,
         avg(daily_revenue) OVER w30 AS revenue_30d_avg,
         _loaded_at
  FROM daily
  WINDOW w7 AS (ORDER BY date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (ORDER BY date ASC NULLS LAST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
product_sold AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS conversions, {_money('revenue')} AS revenue,
         max(_loaded_at) AS _loaded_at
  FROM stg_conversions WHERE product_id IS NOT NULL GROUP BY 1),
product_perf AS (
  SELECT p.product_id, p.name, p.category, CAST(coalesce(s.conversions, 0) AS BIGINT) AS conversions,
         s.revenue, s._loaded_at
  FROM stg_products p LEFT JOIN product_sold s ON p.product_id = s.product_id),
sold AS (
  SELECT c.*, p.category FROM stg_conversions c JOIN stg_products p ON c.product_id = p.product_id)
"""


def _q(body: str) -> str:
    return BASE + body


def _staged(name: str) -> str:
    return _q(f"SELECT * FROM {name}")


STG_USERS = _staged("stg_users")
STG_PRODUCTS = _staged("stg_products")
STG_CAMPAIGNS = _staged("stg_campaigns")
STG_AD_EVENTS = _staged("stg_ad_events")
STG_CONVERSIONS = _staged("stg_conversions")

DAILY_EVENT_COUNTS = _q("SELECT * FROM event_counts")
DAILY_CONVERSION_TOTALS = _q("SELECT * FROM conversion_totals")
CAMPAIGN_DAILY_PERFORMANCE = _q("SELECT * FROM perf")
CAMPAIGN_PLATFORM = _q("SELECT * FROM campaign_platform")

CHANNEL_PERFORMANCE = _q(f"""
SELECT channel, impressions, clicks, conversions, revenue,
       {_ratio('conversions', 'clicks')} AS conversion_rate, _loaded_at
FROM (SELECT channel, {_totals()}, max(_loaded_at) AS _loaded_at FROM matched GROUP BY channel)
""")

PLATFORM_PERFORMANCE = _q(f"""
SELECT platform, impressions, clicks, conversions, revenue,
       {_ratio('clicks', 'impressions')} AS click_through_rate,
       {_ratio('conversions', 'clicks')} AS conversion_rate,
       {_ratio('revenue', 'conversions')} AS average_order_value,
       {_ratio('revenue', 'clicks')} AS revenue_per_click, _loaded_at
FROM (SELECT platform, {_totals()}, max(_loaded_at) AS _loaded_at FROM matched GROUP BY platform)
""")

DAILY_METRICS = _q("SELECT * FROM daily_metrics ORDER BY date ASC NULLS LAST")
WEEKLY_METRICS = _q("SELECT * FROM weekly_metrics")
MONTHLY_METRICS = _q("SELECT * FROM monthly_metrics")
MOVING_AVERAGES = _q("SELECT * FROM moving_averages")

TIME_SERIES = _q("""
SELECT d.* EXCLUDE (_loaded_at), w.* EXCLUDE (_loaded_at), m.* EXCLUDE (_loaded_at),
       greatest(d._loaded_at, w._loaded_at, m._loaded_at) AS _loaded_at
FROM moving_averages d
LEFT JOIN weekly_metrics w ON CAST(date_trunc('week', d.date) AS DATE) = w.week
LEFT JOIN monthly_metrics m ON CAST(date_trunc('month', d.date) AS DATE) = m.month
ORDER BY d.date ASC NULLS LAST
""")


def _kpi(expr: str) -> str:
    return f"round(({expr}) * 100.0) / 100.0"


CAMPAIGN_INSIGHTS = _q(f"""
SELECT p.campaign_id, c.name AS campaign_name, c.channel, p.date,
       p.impressions, p.clicks, p.conversions, p.revenue,
       {_kpi(_ratio('p.clicks', 'p.impressions', '100.0'))} AS ctr,
       {_kpi(_ratio('p.conversions', 'p.clicks', '100.0'))} AS conversion_rate,
       {_kpi(_ratio('p.revenue', 'p.conversions'))} AS revenue_per_conversion,
       {_kpi(_ratio('p.revenue', 'p.impressions'))} AS revenue_per_impression,
       p._loaded_at
FROM perf p LEFT JOIN stg_campaigns c ON p.campaign_id = c.campaign_id
""")
MATERIALIZE_RESULT = CAMPAIGN_INSIGHTS

CAMPAIGN_SUMMARY = _q(f"""
SELECT c.campaign_id, c.name AS campaign_name, c.channel, c.platform, c.start_date, c.end_date,
       t.total_impressions, t.total_clicks, t.total_conversions, t.total_revenue,
       {_ratio('t.total_clicks', 't.total_impressions')} AS ctr,
       {_ratio('t.total_conversions', 't.total_clicks')} AS conversion_rate,
       {_ratio('t.total_revenue', 't.total_conversions')} AS average_order_value,
       {_ratio('t.total_revenue', 't.total_clicks')} AS revenue_per_click,
       {_ratio('t.total_revenue', 't.total_impressions', '1000.0')} AS rpm,
       t._loaded_at
FROM campaign_platform c LEFT JOIN (
  SELECT campaign_id, {_totals('total_')}, max(_loaded_at) AS _loaded_at FROM perf GROUP BY 1
) t ON c.campaign_id = t.campaign_id
""")

_CHANNEL_MONTHLY_BODY = (f"""
SELECT channel, month, monthly_impressions, monthly_clicks, monthly_conversions, monthly_revenue,
       {_ratio('monthly_clicks', 'monthly_impressions')} AS monthly_ctr,
       {_ratio('monthly_conversions', 'monthly_clicks')} AS monthly_conversion_rate,
       {_ratio('monthly_revenue', 'monthly_conversions')} AS monthly_aov,
       {_ratio('monthly_revenue', 'monthly_clicks')} AS monthly_rpc, _loaded_at
FROM (SELECT channel, CAST(date_trunc('month', date) AS DATE) AS month, {_totals('monthly_')},
             max(_loaded_at) AS _loaded_at FROM matched GROUP BY 1, 2)
""")
CHANNEL_MONTHLY = _q(_CHANNEL_MONTHLY_BODY)

_PLATFORM_MONTHLY_BODY = (f"""
SELECT platform, month, monthly_impressions, monthly_clicks, monthly_conversions, monthly_revenue,
       {_ratio('monthly_clicks', 'monthly_impressions')} AS monthly_ctr,
       {_ratio('monthly_conversions', 'monthly_clicks')} AS monthly_conversion_rate,
       {_ratio('monthly_revenue', 'monthly_clicks')} AS monthly_rpc, _loaded_at
FROM (SELECT platform, CAST(date_trunc('month', date) AS DATE) AS month, {_totals('monthly_')},
             max(_loaded_at) AS _loaded_at FROM matched GROUP BY 1, 2)
""")
PLATFORM_MONTHLY = _q(_PLATFORM_MONTHLY_BODY)

_PLATFORM_BY_CHANNEL_BODY = (f"""
SELECT platform, channel, impressions, clicks, conversions, revenue,
       {_ratio('clicks', 'impressions')} AS ctr,
       {_ratio('conversions', 'clicks')} AS conversion_rate,
       {_ratio('revenue', 'clicks')} AS revenue_per_click, _loaded_at
FROM (SELECT platform, channel, {_totals()}, max(_loaded_at) AS _loaded_at
      FROM matched GROUP BY 1, 2)
""")
PLATFORM_BY_CHANNEL = _q(_PLATFORM_BY_CHANNEL_BODY)

CONVERSION_FUNNEL = _q(f"""
SELECT segment, impressions, clicks, conversions, revenue,
       {_ratio('clicks', 'impressions')} AS impression_to_click_rate,
       {_ratio('conversions', 'clicks')} AS click_to_conversion_rate,
       {_ratio('conversions', 'impressions')} AS impression_to_conversion_rate, _loaded_at
FROM (
  SELECT 'All Campaigns' AS segment, {_totals()}, max(_loaded_at) AS _loaded_at FROM perf
  UNION ALL
  SELECT 'Channel: ' || channel, {_totals()}, max(_loaded_at) FROM matched GROUP BY channel
  UNION ALL
  SELECT 'Platform: ' || platform, {_totals()}, max(_loaded_at) FROM matched GROUP BY platform)
""")

PRODUCT_PERFORMANCE = _q("SELECT * FROM product_perf")

_PRODUCT_MONTHLY_SALES_BODY = (f"""
SELECT product_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS monthly_conversions, {_money('revenue')} AS monthly_revenue,
       max(_loaded_at) AS _loaded_at
FROM sold GROUP BY 1, 2
""")
PRODUCT_MONTHLY_SALES = _q(_PRODUCT_MONTHLY_SALES_BODY)

_PRODUCT_CHANNEL_SALES_BODY = (f"""
SELECT s.product_id, c.channel, CAST(count(*) AS BIGINT) AS channel_conversions,
       {_money('s.revenue')} AS channel_revenue, max(s._loaded_at) AS _loaded_at
FROM sold s JOIN stg_campaigns c ON s.campaign_id = c.campaign_id GROUP BY 1, 2
""")
PRODUCT_CHANNEL_SALES = _q(_PRODUCT_CHANNEL_SALES_BODY)

_PRODUCT_PLATFORM_SALES_BODY = (f"""
SELECT s.product_id, c.platform, CAST(count(*) AS BIGINT) AS platform_conversions,
       {_money('s.revenue')} AS platform_revenue, max(s._loaded_at) AS _loaded_at
FROM sold s JOIN campaign_platform c ON s.campaign_id = c.campaign_id GROUP BY 1, 2
""")
PRODUCT_PLATFORM_SALES = _q(_PRODUCT_PLATFORM_SALES_BODY)

_CATEGORY_SUMMARY_BODY = (f"""
SELECT category, CAST(count(DISTINCT product_id) AS BIGINT) AS product_count,
       CAST(sum(conversions) AS BIGINT) AS total_conversions,
       {_money('revenue')} AS total_revenue,
       {_money('revenue')} / NULLIF(CAST(count(revenue) AS DOUBLE), 0) AS avg_revenue_per_product,
       {_ratio(_money('revenue'), 'sum(conversions)')} AS avg_price,
       max(_loaded_at) AS _loaded_at
FROM product_perf GROUP BY category
""")
CATEGORY_SUMMARY = _q(_CATEGORY_SUMMARY_BODY)

_CATEGORY_MONTHLY_BODY = (f"""
SELECT category, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
       CAST(count(DISTINCT conversion_id) AS BIGINT) AS monthly_conversions,
       {_money('revenue')} AS monthly_revenue, max(_loaded_at) AS _loaded_at
FROM sold GROUP BY 1, 2
""")
CATEGORY_MONTHLY = _q(_CATEGORY_MONTHLY_BODY)

_CATEGORY_BY_CHANNEL_BODY = (f"""
SELECT s.category, c.channel, CAST(count(DISTINCT s.conversion_id) AS BIGINT) AS channel_conversions,
       {_money('s.revenue')} AS channel_revenue, max(s._loaded_at) AS _loaded_at
FROM sold s JOIN stg_campaigns c ON s.campaign_id = c.campaign_id GROUP BY 1, 2
""")
CATEGORY_BY_CHANNEL = _q(_CATEGORY_BY_CHANNEL_BODY)

_TOP_PRODUCTS_BODY = ("""
SELECT category,
       list(struct_pack(product_id := product_id, product_name := name,
                        conversions := conversions, revenue := revenue)
            ORDER BY revenue DESC NULLS LAST, product_id ASC) AS top_products
FROM (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY revenue DESC NULLS LAST, product_id ASC) AS rn
      FROM product_perf) WHERE rn <= 5
GROUP BY category
""")
TOP_PRODUCTS = _q(_TOP_PRODUCTS_BODY)

REVENUE_RECONCILIATION = _q(f"""
SELECT coalesce(f.campaign_id, s.campaign_id) AS campaign_id,
       CAST(coalesce(f.fact_conversions, 0) AS BIGINT) AS fact_conversions,
       coalesce(f.fact_revenue, 0.0) AS fact_revenue,
       CAST(coalesce(s.staged_conversions, 0) AS BIGINT) AS staged_conversions,
       coalesce(s.staged_revenue, 0.0) AS staged_revenue
FROM (SELECT campaign_id, sum(conversions) AS fact_conversions, {_money('revenue')} AS fact_revenue
      FROM perf WHERE campaign_id IS NOT NULL GROUP BY 1) f
FULL OUTER JOIN (
      SELECT campaign_id, count(*) AS staged_conversions, {_money('revenue')} AS staged_revenue
      FROM stg_conversions WHERE campaign_id IS NOT NULL GROUP BY 1) s
  ON f.campaign_id = s.campaign_id
""")

DROPPED_CONVERSIONS = _q("""
SELECT c.*,
       CASE WHEN c.campaign_id IS NULL THEN 'no_campaign'
            WHEN c."timestamp" IS NULL THEN 'no_date'
            ELSE 'no_ad_event_that_day' END AS reason
FROM stg_conversions c
WHERE c.campaign_id IS NULL OR c."timestamp" IS NULL OR NOT EXISTS (
  SELECT 1 FROM stg_ad_events e
  WHERE e.campaign_id = c.campaign_id AND CAST(e."timestamp" AS DATE) = CAST(c."timestamp" AS DATE))
""")


def _orphans(dataset: str, column: str, target: str, key: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, '{column}' AS column_name, {column} AS referenced_id, "
            f"CAST(count(*) AS BIGINT) AS row_count FROM stg_{dataset} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM stg_{target}) "
            f"GROUP BY {column}")


ORPHAN_REFERENCES = _q("\nUNION ALL\n".join([
    _orphans("ad_events", "user_id", "users", "user_id"),
    _orphans("ad_events", "campaign_id", "campaigns", "campaign_id"),
    _orphans("conversions", "user_id", "users", "user_id"),
    _orphans("conversions", "product_id", "products", "product_id"),
    _orphans("conversions", "campaign_id", "campaigns", "campaign_id"),
]))


def _late(dataset: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, CAST(\"timestamp\" AS DATE) AS date, "
            f"CAST(count(*) AS BIGINT) AS staged_rows, "
            f"CAST(count(*) FILTER (WHERE CAST(_loaded_at AS DATE) > CAST(\"timestamp\" AS DATE)) "
            f"AS BIGINT) AS late_rows, "
            f"max(date_diff('microsecond', \"timestamp\", _loaded_at)) / 3600000000.0 "
            f"AS max_delay_hours "
            f"FROM stg_{dataset} WHERE \"timestamp\" IS NOT NULL GROUP BY 2")


LATE_ARRIVALS = _q(_late("ad_events") + "\nUNION ALL\n" + _late("conversions"))


CAMPAIGN_FLIGHT_ACTIVITY = _q("""
, days AS (
  SELECT campaign_id, date, sum(ev) AS ev, sum(cv) AS cv, sum(rev) AS rev FROM (
    SELECT campaign_id, CAST("timestamp" AS DATE) AS date, 1 AS ev, 0 AS cv,
           CAST(NULL AS DECIMAL(38, 6)) AS rev FROM stg_ad_events
    UNION ALL
    SELECT campaign_id, CAST("timestamp" AS DATE), 0, 1, CAST(revenue AS DECIMAL(38, 6))
    FROM stg_conversions) WHERE date IS NOT NULL GROUP BY 1, 2),
flagged AS (
  SELECT d.*, c.start_date, c.end_date,
         coalesce(c.start_date IS NOT NULL AND d.date < c.start_date, false) AS is_before,
         coalesce(c.end_date IS NOT NULL AND d.date > c.end_date, false)
           AND NOT coalesce(c.start_date IS NOT NULL AND d.date < c.start_date, false) AS is_after
  FROM days d JOIN stg_campaigns c ON d.campaign_id = c.campaign_id)
SELECT c.campaign_id, c.name, c.start_date, c.end_date,
       CAST(coalesce(sum(f.ev) FILTER (WHERE NOT f.is_before AND NOT f.is_after), 0) AS BIGINT)
         AS events_in_flight,
       CAST(coalesce(sum(f.ev) FILTER (WHERE f.is_before), 0) AS BIGINT) AS events_before_start,
       CAST(coalesce(sum(f.ev) FILTER (WHERE f.is_after), 0) AS BIGINT) AS events_after_end,
       CAST(coalesce(sum(f.cv) FILTER (WHERE NOT f.is_before AND NOT f.is_after), 0) AS BIGINT)
         AS conversions_in_flight,
       CAST(coalesce(sum(f.cv) FILTER (WHERE f.is_before OR f.is_after), 0) AS BIGINT)
         AS conversions_outside_flight,
       CAST(coalesce(sum(f.rev) FILTER (WHERE f.is_before OR f.is_after), 0) AS DOUBLE)
         AS revenue_outside_flight
FROM stg_campaigns c LEFT JOIN flagged f ON c.campaign_id = f.campaign_id
GROUP BY c.campaign_id, c.name, c.start_date, c.end_date
""")

SEGMENT_SALES = _q("""
, per_buyer AS (
  SELECT user_id, count(*) AS n, sum(CAST(revenue AS DECIMAL(38, 6))) AS rev
  FROM stg_conversions GROUP BY user_id),
rows_ AS (
  SELECT segment, 1 AS customers, 0 AS buyers, 0 AS conversions,
         CAST(NULL AS DECIMAL(38, 6)) AS rev FROM stg_users
  UNION ALL
  SELECT u.segment, 0, CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END, b.n, b.rev
  FROM per_buyer b LEFT JOIN stg_users u ON b.user_id = u.user_id)
SELECT segment, CAST(sum(customers) AS BIGINT) AS customers, CAST(sum(buyers) AS BIGINT) AS buyers,
       CAST(sum(conversions) AS BIGINT) AS conversions, CAST(sum(rev) AS DOUBLE) AS revenue,
       CAST(sum(rev) AS DOUBLE) / NULLIF(CAST(sum(buyers) AS DOUBLE), 0) AS revenue_per_buyer
FROM rows_ GROUP BY segment
""")


def _nest(source: str, parent: str, fields: list[str], order: str) -> str:
    """Correlated list of a parent's child rows as structs, empty when there are none."""
    packed = ", ".join(f"{f} := c.{f}" for f in fields)
    return (f"coalesce((SELECT list(struct_pack({packed}) ORDER BY {order}) FROM {source} c "
            f"WHERE c.{parent} = t.{parent}), [])")


_MONTHLY_FIELDS = ["month", "monthly_impressions", "monthly_clicks", "monthly_conversions",
                   "monthly_revenue", "monthly_ctr", "monthly_conversion_rate"]


def _overall(key: str) -> str:
    return (f"SELECT {key}, {_totals('total_')}, max(_loaded_at) AS _loaded_at "
            f"FROM matched GROUP BY {key}")


def _overall_ratios() -> str:
    return (f"t.total_impressions, t.total_clicks, t.total_conversions, t.total_revenue, "
            f"{_ratio('t.total_clicks', 't.total_impressions')} AS overall_ctr, "
            f"{_ratio('t.total_conversions', 't.total_clicks')} AS overall_conversion_rate, "
            f"{_ratio('t.total_revenue', 't.total_clicks')} AS overall_revenue_per_click, "
            f"{_ratio('t.total_revenue', 't.total_impressions', '1000.0')} AS overall_rpm")


CHANNEL_METRICS = _q(f"""
, cm AS ({_CHANNEL_MONTHLY_BODY}), t AS ({_overall('channel')})
SELECT t.channel, {_overall_ratios()},
       {_nest('cm', 'channel', _MONTHLY_FIELDS + ['monthly_aov', 'monthly_rpc'], 'c.month ASC NULLS FIRST')}
         AS monthly_metrics,
       t._loaded_at
FROM t
""")

PLATFORM_METRICS = _q(f"""
, pbc AS ({_PLATFORM_BY_CHANNEL_BODY}), pm AS ({_PLATFORM_MONTHLY_BODY}),
t AS ({_overall('platform')})
SELECT t.platform, {_overall_ratios()},
       {_nest('pbc', 'platform', ['channel', 'impressions', 'clicks', 'conversions', 'revenue',
                                  'ctr', 'conversion_rate', 'revenue_per_click'],
              'c.channel ASC NULLS FIRST')} AS channel_metrics,
       {_nest('pm', 'platform', _MONTHLY_FIELDS + ['monthly_rpc'], 'c.month ASC NULLS FIRST')} AS monthly_metrics,
       t._loaded_at
FROM t
""")

PRODUCT_SALES = _q(f"""
, pms AS ({_PRODUCT_MONTHLY_SALES_BODY}), pcs AS ({_PRODUCT_CHANNEL_SALES_BODY}),
pps AS ({_PRODUCT_PLATFORM_SALES_BODY})
SELECT t.product_id, t.name AS product_name, t.category, t.conversions AS total_conversions,
       t.revenue AS total_revenue,
       {_nest('pms', 'product_id', ['month', 'monthly_conversions', 'monthly_revenue'],
              'c.month ASC NULLS FIRST')} AS monthly_sales,
       {_nest('pcs', 'product_id', ['channel', 'channel_conversions', 'channel_revenue'],
              'c.channel ASC NULLS FIRST')} AS sales_by_channel,
       {_nest('pps', 'product_id', ['platform', 'platform_conversions', 'platform_revenue'],
              'c.platform ASC NULLS FIRST')} AS sales_by_platform,
       greatest(t._loaded_at, (SELECT max(_loaded_at) FROM pms c WHERE c.product_id = t.product_id),
                (SELECT max(_loaded_at) FROM pcs c WHERE c.product_id = t.product_id),
                (SELECT max(_loaded_at) FROM pps c WHERE c.product_id = t.product_id)) AS _loaded_at
FROM product_perf t
ORDER BY total_revenue DESC NULLS LAST
""")

CATEGORY_PERFORMANCE = _q(f"""
, cs AS ({_CATEGORY_SUMMARY_BODY}), tp AS ({_TOP_PRODUCTS_BODY}),
cmo AS ({_CATEGORY_MONTHLY_BODY}), cch AS ({_CATEGORY_BY_CHANNEL_BODY})
SELECT t.category, t.product_count, t.total_conversions, t.total_revenue,
       t.avg_revenue_per_product, t.avg_price,
       coalesce((SELECT c.top_products FROM tp c WHERE c.category = t.category), [])
         AS top_products,
       {_nest('cmo', 'category', ['month', 'monthly_conversions', 'monthly_revenue'],
              'c.month ASC NULLS FIRST')} AS monthly_performance,
       {_nest('cch', 'category', ['channel', 'channel_conversions', 'channel_revenue'],
              'c.channel ASC NULLS FIRST')} AS channel_performance,
       greatest(t._loaded_at,
                (SELECT max(_loaded_at) FROM cmo c WHERE c.category = t.category),
                (SELECT max(_loaded_at) FROM cch c WHERE c.category = t.category)) AS _loaded_at
FROM cs t WHERE t.category IS NOT NULL
ORDER BY total_revenue DESC NULLS LAST
""")


def _dups(dataset: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, _loaded_at AS loaded_at, "
            f"CAST(sum(n) AS BIGINT) AS batch_rows, CAST(count(*) AS BIGINT) AS distinct_rows "
            f"FROM (SELECT *, count(*) AS n FROM {dataset} GROUP BY ALL) "
            f"GROUP BY _loaded_at HAVING sum(n) > count(*)")


DUPLICATE_LOADS = "\nUNION ALL\n".join(
    _dups(d) for d in ("users", "products", "campaigns", "ad_events", "conversions"))


def _violations(dataset: str, key: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, {key} AS key_value, CAST(count(*) AS BIGINT) AS row_count "
            f"FROM {dataset} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1")


KEY_VIOLATIONS = "\nUNION ALL\n".join([
    _violations("users", "user_id"), _violations("products", "product_id"),
    _violations("campaigns", "campaign_id"), _violations("ad_events", "event_id"),
    _violations("conversions", "conversion_id"),
])

READ_DATASET = "SELECT * FROM ad_events"
READ_LATEST_BATCH = "SELECT * FROM ad_events WHERE _loaded_at = (SELECT max(_loaded_at) FROM ad_events)"

READ_LOAD_MARKER = r"""
SELECT marker_key,
       CASE WHEN regexp_full_match(last_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(last_timestamp AS TIMESTAMP) END AS marker_ts,
       TRY_STRPTIME(regexp_extract(marker_key, '^metadata/(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
         AS batch_time
FROM load_markers
"""

LAND_BATCHES = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, strftime(_loaded_at, '%Y%m%d_%H%M%S') AS batch_id, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {d} GROUP BY 2"
    for d in ("users", "products", "campaigns", "ad_events", "conversions"))


CAMPAIGN_REACH = _q("""
SELECT campaign_id, count(*) AS impressions, count(DISTINCT user_id) AS reach,
       count(*) / count(DISTINCT user_id) AS frequency,
       count(DISTINCT CASE WHEN campaigns = 1 THEN user_id END) AS exclusive_reach
FROM (SELECT e.*, s.campaigns FROM stg_ad_events e JOIN (
        SELECT user_id, count(DISTINCT campaign_id) AS campaigns FROM stg_ad_events
        WHERE event_type = 'impression' GROUP BY 1) s ON e.user_id = s.user_id
      WHERE event_type = 'impression' AND campaign_id IS NOT NULL)
GROUP BY 1
""")

COHORT_RETENTION = _q("""
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT user_id) AS active_customers,
       count(*) AS conversions, CAST(sum(CAST(revenue AS DECIMAL(38, 6))) AS DOUBLE) AS revenue,
       count(DISTINCT user_id) / any_value(cohort_size) AS retention_rate
FROM (SELECT c.user_id, CAST(date_trunc('month', c."timestamp") AS DATE) AS month, revenue, f.cohort_month,
             (SELECT count(*) FROM (SELECT min(date_trunc('month', "timestamp")) AS m FROM stg_conversions
                WHERE user_id IS NOT NULL GROUP BY user_id) WHERE m = f.cohort_month) AS cohort_size
      FROM stg_conversions c JOIN (
        SELECT user_id, CAST(date_trunc('month', min("timestamp")) AS DATE) AS cohort_month
        FROM stg_conversions GROUP BY 1) f ON c.user_id = f.user_id
      WHERE c."timestamp" IS NOT NULL)
GROUP BY 1, 2
""")

# Pairs every conversion with each of its touches, which only small tables allow.
TOUCH_ATTRIBUTION = _q("""
SELECT campaign_id, count(*) FILTER (i = 1) AS first_touch_conversions,
       coalesce(sum(rev) FILTER (i = 1), 0) AS first_touch_revenue,
       count(*) FILTER (i = n) AS last_touch_conversions,
       coalesce(sum(rev) FILTER (i = n), 0) AS last_touch_revenue,
       sum(1 / n) AS linear_conversions, sum(rev / n) AS linear_revenue
FROM (SELECT t.campaign_id, coalesce(c.revenue, 0) AS rev,
             row_number() OVER (PARTITION BY c.conversion_id ORDER BY t."timestamp", t.event_id) AS i,
             count(*) OVER (PARTITION BY c.conversion_id) AS n
      FROM stg_conversions c LEFT JOIN (
        SELECT * FROM stg_ad_events
        WHERE event_type IN ('impression', 'click') AND campaign_id IS NOT NULL) t
      ON t.user_id = c.user_id AND t."timestamp" <= c."timestamp")
GROUP BY 1
""")


def _as_of(column: str, table: str, key: str, others: tuple[str, ...]) -> str:
    """The column's value in the version of the key that held at the time of conversion ``c``."""
    held = 'coalesce(v._loaded_at <= c."timestamp", true)'
    ties = ", ".join(f"v.{c} DESC NULLS LAST" for c in others)
    return (f"(SELECT v.{column} FROM {table} v WHERE v.{key} = c.{key} ORDER BY {held} DESC, "
            f"CASE WHEN {held} THEN -epoch_us(v._loaded_at) ELSE epoch_us(v._loaded_at) END, "
            f"{ties} LIMIT 1)")


_PRODUCT = ("products", "product_id", ("name", "category", "price"))
SALES_AS_OF_PURCHASE = _q(f"""
SELECT conversion_id, "timestamp", user_id,
       {_as_of("segment", "users", "user_id", ("name", "email", "segment", "signup_date"))} AS segment,
       product_id, {_as_of("category", *_PRODUCT)} AS category,
       {_as_of("price", *_PRODUCT)} AS list_price, campaign_id,
       {_as_of("channel", "campaigns", "campaign_id", ("name", "channel", "start_date", "end_date"))} AS channel,
       revenue
FROM stg_conversions c
""")


RESOLVE_CUSTOMERS = r"""
WITH RECURSIVE
used AS (SELECT DISTINCT user_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz') AS email FROM users),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b USING (email) WHERE email <> ''),
reach AS (SELECT DISTINCT user_id AS a, user_id AS b FROM used
          UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
people AS (SELECT a AS user_id, min(b) AS person_id, count(*) AS account_count FROM reach GROUP BY a)
SELECT user_id, person_id, account_count FROM people
"""

BOUGHT_TOGETHER = _q("""
, bought AS (SELECT DISTINCT user_id, product_id FROM stg_conversions
             WHERE user_id IS NOT NULL AND product_id IN (SELECT product_id FROM stg_products)),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_customers
          FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id
             ORDER BY common_customers DESC, other_product_id) AS INT) AS rank FROM pairs)
SELECT product_id, rank, other_product_id, common_customers,
       common_customers / (SELECT count(*) FROM bought b WHERE b.product_id = r.product_id) AS share
FROM ranked r WHERE rank <= 10
""")

CONVERSION_PATHS = _q("""
, sales AS (SELECT * FROM stg_conversions WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
cuts AS (SELECT DISTINCT user_id, "timestamp" AS cut FROM sales),
touches AS (
  SELECT e.user_id, e."timestamp" AS seen, e.event_id, c.channel,
         (SELECT min(cut) FROM cuts WHERE cuts.user_id = e.user_id AND cut >= e."timestamp") AS cut
  FROM stg_ad_events e JOIN stg_campaigns c USING (campaign_id)
  WHERE e.event_type IN ('impression', 'click') AND c.channel IS NOT NULL),
turns AS (SELECT *, lag(channel) OVER (PARTITION BY user_id, cut ORDER BY seen, event_id) AS before
          FROM touches WHERE cut IS NOT NULL),
journeys AS (SELECT user_id, cut, min(seen) AS start, string_agg(channel, ' > ' ORDER BY seen, event_id) AS path
             FROM turns WHERE channel IS DISTINCT FROM before GROUP BY ALL)
SELECT coalesce(path, '') AS path, count(*) AS conversions, """ + _money("revenue") + """ AS revenue,
       avg(date_diff('microsecond', start, "timestamp") / 86400e6) AS avg_days
FROM sales s LEFT JOIN journeys j ON s.user_id = j.user_id AND s."timestamp" = j.cut GROUP BY 1
""")

REVENUE_RESTATEMENT = """
WITH moments AS (SELECT unnest(generate_series(TIMESTAMP '2020-01-01 00:05:00', TIMESTAMP '2035-01-01 00:05:00',
                                               INTERVAL 1 MONTH)) AS close_time),
closes AS (SELECT close_time FROM moments
           WHERE close_time >= (SELECT min(_loaded_at) FROM conversions)
             AND close_time < (SELECT max(_loaded_at) FROM conversions) + INTERVAL 1 MONTH
             AND close_time <= (SELECT min(close_time) FROM moments
                                WHERE close_time >= (SELECT max(_loaded_at) FROM conversions))),
versions AS (
  SELECT close_time, c.*, row_number() OVER (
           PARTITION BY close_time, conversion_id ORDER BY _loaded_at DESC, user_id DESC NULLS LAST,
           product_id DESC NULLS LAST, campaign_id DESC NULLS LAST, "timestamp" DESC NULLS LAST,
           revenue DESC NULLS LAST) AS place
  FROM closes JOIN conversions c ON c._loaded_at <= close_time),
sums AS (SELECT close_time, CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) AS n,
                coalesce(sum(CAST(revenue AS DECIMAL(38, 6))), 0) AS money
         FROM versions WHERE place = 1 AND "timestamp" IS NOT NULL GROUP BY ALL),
months AS (SELECT month, min(close_time) AS since FROM sums GROUP BY month),
reported AS (SELECT c.close_time, m.month, coalesce(n, 0) AS n, round(coalesce(money, 0), 2) AS revenue
             FROM months m JOIN closes c ON c.close_time >= since
             LEFT JOIN sums s ON s.close_time = c.close_time AND s.month = m.month)
SELECT close_time, month, CAST(n AS BIGINT) AS conversions, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY month ORDER BY close_time), 0) AS DOUBLE)
         AS revenue_change
FROM reported
"""


def _history(table: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f'"{c}" DESC NULLS LAST' for c in columns)
    lags = ", ".join(f'lag("{c}") OVER w AS "before_{c}"' for c in columns)
    changed = ", ".join(f"""CASE WHEN "{c}" IS DISTINCT FROM "before_{c}" THEN '{c}' END""" for c in columns)
    return f"""
SELECT '{table}' AS dataset, {key} AS record_key, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY {key} ORDER BY _loaded_at) AS valid_to, changed_columns
FROM (SELECT *, CASE WHEN first THEN [] ELSE list_filter([{changed}], lambda c: c IS NOT NULL) END AS changed_columns
      FROM (SELECT *, {lags}, row_number() OVER w = 1 AS first
            FROM (SELECT *, row_number() OVER (PARTITION BY {key}, _loaded_at ORDER BY {order}) AS place FROM {table})
            WHERE place = 1 WINDOW w AS (PARTITION BY {key} ORDER BY _loaded_at)))
WHERE first OR len(changed_columns) > 0"""


DIMENSION_HISTORY = "\nUNION ALL\n".join([
    _history("users", "user_id", ["name", "email", "segment", "signup_date"]),
    _history("products", "product_id", ["name", "category", "price"]),
    _history("campaigns", "campaign_id", ["name", "channel", "start_date", "end_date"])])


def by_query() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and name != "BASE"
            and isinstance(sql, str)}


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


# Row counts of the 18 results a full build publishes, in publication order.
BUILD_MODELS = "\nUNION ALL\n".join(
    _count_of(name, sql) for name, sql in [
        ("stg_users", STG_USERS), ("stg_products", STG_PRODUCTS),
        ("stg_campaigns", STG_CAMPAIGNS), ("stg_ad_events", STG_AD_EVENTS),
        ("stg_conversions", STG_CONVERSIONS),
        ("campaign_daily_performance", CAMPAIGN_DAILY_PERFORMANCE),
        ("channel_performance", CHANNEL_PERFORMANCE),
        ("platform_performance", PLATFORM_PERFORMANCE),
        ("daily_metrics", DAILY_METRICS), ("product_performance", PRODUCT_PERFORMANCE),
        ("campaign_insights", CAMPAIGN_INSIGHTS), ("campaign_summary", CAMPAIGN_SUMMARY),
        ("channel_metrics", CHANNEL_METRICS), ("platform_metrics", PLATFORM_METRICS),
        ("conversion_funnel", CONVERSION_FUNNEL), ("time_series", TIME_SERIES),
        ("product_sales", PRODUCT_SALES), ("category_performance", CATEGORY_PERFORMANCE),
    ])
