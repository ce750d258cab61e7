"""adpulse: marketing and e-commerce analytics on Spark.

Raw datasets (users, products, campaigns, ad events, conversions) arrive as
hourly batches of row versions.  The package stages the current version of
each record, keeps a campaign-day fact up to date, and publishes campaign,
channel, platform, funnel, time-series, product and category metrics, plus
data-quality checks, as Spark DataFrame plans.

Layout:
  schemas     fixed dataset schemas and keys
  functions/  shared column expressions (ratios, money sums, rounding, dates)
  sources/    Parquet datasets, landed batches, progress markers, catalog tables
  operators/  staging, marketing, time-series, product and quality operators
  plans/      the warehouse build and refresh, and ready-to-run jobs
  streaming/  Structured Streaming ingest and incremental staging
"""
