"""Results on the hand-sized history, worked out by hand."""

import datetime as dt

import pytest

from adpulse.plans import jobs
from tests import fixtures


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return fixtures.write(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staging_keeps_latest_version(spark, folder):
    users = {r["user_id"]: r for r in jobs.stg_users(spark, folder).collect()}
    assert users["u1"]["segment"] == "B"
    assert len(users) == 2
    events = {r["event_id"]: r for r in jobs.stg_ad_events(spark, folder).collect()}
    assert len(events) == 7 and events["e3"]["event_type"] == "click"


def test_fact_and_daily_report(spark, folder):
    got = rows(jobs.campaign_insights(spark, folder), "campaign_id", "date", "impressions",
               "clicks", "conversions", "revenue", "ctr", "conversion_rate",
               "revenue_per_conversion", "revenue_per_impression", "_loaded_at")
    L1, L2 = fixtures.L1, fixtures.L2
    assert got == [
        ("c1", dt.date(2024, 1, 28), 2, 1, 1, 100.0, 50.0, 100.0, 100.0, 50.0, L2),
        ("c1", dt.date(2024, 1, 29), 0, 1, 1, 50.0, None, 100.0, 50.0, None, L2),
        ("c2", dt.date(2024, 2, 1), 1, 0, 0, 0.0, 0.0, None, None, 0.0, L1),
        ("c9", dt.date(2024, 2, 1), 0, 1, 1, 20.0, None, 100.0, 20.0, None, L1),
    ]


def test_campaign_platform_and_summary(spark, folder):
    assert rows(jobs.campaign_platform(spark, folder), "campaign_id", "platform") == [
        ("c1", "iOS"), ("c2", "Android"), ("c3", None)]
    summary = {r["campaign_id"]: r for r in jobs.campaign_summary(spark, folder).collect()}
    assert set(summary) == {"c1", "c2", "c3"}
    c1 = summary["c1"]
    assert (c1["total_impressions"], c1["total_clicks"], c1["total_conversions"],
            c1["total_revenue"], c1["rpm"]) == (2, 2, 2, 150.0, 75000.0)
    assert summary["c3"]["total_impressions"] is None and summary["c3"]["ctr"] is None


def test_funnel(spark, folder):
    got = {r["segment"]: (r["impressions"], r["clicks"], r["conversions"], r["revenue"])
           for r in jobs.conversion_funnel(spark, folder).collect()}
    assert got["All Campaigns"] == (3, 3, 3, 170.0)
    assert got["Channel: Email"] == got["Platform: iOS"] == (2, 2, 2, 150.0)
    assert got["Channel: Search"] == got["Platform: Android"] == (1, 0, 0, 0.0)


def test_time_series(spark, folder):
    weekly = rows(jobs.weekly_metrics(spark, folder), "week", "weekly_revenue")
    assert weekly == [(dt.date(2024, 1, 22), 100.0), (dt.date(2024, 1, 29), 70.0)]
    monthly = rows(jobs.monthly_metrics(spark, folder), "month", "monthly_revenue")
    assert monthly == [(dt.date(2024, 1, 1), 150.0), (dt.date(2024, 2, 1), 20.0)]
    avg7 = [r["revenue_7d_avg"] for r in jobs.moving_averages(spark, folder)
            .orderBy("date").collect()]
    assert avg7 == pytest.approx([100.0, 75.0, 170.0 / 3])
    ordered = [r["date"] for r in jobs.time_series(spark, folder).orderBy("date").collect()]
    assert ordered == sorted(ordered)


def test_products_and_categories(spark, folder):
    perf = {r["product_id"]: r for r in jobs.product_performance(spark, folder).collect()}
    assert (perf["p1"]["conversions"], perf["p1"]["revenue"]) == (2, 150.0)
    assert (perf["p3"]["conversions"], perf["p3"]["revenue"], perf["p3"]["_loaded_at"]) == (
        0, None, None)
    sales = {r["product_id"]: r for r in jobs.product_sales(spark, folder).collect()}
    assert sales["p3"]["monthly_sales"] == [] and sales["p3"]["sales_by_channel"] == []
    assert [(s["channel"], s["channel_conversions"], s["channel_revenue"])
            for s in sales["p2"]["sales_by_channel"]] == [("Search", 1, 80.0)]
    cats = {r["category"]: r for r in jobs.category_performance(spark, folder).collect()}
    running = cats["Running"]
    assert (running["product_count"], running["total_conversions"], running["total_revenue"],
            running["avg_revenue_per_product"], running["avg_price"]) == (2, 4, 250.0, 125.0, 62.5)
    assert [t["product_id"] for t in running["top_products"]] == ["p1", "p2"]
    training = cats["Training"]
    assert training["total_revenue"] is None
    assert [t["product_id"] for t in training["top_products"]] == ["p3"]


def test_quality_checks(spark, folder):
    dropped = rows(jobs.dropped_conversions(spark, folder), "conversion_id", "reason")
    assert dropped == [("v3", "no_ad_event_that_day")]
    recon = {r["campaign_id"]: r for r in jobs.revenue_reconciliation(spark, folder).collect()}
    assert (recon["c2"]["fact_conversions"], recon["c2"]["staged_conversions"]) == (0, 1)
    orphans = rows(jobs.orphan_references(spark, folder), "dataset", "column_name",
                   "referenced_id", "row_count")
    assert ("ad_events", "campaign_id", "c9", 1) in orphans
    assert ("conversions", "campaign_id", "c9", 1) in orphans
    dups = rows(jobs.duplicate_loads(spark, folder), "dataset", "batch_rows", "distinct_rows")
    assert dups == [("users", 3, 2)]
    violations = rows(jobs.key_violations(spark, folder), "dataset", "key_value", "row_count")
    assert ("users", "u1", 2) in violations and ("ad_events", "e3", 2) in violations


def test_flight_activity_and_segments(spark, folder):
    flight = {r["campaign_id"]: r for r in jobs.campaign_flight_activity(spark, folder).collect()}
    assert set(flight) == {"c1", "c2", "c3"}
    assert (flight["c1"]["events_in_flight"], flight["c1"]["conversions_in_flight"]) == (4, 2)
    assert (flight["c2"]["events_in_flight"], flight["c2"]["conversions_in_flight"]) == (2, 1)
    assert flight["c3"]["events_in_flight"] == 0 and flight["c3"]["revenue_outside_flight"] == 0.0
    segments = {r["segment"]: r for r in jobs.segment_sales(spark, folder).collect()}
    assert (segments["B"]["customers"], segments["B"]["buyers"], segments["B"]["conversions"],
            segments["B"]["revenue"]) == (1, 1, 2, 150.0)
    assert (segments[None]["customers"], segments[None]["buyers"],
            segments[None]["conversions"]) == (1, 1, 2)
