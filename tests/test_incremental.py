"""Incremental paths equal full rebuilds; replays and restarts change nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import products
from adpulse.operators.staging import merge_increment, newest_wins, stage, upsert
from adpulse.plans import jobs, models
from adpulse.schemas import raw_schema
from adpulse.session import join_path
from adpulse.sources import datasets
from adpulse.sources.catalog import RAW, STAGING, WAREHOUSE, Warehouse
from adpulse.sources.loader import load_raw, store_load
from adpulse.streaming import ingest, staging_stream
from tests import fixtures


def same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_staging_is_idempotent_and_order_free(spark, odd):
    raw = jobs.raw(spark, odd, "ad_events")
    once = stage(raw, "ad_events")
    assert same(stage(once, "ad_events"), once)
    assert same(stage(raw.repartition(13), "ad_events"), once)
    assert once.count() == once.select("event_id").distinct().count()


@pytest.mark.parametrize("month", [2, 6, 11])
def test_merge_increment_equals_full_staging(spark, odd, month):
    raw = jobs.raw(spark, odd, "conversions")
    cut = F.lit(dt.datetime(2026, month, 1))
    stored = stage(raw.filter(F.col("_loaded_at") <= cut), "conversions")
    merged = merge_increment(stored, raw, "conversions")
    assert same(merged, stage(raw, "conversions"))
    assert same(merge_increment(merged, raw, "conversions"), merged)


def test_newest_wins_shuffles_each_version_once(spark, odd):
    raw = jobs.raw(spark, odd, "ad_events")
    merged = newest_wins(raw, raw, "ad_events")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_upsert_and_newest_wins(spark):
    schema = raw_schema("campaigns")
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    day = dt.date(2026, 1, 5)
    target = spark.createDataFrame([("a", "A", "Email", day, None, t2),
                                    ("b", "B", "Search", day, None, t1)], schema)
    source = spark.createDataFrame([("a", "A-old", "App", day, None, t1),
                                    ("c", "C", "Video", day, None, t1)], schema)
    plain = {r["campaign_id"]: r["name"] for r in upsert(target, source, "campaign_id").collect()}
    assert plain == {"a": "A-old", "b": "B", "c": "C"}
    guarded = {r["campaign_id"]: r["name"]
               for r in newest_wins(target, source, "campaigns").collect()}
    assert guarded == {"a": "A", "b": "B", "c": "C"}
    again = newest_wins(newest_wins(target, source, "campaigns"), source, "campaigns")
    assert same(again, newest_wins(target, source, "campaigns"))


def _moved_event_history():
    """The golden history plus an event that a correction moves to another day."""
    rows = {k: list(v) for k, v in fixtures.ROWS.items()}
    rows["ad_events"] += [
        ("e8", "u1", "c3", "impression", fixtures.ts("2024-03-05 10:00:00"), "Web", fixtures.L1),
        ("e8", "u1", "c3", "impression", fixtures.ts("2024-03-07 10:00:00"), "Web", fixtures.L2),
    ]
    return rows


def test_refresh_fact_changed_dates_equals_full_rebuild(spark, scratch):
    rows = _moved_event_history()
    wh = Warehouse(spark, join_path(scratch, "wh"), prefix="chg_")
    for name in ("ad_events", "conversions"):
        df = spark.createDataFrame(rows[name], raw_schema(name))
        store_load(wh, df.filter(F.col("_loaded_at") == F.lit(fixtures.L1)), name, "first")
    models.build_staging(wh, ("ad_events", "conversions"))
    models.build_fact(wh)
    assert dt.date(2024, 3, 5) in {r["date"] for r in wh.read(WAREHOUSE, models.FACT).collect()}
    for name in ("ad_events", "conversions"):
        df = spark.createDataFrame(rows[name], raw_schema(name))
        store_load(wh, df.filter(F.col("_loaded_at") == F.lit(fixtures.L2)), name, "second")
    models.merge_staging(wh, ("ad_events", "conversions"))
    fact = models.refresh_fact(wh, "changed_dates").select(*models.campaign.FACT_COLUMNS)
    full = models.campaign.campaign_daily_performance(
        stage(spark.createDataFrame(rows["ad_events"], raw_schema("ad_events")), "ad_events"),
        stage(spark.createDataFrame(rows["conversions"], raw_schema("conversions")), "conversions"),
    ).select(*models.campaign.FACT_COLUMNS)
    assert same(fact, full)
    assert dt.date(2024, 3, 5) not in {r["date"] for r in fact.collect()}
    before = sorted(map(tuple, fact.collect()), key=repr)
    again = models.refresh_fact(wh, "changed_dates").select(*models.campaign.FACT_COLUMNS)
    assert sorted(map(tuple, again.collect()), key=repr) == before


def test_landing_load_and_refresh(spark, scratch):
    folder = fixtures.write(spark, join_path(scratch, "tables"))
    landing = join_path(scratch, "landing")
    counts = {}
    for name in fixtures.ROWS:
        for r in datasets.land_batches(jobs.raw(spark, folder, name), landing, name).collect():
            counts[(name, r["batch_id"])] = r["row_count"]
    assert counts[("ad_events", "20240601_000000")] == 7
    assert counts[("ad_events", "20240601_010000")] == 1
    latest = datasets.read_latest_batch(spark, landing, "ad_events")
    assert [r["event_id"] for r in latest.collect()] == ["e3"]
    wh = Warehouse(spark, join_path(scratch, "wh"), prefix="land_")
    result = {r["table_name"]: r["row_count"]
              for r in models.refresh_warehouse(spark, landing, wh).collect()}
    assert result["stg_ad_events"] == 7 and result["campaign_daily_performance"] == 4
    assert wh.read(RAW, "users").count() == 4
    rerun = {r["table_name"]: r["row_count"]
             for r in models.refresh_warehouse(spark, landing, wh).collect()}
    assert rerun == result
    assert wh.read(RAW, "users").count() == 4
    load_raw(spark, landing, wh)
    assert wh.read(RAW, "users").count() == 8


def test_stream_restart_and_replay_change_nothing(spark, scratch):
    folder = fixtures.write(spark, join_path(scratch, "tables"))
    raw = jobs.raw(spark, folder, "ad_events")
    source, checkpoint = join_path(scratch, "in"), join_path(scratch, "chk")
    raw.filter(F.col("_loaded_at") == F.lit(fixtures.L2)).write.parquet(source)
    raw.filter(F.col("_loaded_at") == F.lit(fixtures.L1)).write.mode("append").parquet(source)
    wh = Warehouse(spark, join_path(scratch, "wh"), prefix="strm_")
    first = staging_stream.stage_stream(spark, source, "ad_events", wh, checkpoint,
                                        max_files_per_trigger=1)
    assert same(first, stage(raw, "ad_events"))
    again = staging_stream.stage_stream(spark, source, "ad_events", wh, checkpoint)
    assert same(again, stage(raw, "ad_events"))
    staging_stream.apply_batch(wh, raw.filter(F.col("_loaded_at") == F.lit(fixtures.L1)),
                               "ad_events")
    assert same(staging_stream.staged_table(wh, "ad_events"), stage(raw, "ad_events"))


def test_ingest_loads_each_file_once(spark, scratch):
    folder = fixtures.write(spark, join_path(scratch, "tables"))
    landing = join_path(scratch, "landing")
    for name in fixtures.ROWS:
        datasets.land_batches(jobs.raw(spark, folder, name), landing, name)
    wh = Warehouse(spark, join_path(scratch, "wh"), prefix="ing_")
    chk = join_path(scratch, "chk")
    first = {r["dataset"]: (r["raw_rows"], r["staged_rows"])
             for r in ingest.ingest_new_files(spark, landing, wh, chk).collect()}
    assert first["users"] == (4, 2) and first["ad_events"] == (8, 7)
    second = {r["dataset"]: (r["raw_rows"], r["staged_rows"])
              for r in ingest.ingest_new_files(spark, landing, wh, chk).collect()}
    assert second == first
    assert same(staging_stream.staged_table(wh, "users"), jobs.staged(spark, folder, "users"))
    assert wh.exists(STAGING, "stg_users")


def test_platform_from_daily_counts_equals_direct(spark, odd):
    from adpulse.operators import campaign

    events = jobs.staged(spark, odd, "ad_events")
    campaigns = jobs.staged(spark, odd, "campaigns")
    direct = campaign.campaign_platform(campaigns, events)
    via_days = campaign.campaign_platform_from_counts(
        campaigns, campaign.daily_platform_counts(events))
    assert same(direct, via_days)


def test_product_reports_from_daily_sums_equal_those_from_conversions(spark, odd):
    tables = [stage(jobs.raw(spark, odd, name), name) for name in ("products", "conversions", "campaigns")]
    items, conversions, campaigns = tables
    sums = products.daily_product_sales(conversions)
    for report, others in ((products.product_performance, ()), (products.product_monthly_sales, ()),
                           (products.category_monthly, ()), (products.category_performance, (campaigns,)),
                           (products.product_channel_sales, (campaigns,))):
        assert same(report(items, sums, *others), report(items, conversions, *others))
