"""Staged tables are stored by date with one shuffle of their rows, and packed well."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from adpulse.operators import staging
from adpulse.plans import jobs, staged_store
from adpulse.schemas import raw_schema
from adpulse.session import setting
from adpulse.sources.catalog import Warehouse
from adpulse.sources.loader import store_load
from tests.test_incremental import _moved_event_history, same

PART = staged_store.PART


@pytest.fixture(scope="module")
def versions(spark, data_dir):
    """Ad events of the test tables, with made-up corrections that move, date or undate an event."""
    raw = jobs.raw(spark, os.path.join(data_dir, "odd"), "ad_events")
    late = F.lit(dt.datetime(2027, 1, 1)).cast("timestamp_ntz")
    some = raw.filter(F.crc32("event_id") % 50 == 0).withColumn("_loaded_at", late)
    moved = some.withColumn("timestamp", F.when(F.crc32("event_id") % 100 == 0,
                                                F.col("timestamp") + F.expr("INTERVAL 9 DAYS")))
    return raw.unionByName(moved).withColumn(PART, F.to_date("timestamp"))


@pytest.mark.parametrize("limits", [{}, {"MOST_SCATTERED": 0}, {"MOST_VERSIONS": 1}, {"ROWS_OF_DATE": 5}])
def test_rows_of_a_date_come_together_and_equal_staging(spark, versions, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(staging, name, value)
    scattered = staging.scattered_keys(versions, "event_id", PART)
    assert (scattered is None) == ("MOST_SCATTERED" in limits)
    current = staging.stage_by_date(versions, "ad_events", PART, scattered)
    assert same(current, staging.stage(versions, "ad_events"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        tasks = current.select(PART, F.spark_partition_id().alias("task")).distinct().groupBy(PART).count()
        most = tasks.agg(F.max("count")).first()[0]
    assert (most == 1) == ("ROWS_OF_DATE" not in limits)


@pytest.mark.parametrize("limits", [{}, {"MOST_SCATTERED": 0}, {"MOST_COMPARED": 0}, {"MOST_VERSIONS": 1}])
def test_merging_moves_new_rows_only(spark, scratch, versions, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(staging, name, value)
    monkeypatch.setattr(staged_store, "MOST_FILES", 2)
    shuffled = []
    by_date = staging.stage_by_date

    def watched(rows, *args):
        shuffled.append(rows.count())
        return by_date(rows, *args)

    monkeypatch.setattr(staged_store, "stage_by_date", watched)
    warehouse = Warehouse(spark, scratch, prefix=f"z{uuid.uuid4().hex[:8]}_")
    raw = versions.filter(F.coalesce(PART, F.lit(dt.date(2026, 3, 1))) < dt.date(2026, 3, 8)).filter(
        F.coalesce(PART, F.lit(dt.date(2026, 3, 1))) >= dt.date(2026, 2, 20)).drop(PART)
    share = F.pmod(F.xxhash64(*raw.columns), F.lit(4))
    for part in range(4):  # versions of a key arrive in any order
        staged_store.merge_latest(warehouse, raw.filter(share == part), "ad_events", keep_newer_stored=True)
    assert same(staged_store.read_staged(warehouse, "ad_events"), staging.stage(raw, "ad_events"))
    # The second merge finds dates of one file each, so their rows stay unless a new version came.
    new = raw.filter(share == 1).count()
    assert (shuffled[1] < 1.5 * new) == ("MOST_COMPARED" not in limits)
    folders = glob.glob(f"{scratch}/staging/stg_ad_events__*/{PART}=*")
    assert max(len(glob.glob(f"{folder}/*.parquet")) for folder in folders) <= 4


def test_stored_files_are_packed(spark, scratch):
    warehouse = Warehouse(spark, scratch, prefix=f"z{uuid.uuid4().hex[:8]}_")
    raw = spark.createDataFrame(_moved_event_history()["ad_events"], raw_schema("ad_events"))
    store_load(warehouse, raw, "ad_events", "first")
    for _ in range(2):  # stored in full, then merged into
        staged_store.merge_latest(warehouse, raw, "ad_events", keep_newer_stored=True)
    for table in ("raw/ad_events", "staging/stg_ad_events__*"):
        files = glob.glob(f"{scratch}/{table}/**/*.parquet", recursive=True)
        assert files and all(f.endswith(".zstd.parquet") for f in files)
