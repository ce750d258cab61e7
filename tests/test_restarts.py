"""A run that stops between any two writes is completed by the next one."""

import glob
import uuid

import pytest
from pyspark.sql import functions as F

from adpulse.operators.staging import stage
from adpulse.plans import models, snapshots, staged_store
from adpulse.schemas import raw_schema
from adpulse.sources import datasets, loader
from adpulse.sources.catalog import Warehouse
from adpulse.streaming import ingest
from tests import fixtures
from tests.test_incremental import _moved_event_history, same

DATED = ("ad_events", "conversions")


class Stop(Exception):
    pass


def _stop(*args, **kwargs):
    raise Stop


def _run(spark, landing, warehouse):
    loader.load_raw(spark, landing, warehouse, only_new=True)
    models.merge_staging(warehouse, DATED)
    return models.refresh_fact(warehouse)


def _check(spark, warehouse, rows):
    """Raw tables, staging and the fact are what one run over everything makes."""
    raws = {name: spark.createDataFrame(rows[name], raw_schema(name)) for name in DATED}
    for name, raw in raws.items():
        assert same(loader.read_raw(warehouse, name), raw)
        assert same(models.staged(warehouse, name), stage(raw, name))
    fact = warehouse.read(models.WAREHOUSE, models.FACT).select(*models.campaign.FACT_COLUMNS)
    full = models.campaign.campaign_daily_performance(*(stage(raws[n], n) for n in DATED))
    assert same(fact, full.select(*models.campaign.FACT_COLUMNS))
    sales = models.products.daily_product_sales(stage(raws["conversions"], "conversions"))
    assert same(warehouse.read(models.WAREHOUSE, models.PRODUCT_DAILY), sales)


@pytest.fixture()
def history(spark, scratch):
    """Made-up rows of which the first load is in the warehouse and the second has landed."""
    rows = _moved_event_history()
    rows["ad_events"] += [
        ("e9", "u1", "c3", "click", None, "Web", fixtures.L1),
        ("e9", "u1", "c3", "click", fixtures.ts("2024-03-07 11:00:00"), "Web", fixtures.L2)]
    warehouse = Warehouse(spark, f"{scratch}/wh", prefix=f"r{uuid.uuid4().hex[:8]}_")
    landing = f"{scratch}/landing"

    def land(time):
        for name in DATED:
            raw = spark.createDataFrame(rows[name], raw_schema(name))
            datasets.land_batches(raw.filter(F.col("_loaded_at") == F.lit(time)), landing, name)

    land(fixtures.L1)
    return rows, warehouse, landing, land


#: Writes of one refresh in their order; a run is stopped before each of them in turn.
WRITES = [(loader, "store_load"), (loader, "record_step"), (staged_store, "record_pending"),
          (Warehouse, "replace_partitions"), (Warehouse, "drop_partitions"), (models, "record_step"),
          (models, "_fact_from"), (models.campaign, "daily_platform_counts"),
          (models.products, "daily_product_sales"),
          (staged_store, "clear_pending")]


def test_stopped_runs_are_taken_up(spark, history, monkeypatch):
    rows, warehouse, landing, land = history
    _run(spark, landing, warehouse)
    land(fixtures.L2)
    for place, name in WRITES:
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(place, name, _stop)
            _run(spark, landing, warehouse)
    _run(spark, landing, warehouse)
    _check(spark, warehouse, rows)


def test_rows_that_land_late_in_an_old_batch_reach_the_fact(spark, history):
    rows, warehouse, landing, land = history
    land(fixtures.L2)
    _run(spark, landing, warehouse)
    late = ("e10", "u2", "c2", "click", fixtures.ts("2024-02-01 10:00:00"), "Web", fixtures.L1)
    rows["ad_events"].append(late)
    (spark.createDataFrame([late], raw_schema("ad_events")).drop("_loaded_at")
     .write.mode("append").parquet(f"{landing}/ad_events/batch_id=20240601_000000"))
    _run(spark, landing, warehouse)
    _check(spark, warehouse, rows)


def test_stopped_stream_repeats_its_micro_batch(spark, history, scratch, monkeypatch):
    rows, warehouse, landing, land = history
    land(fixtures.L2)

    def run():
        for dataset in DATED:
            ingest.ingest_dataset(spark, landing, dataset, warehouse, f"{scratch}/{dataset}")

    for name in ("store_load", "apply_batch", "record_step"):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
            patch.setattr(ingest, name, _stop)
            run()
    run()
    _run(spark, landing, warehouse)
    _check(spark, warehouse, rows)


def test_new_dates_leave_earlier_dates_for_the_full_refresh(spark, history):
    rows, warehouse, landing, land = history
    _run(spark, landing, warehouse)
    land(fixtures.L2)
    loader.load_raw(spark, landing, warehouse, only_new=True)
    models.merge_staging(warehouse, DATED)
    models.refresh_fact(warehouse, mode="new_dates")
    models.refresh_fact(warehouse)
    _check(spark, warehouse, rows)


class _StopsAt:
    """A session that stops a run before its n-th SQL statement."""

    def __init__(self, spark, statement):
        self._spark, self._left = spark, statement

    def __getattr__(self, name):
        return getattr(self._spark, name)

    def sql(self, query):
        if not self._left:
            raise Stop
        self._left -= 1
        return self._spark.sql(query)


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_readers_see_old_or_new_rows_wherever_a_replacement_stops(spark, scratch, partition_by):
    old = spark.range(9).selectExpr("id", "id % 3 AS part")
    new = spark.range(20, 25).selectExpr("id", "'text' AS added", "id % 2 AS part")
    warehouse = Warehouse(spark, scratch, prefix=f"s{uuid.uuid4().hex[:8]}_")
    outcomes = []
    for statement in range(50):
        warehouse.replace(old, "marts", "report", partition_by=partition_by)
        try:
            Warehouse(_StopsAt(spark, statement), scratch, warehouse.prefix).replace(
                new, "marts", "report", partition_by=partition_by)
        except Stop:
            stopped = True
        else:
            stopped = False
        shown = Warehouse(spark.newSession(), scratch, warehouse.prefix).read("marts", "report")
        outcomes.append("added" in shown.columns)
        assert same(shown, new if outcomes[-1] else old)
        if not stopped:
            break
    assert not outcomes[0] and outcomes[-1] and not stopped
    # Two versions at most stay in the catalog, and no file of any is deleted.
    assert spark.sql(f"SHOW TABLES IN {warehouse.database('marts')} LIKE 'report__*'").count() <= 3
    assert len(glob.glob(f"{scratch}/marts/report__*")) >= 2 * len(outcomes) - 1


def test_keyed_table_keeps_its_rows_when_a_load_stops(spark, scratch):
    """The next run merges into the stored rows, not into nothing."""
    batch = spark.createDataFrame(fixtures.ROWS["ad_events"], raw_schema("ad_events"))
    prefix = f"k{uuid.uuid4().hex[:8]}_"
    warehouse = Warehouse(spark, scratch, prefix)
    snapshots.upsert_into(warehouse, batch, "ad_events")
    later = batch.filter("event_id = 'e1'")
    for statement in range(4):
        with pytest.raises(Stop):
            snapshots.upsert_into(Warehouse(_StopsAt(spark, statement), scratch, prefix), later, "ad_events")
    assert snapshots.upsert_into(warehouse, later, "ad_events").count() == 7
