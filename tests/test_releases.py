"""Marts that are published together change together, wherever a run stops."""

import uuid

import pytest
from pyspark.sql import functions as F

from adpulse.operators import campaign
from adpulse.operators.staging import stage
from adpulse.plans import models, releases
from adpulse.schemas import raw_schema
from adpulse.sources.catalog import Warehouse
from adpulse.sources.datasets import land_batches
from tests import fixtures
from tests.test_incremental import same
from tests.test_restarts import Stop, _StopsAt

NAMES = ("campaign_insights", "time_series", "product_sales")


def _marts(spark, rows):
    return {name: spark.range(rows).selectExpr("id", "id % 2 AS part") for name in NAMES}


def _shown(spark, warehouse):
    """Rows of each mart, as a session of its own reads them."""
    reader = Warehouse(spark.newSession(), warehouse.root, warehouse.prefix)
    return [reader.read(releases.MARTS[name], name).count() for name in NAMES]


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, scratch, prefix=f"m{uuid.uuid4().hex[:8]}_")


def test_a_stopped_release_is_shown_in_full_or_not_at_all(spark, warehouse):
    releases.publish_release(warehouse, _marts(spark, 3))
    seen = []
    for statement in range(0, 200, 2):
        stopping = Warehouse(_StopsAt(spark, statement), warehouse.root, warehouse.prefix)
        try:
            releases.publish_release(stopping, _marts(spark, 5))
            break
        except Stop:
            seen.append(_shown(spark, warehouse))
            if seen[-1] == [5, 5, 5]:
                releases.withdraw_release(warehouse)
    assert [3, 3, 3] in seen and [5, 5, 5] in seen
    assert all(rows in ([3, 3, 3], [5, 5, 5]) for rows in seen)
    assert _shown(spark, warehouse) == [5, 5, 5]


def test_releases_are_withdrawn_in_turn_and_only_some_are_kept(spark, warehouse):
    names = [releases.publish_release(warehouse, _marts(spark, n), kept=3) for n in (1, 2, 0, 4)]
    assert releases.releases(warehouse) == names[:0:-1]
    rows = warehouse.read(releases.MARTS["time_series"], "time_series_releases")
    assert {r[0] for r in rows.select("_release").distinct().collect()} == {names[1], names[3]}
    assert _shown(spark, warehouse) == [4, 4, 4]
    assert releases.withdraw_release(warehouse) == names[2]
    assert _shown(spark, warehouse) == [0, 0, 0]
    assert releases.withdraw_release(warehouse) == names[1]
    assert _shown(spark, warehouse) == [2, 2, 2]
    with pytest.raises(ValueError):
        releases.withdraw_release(warehouse)


def test_marts_are_written_by_the_tasks_that_made_them(spark, warehouse):
    """Rows are not shuffled once more, so a sorted mart keeps its order from file to file."""
    for _ in range(2):  # the first release also creates the tables
        releases.publish_release(warehouse, {"time_series": spark.range(0, 40, 1, 4)})
        files = (warehouse.read(releases.MARTS["time_series"], "time_series").groupBy(F.input_file_name())
                 .agg(F.min("id"), F.max("id"), F.count("id")).collect())
        assert sorted(tuple(row)[1:] for row in files) == [(0, 9, 10), (10, 19, 10), (20, 29, 10), (30, 39, 10)]


def test_the_scheduled_job_releases_the_marts_of_each_load(spark, warehouse, scratch):
    """Two loads that land one after the other; the second changes what the first published."""
    landing = f"{scratch}/landing"
    raws = {name: spark.createDataFrame(rows, raw_schema(name)) for name, rows in fixtures.ROWS.items()}
    for release, time in enumerate((fixtures.L1, fixtures.L2), 1):
        for name, raw in raws.items():
            land_batches(raw.filter(F.col("_loaded_at") == F.lit(time)), landing, name)
        counts = {r.table_name: r.row_count for r in models.refresh_warehouse(spark, landing, warehouse).collect()}
        assert len(releases.releases(warehouse)) == release
        loaded = {name: stage(raw.filter(F.col("_loaded_at") <= F.lit(time)), name) for name, raw in raws.items()}
        fact = campaign.campaign_daily_performance(loaded["ad_events"], loaded["conversions"])
        assert counts["campaign_daily_performance"] == fact.count()
        shown = warehouse.read(releases.MARTS["campaign_insights"], "campaign_insights")
        assert same(shown, campaign.campaign_insights(fact, loaded["campaigns"]))
        sales = warehouse.read(releases.MARTS["product_sales"], "product_sales")
        assert {r.product_id: r.total_revenue for r in sales.collect()} == {
            "p1": 100.0 if release == 1 else 150.0, "p2": 100.0, "p3": None}
