"""Views are read by other sessions and follow the tables under them."""

import os

import pytest

from adpulse.operators.staging import stage
from adpulse.plans import jobs, models, views
from adpulse.plans import staged_store as store
from adpulse.sources.catalog import INTERMEDIATE, Warehouse
from tests.compare import diff

DATASETS = ("products", "campaigns", "ad_events", "conversions")


def _store(spark, folder, warehouse, rows=None):
    for dataset in DATASETS:
        raw = jobs.raw(spark, folder, dataset)
        store.store_staged(warehouse, stage(raw if rows is None else raw.limit(rows), dataset), dataset)
    models.build_fact(warehouse)


@pytest.fixture(scope="module")
def reader(spark, data_dir):
    """Another session on a warehouse whose tables were replaced after publishing."""
    folder = os.path.join(data_dir, "odd")
    warehouse = jobs.fresh_warehouse(spark)
    _store(spark, folder, warehouse, rows=20)
    views.publish_views(warehouse)
    views.publish_views(warehouse)
    _store(spark, folder, warehouse)
    return Warehouse(spark.newSession(), warehouse.root, warehouse.prefix)


@pytest.mark.parametrize("name", sorted(views.VIEWS))
def test_view_shows_current_result(spark, data_dir, reader, name):
    expected = getattr(jobs, name)(spark, os.path.join(data_dir, "odd"))
    shown = reader.read(INTERMEDIATE, name)
    assert shown.columns == expected.columns
    assert diff(shown.collect(), expected.collect()) == []
