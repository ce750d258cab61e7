"""Keyed snapshot tables fed from the newest landed batch of each dataset.

Each landed batch of this path is a full snapshot, so only the newest one is
read: a partition filter on its batch id, found from the folder listing.  It
is reduced to one row per key and upserted into the keyed table: matched keys
take every column from the batch, new keys are added, nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.staging import stage, upsert
from adpulse.schemas import DATASETS, key_of
from adpulse.sources.catalog import Warehouse
from adpulse.sources.datasets import read_latest_batch

KEYED = "keyed"


def upsert_into(warehouse: Warehouse, batch: DataFrame, dataset: str,
                namespace: str = KEYED) -> DataFrame:
    """Upsert one batch into the keyed table of a dataset, creating it if absent."""
    latest = stage(batch, dataset)
    stored = warehouse.read_if_exists(namespace, dataset)
    merged = latest if stored is None else upsert(stored, latest, key_of(dataset))
    return warehouse.replace(merged, namespace, dataset)


def load_latest_snapshots(spark: SparkSession, landing: str, warehouse: Warehouse,
                          namespace: str = KEYED) -> dict[str, DataFrame]:
    """For each dataset with landed batches, upsert its newest batch; skip the others."""
    out = {}
    for dataset in DATASETS:
        batch = read_latest_batch(spark, landing, dataset)
        if batch is None:
            continue
        out[dataset] = upsert_into(warehouse, batch, dataset, namespace)
    return out
