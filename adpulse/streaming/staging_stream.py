"""Structured Streaming upkeep of staged tables and the campaign-day fact.

Raw rows arrive as Parquet files in any number of micro-batches and in any
order.  Each micro-batch is reduced to one version per key and merged into
the staged table under the staging order, so an older version never
replaces a newer one and replaying a micro-batch changes nothing.  The file
source's checkpoint records the files already processed, so a restart
re-reads nothing.

Staged ad events and conversions are partitioned by event date, so a
micro-batch rewrites only the dates its rows touch (old dates of moved rows
included), and the fact, partitioned by date too, recomputes only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans import models
from adpulse.plans import staged_store as store
from adpulse.schemas import raw_schema
from adpulse.sources.catalog import Warehouse

def staged_table(warehouse: Warehouse, dataset: str) -> DataFrame:
    """The staged table kept by a stream, with the dataset's columns."""
    return store.read_staged(warehouse, dataset)


def apply_batch(warehouse: Warehouse, batch: DataFrame, dataset: str) -> list:
    """Merge one micro-batch into a staged table; return the event dates it touched.

    A stored version that sorts after the incoming one is kept, so the
    arrival order of versions does not matter and a replay changes nothing.
    """
    return store.merge_latest(warehouse, batch, dataset, keep_newer_stored=True)


def _run(query, timeout_s: float | None) -> None:
    query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stage_stream(spark: SparkSession, source: str, dataset: str, warehouse: Warehouse,
                 checkpoint: str, *, max_files_per_trigger: int | None = None,
                 timeout_s: float | None = None) -> DataFrame:
    """Process every file under ``source`` not yet in the checkpoint; return the staged table."""
    reader = spark.readStream.schema(raw_schema(dataset))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_batch(warehouse, batch, dataset)

    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query, timeout_s)
    return staged_table(warehouse, dataset)


def fact_stream(spark: SparkSession, events_source: str, conversions_source: str,
                warehouse: Warehouse, checkpoint: str, *,
                max_files_per_trigger: int | None = None,
                timeout_s: float | None = None) -> DataFrame:
    """Keep staged ad events, staged conversions and the fact current from two file streams.

    Both streams are read as one union, so a single micro-batch handler owns
    every write and the fact is never updated by two handlers at once.  Each
    micro-batch merges into staging, which records the dates it touched, and
    the fact then recomputes exactly those dates.  No watermark drops late
    rows.
    """
    def read(source: str, dataset: str) -> DataFrame:
        reader = spark.readStream.schema(raw_schema(dataset))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source).withColumn("_dataset", F.lit(dataset))

    union = read(events_source, "ad_events").unionByName(
        read(conversions_source, "conversions"), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        for dataset in ("ad_events", "conversions"):
            rows = (batch.filter(F.col("_dataset") == dataset)
                    .select(*raw_schema(dataset).fieldNames()))
            apply_batch(warehouse, rows, dataset)
        models.refresh_fact(warehouse, mode="changed_dates")

    query = (union.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query, timeout_s)
    return warehouse.read(models.WAREHOUSE, models.FACT).select(*models.campaign.FACT_COLUMNS)
