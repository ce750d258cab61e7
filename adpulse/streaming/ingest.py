"""Continuous ingest of landed batch files into the raw and staged tables.

Each dataset's landing folder is read as a file stream with the fixed
business schema; the ``batch_id`` folder name comes in as a partition column
and becomes the rows' ``_loaded_at``.  Every micro-batch is appended to the
raw table and merged into the staged table.  The stream checkpoint records
the files already processed, so a restart, or a run with no new files, adds
nothing.  A micro-batch is one load, named after the stream and its number: a
run that stops midway repeats it under the same name, which overwrites what it
had stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adpulse.schemas import DATASETS, business_schema
from adpulse.sources.catalog import RAW, STAGING, Warehouse
from adpulse.sources.datasets import BATCH_COL, batch_time_of, file_key_of
from adpulse.sources.loader import (LOAD_LOG, MERGED, create_raw_tables, plan_load, read_raw,
                                    record_step, store_load)
from adpulse.session import grouped_listing, join_path
from adpulse.plans.staged_store import staged_name
from adpulse.streaming.staging_stream import _run, apply_batch, staged_table

COUNTS_SCHEMA = StructType([StructField("dataset", StringType(), False),
                            StructField("raw_rows", LongType(), False),
                            StructField("staged_rows", LongType(), False)])


def _own_files(warehouse: Warehouse, dataset: str, batch: DataFrame, load: str) -> DataFrame:
    """Rows of the micro-batch whose file belongs to no other load."""
    log = warehouse.read_if_exists(RAW, LOAD_LOG)
    if log is None:
        return batch
    others = log.filter((F.col("dataset") == dataset) & (F.col("load") != load)).select("file")
    return batch.join(others, on="file", how="left_anti")


def ingest_dataset(spark: SparkSession, landing: str, dataset: str, warehouse: Warehouse,
                   checkpoint: str, *, max_files_per_trigger: int | None = None,
                   timeout_s: float | None = None) -> None:
    """Stream one dataset's landed files into its raw and staged tables."""
    schema = business_schema(dataset).add(BATCH_COL, StringType())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream_name = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = f"{stream_name}-{batch_id}"
        fresh = _own_files(warehouse, dataset, batch, load).checkpoint(eager=True)
        if fresh.isEmpty():
            return
        rows = fresh.select(*business_schema(dataset).fieldNames(),
                            batch_time_of(BATCH_COL).alias("_loaded_at"))
        plan_load(warehouse, dataset, load, fresh.select("file").distinct())
        store_load(warehouse, rows, dataset, load)
        apply_batch(warehouse, rows, dataset)
        record_step(warehouse, dataset, [load], MERGED)

    with grouped_listing(spark):
        stream = reader.parquet(join_path(landing, dataset)).select(
            "*", file_key_of(F.col("_metadata.file_path")).alias("file"))
        query = (stream.writeStream.foreachBatch(handle)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        _run(query, timeout_s)


def ingest_new_files(spark: SparkSession, landing: str, warehouse: Warehouse,
                     checkpoints: str, **options) -> DataFrame:
    """Ingest every dataset's new landed files; report raw and staged row counts."""
    create_raw_tables(warehouse)
    for dataset in DATASETS:
        ingest_dataset(spark, landing, dataset, warehouse, join_path(checkpoints, dataset),
                       **options)
    rows = []
    for dataset in DATASETS:
        raw_rows = read_raw(warehouse, dataset).count()
        staged_rows = (staged_table(warehouse, dataset).count()
                       if warehouse.exists(STAGING, staged_name(dataset)) else 0)
        rows.append((dataset, raw_rows, staged_rows))
    return spark.createDataFrame(rows, COUNTS_SCHEMA)
