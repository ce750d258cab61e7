"""Merging the many small landed batches into one folder per dataset and day.

The merged folders form a landing area of their own, which readers use instead of
the old one.  They have the same columns and keep every row's batch name, so raw
tables loaded from either hold the same rows and load times.  Each day is written
aside and takes its place by one renaming.  A run that stopped, or that finds new
batches of a merged day, adds the batches that are missing and nothing else.
A batch folder should be complete before it is merged.

Nothing is deleted: the small folders are left to the expiry rules of their area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import DATASETS, business_schema
from adpulse.session import grouped_listing, join_path, spread_partitioned_writes
from adpulse.sources.datasets import BATCH_COL, batch_time_of, list_batch_ids
from adpulse.sources.landing import draft_path, exists, put_in_place

RESULT = "dataset string, day date, batch_count bigint, row_count bigint"


def _read(spark: SparkSession, area: str, dataset: str) -> DataFrame:
    """Landed rows with their batch name, from small or from merged folders."""
    schema = business_schema(dataset).add(BATCH_COL, "string")
    with grouped_listing(spark):
        return spark.read.schema(schema).parquet(join_path(area, dataset)).select(*schema.fieldNames())


def _day_of(batch: str) -> str:
    return f"{batch[:4]}-{batch[4:6]}-{batch[6:8]}"


def compact_dataset(spark: SparkSession, landing: str, merged: str, dataset: str) -> None:
    """Bring a dataset's merged folders up to date with its landed batches."""
    known = set()
    if exists(spark, join_path(merged, dataset)):
        # One name per hour at most.
        known = {r[BATCH_COL] for r in _read(spark, merged, dataset).select(BATCH_COL).distinct().collect()}
    missing = [batch for batch in list_batch_ids(spark, landing, dataset) if batch not in known]
    if not missing:
        return
    draft = draft_path(merged)
    rows = _read(spark, landing, dataset)
    if known:
        rows = rows.where(F.col(BATCH_COL).isin(missing))
    day = F.to_date(batch_time_of(BATCH_COL)).cast("string")
    with spread_partitioned_writes(spark):
        rows.withColumn("day", day).hint("rebalance", "day").write.partitionBy("day").parquet(draft)
    run = draft.rsplit("/", 1)[-1]
    for day in sorted({_day_of(batch) for batch in missing}):
        made = join_path(draft, f"day={day}")
        if exists(spark, made):
            put_in_place(spark, made, join_path(merged, dataset, f"day={day}", f"run={run}"))


def compact_batches(spark: SparkSession, landing: str, merged: str) -> DataFrame:
    """Merge the landed batches of all datasets; returns batches and rows per day, as read back."""
    out = spark.createDataFrame([], RESULT)
    for dataset in DATASETS:
        compact_dataset(spark, landing, merged, dataset)
        if exists(spark, join_path(merged, dataset)):
            out = out.union(
                _read(spark, merged, dataset)
                .groupBy(F.to_date(batch_time_of(BATCH_COL)).alias("day"), BATCH_COL).agg(F.count("*").alias("n"))
                .groupBy("day").agg(F.count("*").alias("batch_count"), F.sum("n").alias("row_count"))
                .select(F.lit(dataset), "day", "batch_count", "row_count"))
    return out
