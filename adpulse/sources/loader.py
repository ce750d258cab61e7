"""Loading landed batch files into the raw tables.

Each landed file belongs to the raw table named by the first segment of its
path under the landing folder; ``metadata/`` holds progress markers and is
skipped.  Rows are stamped with their batch time as ``_loaded_at`` and
appended.  The raw tables are logs: loading a batch twice appends it twice,
and staging collapses the copies.  The scheduled refresh loads only files
that no load has yet.

A load goes through three steps, each of which can be repeated: its files are
listed, its rows are stored as a partition of their own, and they are merged
into staging.  A run that stops anywhere is taken up by the next one, which
neither loses rows nor stores them twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import DATASETS, raw_schema
from adpulse.session import COMPRESSION
from adpulse.sources.catalog import RAW, Warehouse
from adpulse.sources.datasets import read_batches

MARKER_FOLDER = "metadata"
LOAD_LOG = "_loaded_files"
LOAD_STEPS = "_load_steps"
STEPS_SCHEMA = "dataset string, load string, step string"
STORED, MERGED = "stored", "merged"
LOAD = "_load"


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create the five typed raw tables when absent, with one partition for each load."""
    for dataset in DATASETS:
        ddl = raw_schema(dataset).toDDL()
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.name(RAW, dataset)} ({ddl}, {LOAD} STRING) "
            f"USING parquet OPTIONS (compression '{COMPRESSION}') PARTITIONED BY ({LOAD})")


def landed_folders(spark: SparkSession, landing: str) -> list[str]:
    """First-level folders of the landing area that hold a dataset's batches."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(n for n in names if n in DATASETS and n != MARKER_FOLDER)


def load_raw(spark: SparkSession, landing: str, warehouse: Warehouse, *,
             only_new: bool = False) -> dict[str, list[str]]:
    """Append landed batches to their raw tables, stamped with the batch time.

    With ``only_new``, files that belong to a load already are skipped; a file
    that arrives later in a known batch folder is new.  Loads that a stopped run
    left unfinished are done again with their own files.  Returns the batch ids
    loaded per dataset.
    """
    create_raw_tables(warehouse)
    loaded: dict[str, list[str]] = {}
    for dataset in landed_folders(spark, landing):
        rows = read_batches(spark, landing, dataset)
        files = {"/".join(f.split("/")[-2:]): f for f in rows.inputFiles()}
        loads = _unfinished_loads(warehouse, dataset) if only_new else {}
        new = _unknown_files(warehouse, dataset, list(files)) if only_new else list(files)
        if new:
            load = uuid.uuid4().hex
            plan_load(warehouse, dataset, load,
                      spark.createDataFrame([(f,) for f in new], "file string"))
            loads[load] = new
        for load, names in loads.items():
            paths = sorted(files[n] for n in names if n in files)
            if paths and len(paths) < len(files):
                part = read_batches(spark, landing, dataset, files=paths)
            else:
                part = rows if paths else rows.limit(0)
            store_load(warehouse, part, dataset, load)
            loaded[dataset] = sorted(set(loaded.get(dataset, []))
                                     | {n.split("/")[0].partition("=")[2] for n in names})
    return loaded


def plan_load(warehouse: Warehouse, dataset: str, load: str, files: DataFrame) -> None:
    """Assign files to a load, before any of their rows are stored."""
    log = warehouse.read_if_exists(RAW, LOAD_LOG)
    if log is None or log.filter(F.col("load") == load).isEmpty():
        warehouse.append(files.select(F.lit(dataset).alias("dataset"), "file",
                                      F.lit(load).alias("load")), RAW, LOAD_LOG)


def store_load(warehouse: Warehouse, rows: DataFrame, dataset: str, load: str) -> None:
    """Store a load's rows as its own partition of the raw table.

    Doing it again overwrites that partition, so a repeated load adds nothing.
    """
    create_raw_tables(warehouse)
    warehouse.replace_partitions(rows.withColumn(LOAD, F.lit(load)), RAW, dataset,
                                 partition_by=[LOAD], gather=False)
    record_step(warehouse, dataset, [load], STORED)


def record_step(warehouse: Warehouse, dataset: str, loads: list[str], step: str) -> None:
    """Note that the loads have been stored in the raw table, or merged into staging."""
    if loads:
        warehouse.append(warehouse.spark.createDataFrame([(dataset, load, step) for load in loads],
                                                         STEPS_SCHEMA), RAW, LOAD_STEPS)


def unmerged_loads(warehouse: Warehouse, dataset: str) -> list[str]:
    """Loads stored but not yet merged into staging: those since the last finished merge."""
    steps = warehouse.read_if_exists(RAW, LOAD_STEPS)
    if steps is None:
        return []
    open_loads = (steps.filter(F.col("dataset") == dataset).groupBy("load")
                  .agg(F.bool_or(F.col("step") == MERGED).alias("merged"))
                  .filter(~F.col("merged")))
    return sorted(row["load"] for row in open_loads.collect())


def _unfinished_loads(warehouse: Warehouse, dataset: str) -> dict[str, list[str]]:
    """Files of the loads that were planned and never stored."""
    log = warehouse.read_if_exists(RAW, LOAD_LOG)
    if log is None:
        return {}
    planned = log.filter(F.col("dataset") == dataset)
    steps = warehouse.read_if_exists(RAW, LOAD_STEPS)
    if steps is not None:
        planned = planned.join(steps.filter(F.col("dataset") == dataset), "load", "left_anti")
    return {row["load"]: row["files"] for row in
            planned.groupBy("load").agg(F.collect_set("file").alias("files")).collect()}


def _unknown_files(warehouse: Warehouse, dataset: str, files: list[str]) -> list[str]:
    """Those of the files that no load has."""
    log = warehouse.read_if_exists(RAW, LOAD_LOG)
    if log is None or not files:
        return files
    listed = warehouse.spark.createDataFrame([(f,) for f in files], "file string")
    known = log.filter(F.col("dataset") == dataset)
    return [row["file"] for row in listed.join(known, "file", "left_anti").collect()]


def loaded_file_count(warehouse: Warehouse) -> int:
    """Number of landed files that loads were given, over all datasets."""
    return warehouse.row_count(RAW, LOAD_LOG) if warehouse.exists(RAW, LOAD_LOG) else 0


def read_raw(warehouse: Warehouse, dataset: str, loads: list[str] | None = None) -> DataFrame:
    """Raw rows of a dataset, of all loads or, by partition pruning, of the given ones."""
    rows = warehouse.read(RAW, dataset)
    if loads is not None:
        rows = rows.filter(F.col(LOAD).isin(loads))
    return rows.select(*raw_schema(dataset).fieldNames())
