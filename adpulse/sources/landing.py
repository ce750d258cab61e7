"""Landing runs that go on from where the last one stopped.

A run lands the rows that are newer than the saved marker, as one batch folder
per dataset named by the run's time, and then saves its own time as the marker.

Rows are written to a folder of the run's own and take their place by one
renaming, so a batch folder is always complete.  A run that stopped is simply
started again: it lands what is missing and leaves the rest as it is, for its
own marker, which comes last, is not among those that it reads.  This needs a
file system that renames folders in one step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.metrics import wall_clock
from adpulse.schemas import business_schema
from adpulse.session import join_path
from adpulse.sources.datasets import BATCH_COL
from adpulse.sources.loader import MARKER_FOLDER
from adpulse.sources.markers import after_watermark, latest_marker


def _files(spark: SparkSession, path: str):
    """The path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _files(spark, path)
    return files.exists(place)


def draft_path(landing: str) -> str:
    """A new name in the landing area that no reader looks at."""
    return join_path(landing, "_drafts", uuid.uuid4().hex)


def put_in_place(spark: SparkSession, made: str, path: str) -> None:
    """Give what this run has made its final name, unless that is taken."""
    (source, files), (target, _) = _files(spark, made), _files(spark, path)
    files.mkdirs(target.getParent())
    if not files.exists(target) and not files.rename(source, target) and not files.exists(target):
        raise OSError(f"could not rename {made} to {path}")


def saved_markers(spark: SparkSession, landing: str) -> DataFrame | None:
    """The markers of all runs (``marker_key``, ``last_timestamp``), or None before the first."""
    folder = join_path(landing, MARKER_FOLDER)
    if not exists(spark, folder):
        return None
    return (spark.read.schema("last_timestamp string").json(folder).select(
        F.concat(F.lit(f"{MARKER_FOLDER}/"), F.col("_metadata.file_name")).alias("marker_key"), "last_timestamp"))


def save_marker(spark: SparkSession, landing: str, time: dt.datetime) -> str:
    """Save a run's time as the marker for the next run; returns the marker's key."""
    key = f"{MARKER_FOLDER}/{time:%Y%m%d_%H%M%S}.json"
    draft = draft_path(landing)
    place, files = _files(spark, draft)
    out = files.create(place)
    try:
        out.write(bytearray(f'{{"last_timestamp": "{time.isoformat()}"}}'.encode()))
    finally:
        out.close()
    put_in_place(spark, draft, join_path(landing, key))
    return key


def land_new_rows(spark: SparkSession, offered: dict[str, DataFrame], landing: str,
                  run_time: dt.datetime) -> DataFrame:
    """Land the offered rows that are later than the marker of the last run, and save this run's.

    Without a marker all rows land.  A dataset without new rows gets no folder; the
    marker is saved all the same.  Returns the landed rows per dataset and the marker
    as read back.
    """
    batch = f"{run_time:%Y%m%d_%H%M%S}"
    own_key = f"{MARKER_FOLDER}/{batch}.json"
    markers = saved_markers(spark, landing)
    marker = None if markers is None else latest_marker(markers.where(F.col("marker_key") < own_key))
    counts = {}
    for dataset, rows in offered.items():
        schema = business_schema(dataset)
        folder = join_path(landing, dataset, f"{BATCH_COL}={batch}")
        new = after_watermark(rows, "timestamp", marker).select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if not exists(spark, folder) and not new.isEmpty():
            draft = draft_path(landing)
            new.write.parquet(draft)
            put_in_place(spark, draft, folder)
        counts[dataset] = (spark.read.schema(schema).parquet(folder).count()
                           if exists(spark, folder) else 0)
    key = save_marker(spark, landing, run_time)
    saved = saved_markers(spark, landing).where(F.col("marker_key") == key).first()
    return spark.createDataFrame([*counts.items()], "dataset string, row_count bigint").select(
        wall_clock(run_time).alias("run_time"), "dataset", "row_count",
        F.lit(saved["marker_key"]).alias("marker_key"), F.lit(saved["last_timestamp"]).alias("last_timestamp"))
