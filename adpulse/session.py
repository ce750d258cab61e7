"""Where jobs keep their stored state.

Stored tables, landed files and streaming checkpoints live in the shared
folder that the cluster names in ``spark.checkpoint.dir``.  Every job run takes
a fresh sub-folder of it, so runs never step on each other's files.  Only a
local session without that setting (a test or a laptop) gets a private folder
of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Of stored Parquet files.  Ids are long random texts, which it packs into about half of Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions if missing."""
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A folder of its own for one job run, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    The table cuts the lineage: what reads it later survives a lost executor and
    does not compute ``df`` again.  A join with it has a shuffle on either side, so
    adaptive execution can split a hot key, which it cannot do while one side is
    still being aggregated by that key.  Every call takes a folder of its own.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """A session setting that holds for one block of code."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def grouped_listing(spark: SparkSession):
    """List many small folders in a few tasks per core instead of one task each.

    Landing areas hold thousands of batch folders; a task per folder costs more
    than the listing itself.
    """
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(4 * spark.sparkContext.defaultParallelism))


def spread_partitioned_writes(spark: SparkSession):
    """Keep enough writer tasks for writes into many partition folders.

    Adaptive execution merges small shuffle partitions (under
    ``minPartitionSize``) into few tasks.  For a write into many partition
    folders the cost is per file, not per byte, so during such writes the
    floor is dropped: partitions are sized from the data over the default
    parallelism, and oversized ones are still split.
    """
    return setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
