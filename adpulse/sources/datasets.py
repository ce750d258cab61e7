"""Reading and writing the datasets as Parquet.

Landed files follow one layout: ``<landing>/<dataset>/batch_id=<YYYYmmdd_HHMMSS>/``.
A batch folder holds the dataset's business columns only; its load time is
the batch id.  Because ``batch_id`` is a partition column, choosing batches is
a partition filter and Spark lists and reads only the chosen folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.ids import shuffled
from adpulse.functions.metrics import wall_clock
from adpulse.schemas import LOADED_AT, business_schema, raw_schema
from adpulse.session import COMPRESSION, grouped_listing, join_path, spread_partitioned_writes

BATCH_COL = "batch_id"


def read_dataset(spark: SparkSession, path: str, dataset: str, *, stamped: bool = True) -> DataFrame:
    """Read a dataset's Parquet files with its fixed schema, matching columns by name.

    A column missing from a file reads as NULL and extra columns are dropped;
    a column of an incompatible type makes the read fail.  ``stamped`` says
    whether the files carry ``_loaded_at`` (raw tables) or not (landed batches).
    """
    schema = raw_schema(dataset) if stamped else business_schema(dataset)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def append_dataset(df: DataFrame, path: str) -> None:
    """Add rows to a cumulative Parquet dataset, creating it when absent.

    Duplicates are kept: appending the same rows twice stores them twice.
    """
    df.write.mode("append").parquet(path)


def batch_id_of(ts_col) -> F.Column:
    """Batch folder name of a load time: ``YYYYmmdd_HHMMSS``.

    Made from the time's text, which no time zone touches, so two loads never
    share a name when clocks change.
    """
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.translate(F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19), " -:", "_")


def file_key_of(path) -> F.Column:
    """Names a landed file within its dataset: batch folder and file name."""
    return F.regexp_extract(path, "[^/]+/[^/]+$", 0)


def batch_time_of(batch_col) -> F.Column:
    """Load time named by a batch id, as a wall-clock timestamp; NULL if malformed."""
    c = F.col(batch_col) if isinstance(batch_col, str) else batch_col
    iso = F.concat(
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2),
        F.lit("T"), F.substring(c, 10, 2), F.lit(":"), F.substring(c, 12, 2), F.lit(":"),
        F.substring(c, 14, 2))
    return F.when(c.rlike(r"^\d{8}_\d{6}$"), iso.try_cast("timestamp_ntz"))


def land_batches(df: DataFrame, landing: str, dataset: str) -> DataFrame:
    """Write one Parquet folder per load batch of a stamped dataset.

    Rows are grouped by ``_loaded_at``; each group goes, without the stamp and
    in the fixed business schema, to ``<landing>/<dataset>/batch_id=<B>/``.
    Landing only adds files; nothing already landed is removed.  Hours
    without rows write nothing.  Returns the landed folders with their row
    counts.
    """
    schema = business_schema(dataset)
    target = join_path(landing, dataset)
    rows = (
        df.filter(F.col(LOADED_AT).isNotNull())
        .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields],
                batch_id_of(LOADED_AT).alias(BATCH_COL))
    )
    # Few files per batch; adaptive execution splits an oversized batch.
    rows = shuffled(rows, BATCH_COL, rebalance=True)
    with spread_partitioned_writes(df.sparkSession):
        rows.write.mode("append").partitionBy(BATCH_COL).parquet(target, compression=COMPRESSION)
    return landed_batches(df.sparkSession, landing, dataset)


def landed_batches(spark: SparkSession, landing: str, dataset: str) -> DataFrame:
    """Batch folders of a landed dataset with their row counts."""
    with grouped_listing(spark):
        rows = (spark.read.schema(business_schema(dataset).add(BATCH_COL, "string"))
                .parquet(join_path(landing, dataset)))
    return (
        rows.groupBy(BATCH_COL)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(dataset).alias("dataset"), BATCH_COL, "row_count")
    )


def list_batch_ids(spark: SparkSession, landing: str, dataset: str) -> list[str]:
    """Names of the batch folders of a dataset, from a directory listing.

    Only folder names are listed on the driver; no file is opened.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(join_path(landing, dataset))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    prefix = f"{BATCH_COL}="
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            names.append(name[len(prefix):])
    return sorted(names)


def read_batches(spark: SparkSession, landing: str, dataset: str,
                 batch_ids: list[str] | None = None,
                 files: list[str] | None = None) -> DataFrame:
    """Read landed batches as raw rows, stamped with their batch time.

    ``batch_ids`` restricts the read to those folders (a partition filter),
    ``files`` to those files, which are all that is opened then; without
    either, every batch is read.
    """
    schema = business_schema(dataset).add(BATCH_COL, "string")
    root = join_path(landing, dataset)
    with grouped_listing(spark):
        df = spark.read.schema(schema).option("basePath", root).parquet(*(files or [root]))
    if batch_ids is not None:
        df = df.filter(F.col(BATCH_COL).isin(list(batch_ids)))
    return df.select(*business_schema(dataset).fieldNames(),
                     batch_time_of(BATCH_COL).alias(LOADED_AT))


def read_latest_batch(spark: SparkSession, landing: str, dataset: str) -> DataFrame | None:
    """Only the newest landed batch of a dataset, or None when it has none."""
    ids = list_batch_ids(spark, landing, dataset)
    if not ids:
        return None
    return read_batches(spark, landing, dataset, [ids[-1]])


def latest_batch(df: DataFrame) -> DataFrame:
    """Rows of a stamped table that belong to its newest load.

    The newest stamp is found first from the single ``_loaded_at`` column;
    the second pass filters on it as a literal, which Parquet row-group
    statistics use to skip older data.
    """
    newest = df.agg(F.max(LOADED_AT)).first()[0]
    if newest is None:
        return df.filter(F.lit(False))
    return df.filter(F.col(LOADED_AT) == wall_clock(newest))
