"""Stored staged tables and the dates their changes touch.

Staged ad events and conversions are stored partitioned by the calendar date
of their ``timestamp``.  Merging a set of new versions then rewrites only the
date partitions involved: the dates of the new versions and the dates of the
versions they replace (a correction may move a row to another day).  Those
touched dates are appended to a small pending-dates table, which the fact
refresh consumes, so a run stopped between the two steps loses nothing.

The customer, product and campaign dimensions have no event date; they are
stored whole and replaced on merge.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from adpulse.functions.metrics import event_date
from adpulse.operators.staging import (KEY_ID, keys_to_compare, newest_wins, scattered_keys, stage,
                                       stage_by_date, upsert)
from adpulse.schemas import key_of, raw_schema
from adpulse.session import spread_partitioned_writes
from adpulse.sources.catalog import STAGING, WAREHOUSE, Warehouse

PART = "_event_date"
PENDING = "_pending_dates"
#: A merge adds a file to each date it touches, and packs the dates that have more than this.
MOST_FILES = 20
PENDING_SCHEMA = StructType([StructField("dataset", StringType(), False),
                             StructField("date", DateType(), True)])


def staged_name(dataset: str) -> str:
    return f"stg_{dataset}"


def is_dated(dataset: str) -> bool:
    return "timestamp" in raw_schema(dataset).fieldNames()


def read_staged(warehouse: Warehouse, dataset: str) -> DataFrame:
    """The stored staged table with exactly the dataset's columns."""
    return warehouse.read(STAGING, staged_name(dataset)).select(*raw_schema(dataset).fieldNames())


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn(PART, event_date("timestamp"))


def date_filter(column: str, dates: list) -> F.Column:
    real = [d for d in dates if d is not None]
    cond = F.col(column).isin(real) if real else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(column).isNull()
    return cond


def store_staged(warehouse: Warehouse, df: DataFrame, dataset: str) -> DataFrame:
    """Replace a staged table in full with the given current records."""
    columns = raw_schema(dataset).fieldNames()
    if is_dated(dataset):
        warehouse.replace(_with_part(df.select(*columns)), STAGING, staged_name(dataset),
                          partition_by=[PART])
    else:
        warehouse.replace(df.select(*columns), STAGING, staged_name(dataset))
    return read_staged(warehouse, dataset)


def store_latest(warehouse: Warehouse, raw: DataFrame, dataset: str) -> DataFrame:
    """Replace a staged table in full with the current records of a log of versions."""
    raw = raw.select(*raw_schema(dataset).fieldNames())
    if not is_dated(dataset):
        return store_staged(warehouse, stage(raw, dataset), dataset)
    raw = _with_part(raw)
    current = stage_by_date(raw, dataset, PART, scattered_keys(raw, key_of(dataset), PART))
    warehouse.replace(current, STAGING, staged_name(dataset), partition_by=[PART], gather=False)
    return read_staged(warehouse, dataset)


def record_pending(warehouse: Warehouse, dataset: str, dates: list) -> None:
    if not dates:
        return
    rows = warehouse.spark.createDataFrame([(dataset, d) for d in dates], PENDING_SCHEMA)
    warehouse.append(rows, WAREHOUSE, PENDING)


def pending_dates(warehouse: Warehouse) -> list:
    """Dates changed in staging since the fact last consumed them (bounded by the calendar)."""
    if not warehouse.exists(WAREHOUSE, PENDING):
        return []
    rows = warehouse.read(WAREHOUSE, PENDING).select("date").distinct().collect()
    return sorted((r["date"] for r in rows), key=lambda d: (d is None, d))


def clear_pending(warehouse: Warehouse) -> None:
    empty = warehouse.spark.createDataFrame([], PENDING_SCHEMA)
    warehouse.replace(empty, WAREHOUSE, PENDING)


def merge_latest(warehouse: Warehouse, latest: DataFrame, dataset: str, *,
                 keep_newer_stored: bool = False) -> list:
    """Merge new row versions into the staged table; return the touched dates.

    ``keep_newer_stored`` makes a stored version that sorts after the incoming
    one win (streams may deliver versions in any order); otherwise every
    incoming version replaces the stored one (increments are newer by
    construction).  Dated tables rewrite only the touched date partitions,
    which are also recorded for the fact refresh.
    """
    key = key_of(dataset)
    columns = raw_schema(dataset).fieldNames()
    latest = latest.select(*columns)
    if not warehouse.exists(STAGING, staged_name(dataset)):
        store_latest(warehouse, latest, dataset)
        if not is_dated(dataset):
            return []
        dates = _distinct_dates(_with_part(read_staged(warehouse, dataset)))
        record_pending(warehouse, dataset, dates)
        return dates

    stored = warehouse.read(STAGING, staged_name(dataset))
    if not is_dated(dataset):
        current = stored.select(*columns)
        merged = (newest_wins(current, latest, dataset) if keep_newer_stored
                  else upsert(current, stage(latest, dataset), key))
        store_staged(warehouse, merged, dataset)
        return []

    scattered = None
    if keep_newer_stored:
        # Versions compete with the stored ones below, so each is shuffled once only.
        latest = _with_part(latest.filter(F.col(key).isNotNull()))
        scattered, compared = keys_to_compare(stored, latest, key, PART)
    else:
        latest = _with_part(stage(latest, dataset)).checkpoint(eager=True)
    if scattered is None:
        replaced = stored.join(latest.select(key), on=key, how="left_semi")
    else:  # other keys are replaced on the date of their new version
        replaced = stored.join(scattered, F.xxhash64(key) == scattered[KEY_ID], "left_semi")
    touched = _distinct_dates(latest.select(PART).unionByName(replaced.select(PART)))
    if not touched:
        return []
    record_pending(warehouse, dataset, touched)
    affected = stored.filter(date_filter(PART, touched)).select(*latest.columns)
    if keep_newer_stored:
        competing, settled = _split(affected, key, compared, _crowded(stored, touched))
        merged = stage_by_date(competing.unionByName(latest), dataset, PART, scattered).unionByName(settled)
    else:
        merged = upsert(affected, latest, key)
    with spread_partitioned_writes(merged.sparkSession):
        merged = merged.checkpoint(eager=True)
    present = set(_distinct_dates(merged))
    warehouse.replace_partitions(merged, STAGING, staged_name(dataset), partition_by=[PART],
                                 gather=not keep_newer_stored)
    emptied = [d for d in touched if d not in present]
    warehouse.drop_partitions(STAGING, staged_name(dataset), PART, emptied)
    return touched


def _split(stored: DataFrame, key: str, compared: DataFrame | None,
           crowded: list) -> tuple[DataFrame, DataFrame]:
    """Stored rows that a merge brings together with new ones, and those that it leaves where they are."""
    if compared is None:
        return stored, stored.filter(F.lit(False))
    packed = F.coalesce(date_filter(PART, crowded), F.lit(False))
    others = stored.filter(~packed)
    same_key = F.xxhash64(key) == compared[KEY_ID]
    return (stored.filter(packed).unionByName(others.join(compared, same_key, "left_semi")),
            others.join(compared, same_key, "left_anti"))


def _crowded(stored: DataFrame, dates: list) -> list:
    """Those of the dates that are stored in too many files."""
    files = Counter(path.split("/")[-2] for path in stored.inputFiles())
    return [d for d in dates
            if files[f"{PART}={'__HIVE_DEFAULT_PARTITION__' if d is None else d}"] > MOST_FILES]


def _distinct_dates(df: DataFrame) -> list:
    """Distinct partition dates of a frame; one per calendar day at most, so small."""
    rows = df.select(PART).distinct().collect()
    return sorted((r[PART] for r in rows), key=lambda d: (d is None, d))
