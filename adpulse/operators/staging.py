"""Staging: from a log of row versions to the current version of each key.

The latest version of a key is the one with the greatest ``_loaded_at``.  When
several different versions share that load time, the remaining columns decide,
compared in schema order, each descending with NULL last.  Exact repeats of a
row collapse into one.

All of it is a single hash-partitioned aggregation: ``max`` over a struct whose
first field is the load time.  Struct ordering compares fields left to right
and sorts NULL below any value, which is exactly the tie rule above.  The
aggregate is partial, so repeated versions are combined before the shuffle.

Tables stored by date need the rows of each date together, which would be a second
shuffle of all rows.  Nearly all keys have their versions on one date, so those are
compared within their date, and only the other keys are compared over all dates first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import shuffled
from adpulse.functions.metrics import wall_clock
from adpulse.schemas import DATASETS, LOADED_AT, key_of
from adpulse.session import written

KEY_ID = "_key_id"
#: Keys compared over all dates are known to every task, so there may be this many (8 bytes each).
MOST_SCATTERED = 1_000_000
#: Keys whose stored and new versions are compared are known to every task too, so that no other row moves.
MOST_COMPARED = 5_000_000
#: A key with more versions than this is reduced before its rows are brought together.
MOST_VERSIONS = 100
#: Rows of one date that a task takes; a larger date is shared out by key.
ROWS_OF_DATE = 1_000_000


def latest_per_key(df: DataFrame, key: str, order_col: str = LOADED_AT,
                   within: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL key: its latest version, all columns unchanged.

    ``within`` names columns that are equal in all versions of a key.
    """
    others = [c for c in df.columns if c not in (key, order_col, *within)]
    version = F.struct(F.col(order_col), *[F.col(c) for c in others])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(*within, key)
        .agg(F.max(version).alias("_latest"))
        .select(*within, key, *[F.col(f"_latest.{c}").alias(c) for c in others],
                F.col(f"_latest.{order_col}").alias(order_col))
    )


def stage(raw: DataFrame, dataset: str) -> DataFrame:
    """Current records of one dataset, in its raw column order."""
    return latest_per_key(raw, key_of(dataset)).select(*raw.columns)


def _day(date: str) -> F.Column:
    """A date as a number; rows without date share one."""
    return F.coalesce(F.unix_date(date), F.lit(-2**31))


def _is_scattered(date: str) -> F.Column:
    """Whether a group of versions lies on several dates, or is very large."""
    return (F.min(_day(date)) < F.max(_day(date))) | (F.count(F.lit(1)) > MOST_VERSIONS)


def scattered_keys(versions: DataFrame, key: str, date: str) -> DataFrame | None:
    """Hashes of the keys with versions on several dates, or with very many versions.

    Only a hash and a date of each row are shuffled.  A key that shares its hash with
    another may be listed too, which does no harm.  None if there are too many.
    """
    found = (
        versions.filter(F.col(key).isNotNull())
        .groupBy(F.xxhash64(key).alias(KEY_ID)).agg(_is_scattered(date).alias("scattered"))
        .filter("scattered").select(KEY_ID)
    )
    found = written(found, "scattered")
    return F.broadcast(found) if found.count() <= MOST_SCATTERED else None


def keys_to_compare(stored: DataFrame, new: DataFrame, key: str,
                    date: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Hashes of the scattered keys of both tables, and of all keys to compare in a merge.

    The second has the scattered keys and those found in both tables.  Stored rows of
    any other key stay as they are.  Either is None if it has too many.
    """
    both = stored.select(key, date, F.lit(True).alias("stored")).unionByName(
        new.select(key, date, F.lit(False).alias("stored")))
    found = written(
        both.filter(F.col(key).isNotNull())
        .groupBy(F.xxhash64(key).alias(KEY_ID))
        .agg(_is_scattered(date).alias("scattered"), (F.min("stored") < F.max("stored")).alias("in_both"))
        .filter("scattered or in_both").select(KEY_ID, "scattered"), "compared")
    n = found.agg(F.count(F.lit(1)).alias("all"), F.count_if("scattered").alias("scattered")).first()
    return (F.broadcast(found.filter("scattered").select(KEY_ID)) if n["scattered"] <= MOST_SCATTERED else None,
            F.broadcast(found.select(KEY_ID)) if n["all"] <= MOST_COMPARED else None)


def stage_by_date(versions: DataFrame, dataset: str, date: str,
                  scattered: DataFrame | None) -> DataFrame:
    """``stage``, with the current records of each date in one task, or a few for a large date.

    ``date`` is a column made from the event time, and ``scattered`` comes from
    ``scattered_keys`` of these versions, or of more.
    """
    key, columns = key_of(dataset), versions.columns
    versions = versions.filter(F.col(key).isNotNull()).withColumn(KEY_ID, F.xxhash64(key))
    if scattered is None:
        rows = latest_per_key(versions, key)
    else:
        rows = versions.join(scattered, KEY_ID, "left_anti").unionByName(
            latest_per_key(versions.join(scattered, KEY_ID, "left_semi"), key))
    shares = versions.groupBy(_day(date).alias("_day")).agg(
        F.ceil(F.count(F.lit(1)) / ROWS_OF_DATE).alias("_shares"))  # a row for each calendar day
    rows = (
        rows.withColumn("_day", _day(date)).join(F.broadcast(shares), "_day")
        .withColumn("_share", F.pmod(KEY_ID, "_shares")).select(*columns, "_share")
    )
    return latest_per_key(shuffled(rows, date, "_share"), key, within=(date, "_share")).select(*columns)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Matched keys take the source row; new keys are added; nothing is deleted."""
    kept = target.join(source.select(key).distinct(), on=key, how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def max_loaded_at(df: DataFrame | None):
    """Greatest load stamp of a stored table, or None when absent or empty."""
    if df is None:
        return None
    return df.agg(F.max(LOADED_AT)).first()[0]


def merge_increment(stored: DataFrame | None, raw: DataFrame, dataset: str) -> DataFrame:
    """Merge raw rows loaded after the stored table's newest load into it.

    The increment is reduced to one version per key before it replaces the
    stored row of that key.  An absent or empty stored table takes all rows.
    """
    watermark = max_loaded_at(stored)
    if watermark is None:
        return stage(raw, dataset)
    increment = stage(raw.filter(F.col(LOADED_AT) > wall_clock(watermark)), dataset)
    return upsert(stored.select(*raw.columns), increment, key_of(dataset))


def newest_wins(stored: DataFrame, batch: DataFrame, dataset: str) -> DataFrame:
    """Upsert in which an older version never replaces a newer stored one.

    Stored rows and all versions of the batch compete under the staging order in
    one aggregation, so applying the same batch twice changes nothing.
    """
    return stage(stored.unionByName(batch.select(*stored.columns)), dataset)


def key_violations(raw: DataFrame, dataset: str) -> DataFrame:
    """Keys of a raw table that are NULL or held by more than one row."""
    key = key_of(dataset)
    return (
        raw.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .select(F.lit(dataset).alias("dataset"), "key_value", "row_count")
    )


def all_key_violations(raws: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in DATASETS:
        part = key_violations(raws[name], name)
        out = part if out is None else out.unionByName(part)
    return out
