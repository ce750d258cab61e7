"""Loading landed files, replacing tables and refreshing the fact when things go differently."""

import uuid

import pytest
from pyspark.sql import functions as F

from adpulse.sources.catalog import MARTS_MARKETING, RAW, Warehouse
from adpulse.sources.datasets import batch_id_of
from adpulse.sources.loader import load_raw, read_raw
from adpulse.streaming import ingest


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, scratch, prefix=f"t{uuid.uuid4().hex[:8]}_")


def _land(spark, folder, first, last):
    """One file of made-up users in a batch folder that may hold others."""
    (spark.range(first, last).select(
        F.col("id").cast("string").alias("user_id"), F.lit("n").alias("name"), F.lit("e").alias("email"),
        F.lit("Teams").alias("segment"), F.lit("2026-01-01").cast("date").alias("signup_date"))
     .coalesce(1).write.mode("append").parquet(f"{folder}/users/batch_id=20260101_000500"))


def test_late_file_of_a_known_batch_is_loaded_once(spark, scratch, warehouse):
    landing = f"{scratch}/landing"
    _land(spark, landing, 0, 5)
    assert load_raw(spark, landing, warehouse, only_new=True) == {"users": ["20260101_000500"]}
    _land(spark, landing, 5, 10)
    load_raw(spark, landing, warehouse, only_new=True)
    assert load_raw(spark, landing, warehouse, only_new=True) == {}
    assert sorted(int(r[0]) for r in read_raw(warehouse, "users").select("user_id").collect()) == list(range(10))


def test_files_of_one_batch_in_two_micro_batches(spark, scratch, warehouse):
    landing = f"{scratch}/landing"
    _land(spark, landing, 0, 5)
    _land(spark, landing, 5, 10)
    for _ in range(2):
        ingest.ingest_dataset(spark, landing, "users", warehouse, f"{scratch}/checkpoint",
                              max_files_per_trigger=1)
    assert warehouse.row_count(RAW, "users") == 10
    assert ingest.staged_table(warehouse, "users").count() == 10


def test_failed_replace_keeps_the_published_table(spark, warehouse):
    warehouse.replace(spark.range(3), MARTS_MARKETING, "mart")
    broken = spark.range(5).select(F.when(F.col("id") > 3, F.raise_error("stop")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        warehouse.replace(broken, MARTS_MARKETING, "mart")
    assert warehouse.row_count(MARTS_MARKETING, "mart") == 3
    own = warehouse.read(MARTS_MARKETING, "mart")
    assert warehouse.replace(own.union(own), MARTS_MARKETING, "mart").count() == 6


def test_batch_names_do_not_follow_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("select timestamp_ntz'2026-03-08 02:05:00' t union all select timestamp_ntz'2026-03-08 03:05:00'")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        names = {r[0] for r in times.select(batch_id_of("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert names == {"20260308_020500", "20260308_030500"}
