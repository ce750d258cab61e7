"""Reading with the fixed schema, markers, appends and catalog publishing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.session import join_path
from adpulse.sources import datasets, markers
from adpulse.sources.catalog import Warehouse, materialize
from tests import fixtures


def test_fixed_schema_matches_by_name(spark, scratch):
    path = join_path(scratch, "events")
    rows = [("e1", "u1", "c1", "click", dt.datetime(2026, 1, 1, 10), fixtures.L1, "extra")]
    spark.createDataFrame(rows, "event_id string, user_id string, campaign_id string, "
                                "event_type string, timestamp timestamp_ntz, "
                                "_loaded_at timestamp_ntz, note string").write.parquet(path)
    df = datasets.read_dataset(spark, path, "ad_events")
    assert df.columns == ["event_id", "user_id", "campaign_id", "event_type", "timestamp",
                          "platform", "_loaded_at"]
    row = df.collect()[0]
    assert row["platform"] is None and row["event_type"] == "click"


def test_incompatible_type_fails(spark, scratch):
    path = join_path(scratch, "bad")
    spark.createDataFrame([(1, fixtures.L1)], "event_id int, _loaded_at timestamp_ntz") \
        .write.parquet(path)
    with pytest.raises(Exception):
        datasets.read_dataset(spark, path, "ad_events").collect()


def test_markers_parse_strictly(spark):
    # Marker rows made up for the test, including malformed text.
    rows = [("metadata/20260101_000331.json", "2026-01-01T00:03:31.503245"),
            ("metadata/20260102_010000.json", "2026-01-02T01:00:00"),
            ("metadata/bad.json", "yesterday"),
            ("metadata/20261399_000000.json", "2026-01-03 00:00:00")]
    df = spark.createDataFrame(rows, "marker_key string, last_timestamp string")
    got = {r["marker_key"]: (r["marker_ts"], r["batch_time"])
           for r in markers.read_load_marker(df).collect()}
    assert got["metadata/20260101_000331.json"] == (
        dt.datetime(2026, 1, 1, 0, 3, 31, 503245), dt.datetime(2026, 1, 1, 0, 3, 31))
    assert got["metadata/bad.json"] == (None, None)
    assert got["metadata/20261399_000000.json"] == (None, None)
    assert markers.latest_marker(df, "metadata/20260102_999999.json") == dt.datetime(2026, 1, 2, 1)
    assert markers.latest_marker(df, "metadata/2025") is None


def test_after_watermark(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1)), (2, dt.datetime(2026, 2, 1)),
                                (3, None)], "id int, ts timestamp_ntz")
    assert [r.id for r in markers.after_watermark(df, "ts", dt.datetime(2026, 1, 1)).collect()] == [2]
    assert markers.after_watermark(df, "ts", None).count() == 3


def test_append_keeps_duplicates(spark, scratch):
    folder = fixtures.write(spark, join_path(scratch, "tables"))
    conv = datasets.read_dataset(spark, join_path(folder, "conversions.parquet"), "conversions")
    path = join_path(scratch, "cumulative")
    datasets.append_dataset(conv, path)
    datasets.append_dataset(conv.filter(F.lit(False)), path)
    datasets.append_dataset(conv.filter(F.col("conversion_id") == "v1"), path)
    back = datasets.read_dataset(spark, path, "conversions")
    assert back.count() == 5
    assert back.filter(F.col("conversion_id") == "v1").count() == 2


def test_materialize_replaces_in_full(spark, scratch):
    wh = Warehouse(spark, join_path(scratch, "wh"), prefix="pub_")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    assert materialize(wh, first, "result", namespace="marts_marketing").count() == 2
    again = materialize(wh, first.filter("x = 1"), "result", namespace="marts_marketing")
    assert [r.x for r in again.collect()] == [1]
    with pytest.raises(TypeError):
        materialize(wh, first, "result_view", kind="view")


def test_view_of_a_query_is_read_by_other_sessions(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="lasting_")
    wh.replace(spark.range(2), "marts_marketing", "numbers")
    table = wh.name("marts_marketing", "numbers")
    materialize(wh, f"SELECT id FROM {table}", "shown", kind="view", namespace="marts_marketing")
    wh.replace(spark.range(5), "marts_marketing", "numbers")
    other = Warehouse(spark.newSession(), scratch, prefix="lasting_")
    assert other.read("marts_marketing", "shown").count() == 5
