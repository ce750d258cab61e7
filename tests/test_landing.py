"""Landing runs that continue from a marker; the rows are made up for the tests."""

import datetime as dt

import pytest

from adpulse.schemas import raw_schema
from adpulse.sources import compaction, datasets, landing
from tests import fixtures

FIRST, SECOND = dt.datetime(2024, 2, 1, 8), dt.datetime(2024, 3, 1)


@pytest.fixture()
def offered(spark):
    undated = ("e0", "u1", "c1", "click", None, "Web", fixtures.L1)
    return {"ad_events": spark.createDataFrame([*fixtures.ROWS["ad_events"], undated], raw_schema("ad_events")),
            "conversions": spark.createDataFrame(fixtures.ROWS["conversions"], raw_schema("conversions"))}


def _counts(result):
    return {r.dataset: (r.row_count, r.marker_key, r.last_timestamp) for r in result.collect()}


def test_runs_land_rows_after_the_marker(spark, scratch, offered):
    empty = {name: rows.limit(0) for name, rows in offered.items()}
    first = "metadata/20240201_080000.json", "2024-02-01T08:00:00"
    assert _counts(landing.land_new_rows(spark, empty, scratch, FIRST)) == {
        "ad_events": (0, *first), "conversions": (0, *first)}
    assert datasets.list_batch_ids(spark, scratch, "ad_events") == []
    # Later than the marker: e5 and e7, but not e6, which is from that very moment.
    second = "metadata/20240301_000000.json", "2024-03-01T00:00:00"
    for _ in range(2):
        assert _counts(landing.land_new_rows(spark, offered, scratch, SECOND)) == {
            "ad_events": (2, *second), "conversions": (2, *second)}
    assert datasets.read_batches(spark, scratch, "ad_events").count() == 2


@pytest.mark.parametrize("step", range(3))
def test_a_stopped_run_is_repeated_to_the_same_state(spark, scratch, offered, monkeypatch, step):
    """A run stops before it puts either dataset, or its marker, in place."""
    calls, put = [], landing.put_in_place

    def stop(*args):
        calls.append(args)
        if len(calls) > step:
            raise InterruptedError
        put(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "put_in_place", stop)
        landing.land_new_rows(spark, offered, scratch, SECOND)
    got = _counts(landing.land_new_rows(spark, offered, scratch, SECOND))
    assert {name: counts[0] for name, counts in got.items()} == {"ad_events": 9, "conversions": 4}
    assert datasets.read_batches(spark, scratch, "ad_events").count() == 9
    assert landing.saved_markers(spark, scratch).count() == 1


def test_merged_batches_hold_the_same_rows_wherever_a_run_stopped(spark, scratch, monkeypatch):
    day = dt.datetime(2024, 6, 1)
    rows = [(f"e{i // 2}", "u1", None, "click", day, None, day + dt.timedelta(hours=i % 50)) for i in range(200)]
    raw = spark.createDataFrame(rows, raw_schema("ad_events"))
    hourly, merged = f"{scratch}/hourly", f"{scratch}/merged"
    datasets.land_batches(raw.where("hour(_loaded_at) <> 5"), hourly, "ad_events")
    put = compaction.put_in_place

    def stop_at_second_day(spark, made, path):
        if "day=2024-06-02" in path:
            raise InterruptedError
        put(spark, made, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "put_in_place", stop_at_second_day)
        compaction.compact_batches(spark, hourly, merged)
    compaction.compact_batches(spark, hourly, merged)
    # Batches that arrive for merged days are added.
    datasets.land_batches(raw.where("hour(_loaded_at) = 5"), hourly, "ad_events")
    for _ in range(2):
        got = compaction.compact_batches(spark, hourly, merged)
        assert sorted(map(tuple, got.collect())) == [
            ("ad_events", dt.date(2024, 6, 1), 24, 96), ("ad_events", dt.date(2024, 6, 2), 24, 96),
            ("ad_events", dt.date(2024, 6, 3), 2, 8)]
    read = datasets.read_batches(spark, merged, "ad_events")
    assert sorted(map(str, read.collect())) == sorted(map(str, raw.collect()))
