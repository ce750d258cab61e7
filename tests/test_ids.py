"""Ids take fewer bytes while rows are shuffled, and come back unchanged."""

import uuid

from pyspark.sql import functions as F

from adpulse.functions.ids import shuffled
from adpulse.operators.staging import scattered_keys, stage_by_date
from tests.test_incremental import same

UUID = "66639300-4df0-4fe4-9edc-0e2481e38e91"


def test_any_text_comes_back(spark):
    ids = [UUID, UUID.upper(), f"{UUID}\n", UUID[:-1], f" {UUID}", "", None, "x", "a" * 16, "é" * 8, "\0" * 16, "\0"]
    rows = spark.createDataFrame(list(enumerate(ids)), "n int, event_id string")
    for rebalance in (False, True):
        for by in ("n", "event_id"):
            assert same(shuffled(rows, by, rebalance=rebalance), rows)


def test_staging_by_date_shuffles_packed_ids(spark):
    rows = spark.createDataFrame(
        [(str(uuid.UUID(int=i)), None, None, "click", None, "iOS", None) for i in range(9)],
        "event_id string, user_id string, campaign_id string, event_type string, timestamp timestamp_ntz, "
        "platform string, _loaded_at timestamp_ntz").withColumn("day", F.to_date("timestamp"))
    current = stage_by_date(rows, "ad_events", "day", scattered_keys(rows, "event_id", "day"))
    assert same(current, rows)
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RepartitionByExpression", 1)
    assert "unhex" in below and "unhex" not in above
