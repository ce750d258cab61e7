"""Chances to buy, on customers made up for the tests and on the given tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adpulse.functions.metrics import wall_clock
from adpulse.operators.propensity import customer_activity, purchase_propensity
from adpulse.operators.staging import stage
from adpulse.plans import jobs
from adpulse.schemas import raw_schema

NOW = dt.datetime(2026, 10, 1, 0, 5)
DAY = dt.timedelta(days=1)


def tables(spark, users, events, conversions):
    """Raw tables from (user, loaded), (id, user, type, time, loaded) and (id, user, time, loaded)."""
    rows = {"users": [(u, None, None, None, None, at) for u, at in users],
            "ad_events": [(e, u, None, kind, at, None, loaded) for e, u, kind, at, loaded in events],
            "conversions": [(c, u, None, None, at, None, loaded) for c, u, at, loaded in conversions]}
    return [spark.createDataFrame(data, raw_schema(name)) for name, data in rows.items()]


def ordered_share(scores, buyers):
    """How often a buyer scores higher than another customer; ties count half."""
    places, below = {}, 0
    for score in sorted(set(scores.values())):
        n = sum(1 for s in scores.values() if s == score)
        places[score], below = below + (n + 1) / 2, below + n
    n = len(buyers)
    return (sum(places[scores[u]] for u in buyers) - n * (n + 1) / 2) / (n * (len(scores) - n))


def test_activity_counts_what_was_known_at_each_moment(spark):
    past = NOW - 90 * DAY
    rows = tables(
        spark, [("a", past - DAY), ("a", NOW), ("new", NOW - DAY), ("later", NOW + DAY), ("idle", past)],
        [("e1", "a", "click", past - 2 * DAY, past - DAY), ("e2", "a", "impression", past - 3 * DAY, past + DAY),
         ("e3", "a", "impression", past - DAY, past), ("e3", "new", "click", past - DAY, NOW),
         ("e4", None, "click", past, past), ("e5", "a", "click", None, past), ("e6", "a", "click", NOW, NOW + DAY)],
        [("c1", "a", past + DAY, past + DAY), ("c2", "idle", NOW, NOW + DAY), ("c1", "a", past + DAY, past + DAY)])
    got = {(r.user_id, r.moment): r.asDict() for r in customer_activity(*rows, NOW).collect()}
    assert set(got) == {("a", 0), ("idle", 0), ("a", 1), ("new", 1), ("idle", 1)}
    assert (got["a", 0]["ads_30"], got["a", 0]["clicks_180"], got["a", 0]["idle_days"], got["a", 0]["bought"]) == (2, 1, 1, 1)
    assert (got["a", 1]["ads_90"], got["a", 1]["ads_180"], got["a", 1]["sales_90"], got["a", 1]["bought"]) == (0, 2, 1, 0)
    assert (got["new", 1]["clicks_180"], got["idle", 0]["bought"], got["idle", 1]["idle_days"]) == (1, 0, 180)


def test_active_customers_score_higher_and_later_rows_change_nothing(spark):
    rnd = random.Random(3)
    users = [(f"u{i}", NOW - 300 * DAY) for i in range(300)]
    events, sales = [], []
    for i in range(300):
        for _ in range(i % 10 * 2):
            at = NOW - rnd.random() * 280 * DAY
            events.append((f"e{len(events)}", f"u{i}", "click", at, at))
        if rnd.random() < i % 10 / 12:
            at = NOW - rnd.random() * 80 * DAY
            sales.append((f"c{len(sales)}", f"u{i}", at, at))
    scores = {r.user_id: r.score for r in purchase_propensity(*tables(spark, users, events, sales), NOW).collect()}
    assert len(scores) == 300 and all(0 <= s <= 1 for s in scores.values())
    busy = {u for u in scores if int(u[1:]) % 10 >= 5}
    assert ordered_share(scores, busy) > 0.9
    users += [("u0", NOW + DAY), ("z", NOW + DAY)]
    events += [("e0", "u0", "click", NOW - DAY, NOW + DAY)] * 3
    sales += [("x", "u0", NOW - DAY, NOW + DAY)]
    again = purchase_propensity(*tables(spark, users, events, sales), NOW).collect()
    assert {r.user_id: r.score for r in again} == scores


@pytest.mark.parametrize("users, expected", [([], {}), ([("a", NOW - 100 * DAY), ("b", NOW)], {"a": 1 / 3, "b": 1 / 3})])
def test_without_buyers_all_score_alike(spark, users, expected):
    assert {r.user_id: r.score for r in purchase_propensity(*tables(spark, users, [], []), NOW).collect()} == expected


def test_chances_agree_with_later_purchases(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = {r.user_id: r.score for r in jobs.purchase_propensity(spark, folder, NOW).collect()}
    bought = stage(jobs.raw(spark, folder, "conversions"), "conversions").filter(
        (F.col("timestamp") > wall_clock(NOW)) & (F.col("timestamp") <= wall_clock(NOW + 90 * DAY)))
    buyers = {r.user_id for r in bought.select("user_id").distinct().collect()} & set(scores)
    assert len(buyers) > 1000
    assert ordered_share(scores, buyers) >= 0.6
    assert len(buyers) / 2 <= sum(scores.values()) <= 2 * len(buyers)
