"""Credit for conversions, against a plain count over ads and purchases made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from adpulse.operators import journeys
from adpulse.operators.journeys import touch_attribution

START = dt.datetime(2026, 3, 29)
EVENTS = "event_id string, user_id string, campaign_id string, event_type string, timestamp timestamp_ntz"
SALES = "conversion_id string, user_id string, timestamp timestamp_ntz, revenue double"


def plain_credits(events, sales):
    out = defaultdict(lambda: [0.0] * 6)
    for _, user, at, revenue in sales:
        money = revenue or 0.0
        touches = sorted((t, e, c) for e, u, c, kind, t in events if u is not None and u == user and c is not None
                         and kind in ("impression", "click") and t is not None and at is not None and t <= at)
        campaigns = [c for _, _, c in touches] or [None]
        for place, campaign in ((0, campaigns[0]), (2, campaigns[-1])):
            out[campaign][place] += 1
            out[campaign][place + 1] += money
        for campaign in campaigns:
            out[campaign][4] += 1 / len(campaigns)
            out[campaign][5] += money / len(campaigns)
    return dict(out)


@pytest.mark.parametrize("seed, zone", [(1, "UTC"), (2, "Europe/Berlin"), (3, "UTC")])
def test_credits_equal_a_plain_count(spark, seed, zone):
    rnd = random.Random(seed)

    def moment():
        # Few different moments in few hours, so that many fall together.
        return None if rnd.random() < 0.05 else START + dt.timedelta(minutes=10 * rnd.randint(0, 60))

    def user():
        return rnd.choice(["everyone"] * 5 + [f"u{i}" for i in range(12)] + [None])

    events = [(f"e{i:03}", user(), rnd.choice(["c1", "c2", "c3", None]), rnd.choice(["impression", "click", "view"]), moment())
              for i in range(200)] + [("f", "nobody", "unpaid", "click", START)]
    sales = [(f"v{i}", user(), moment(), rnd.choice([None, -5.0, 10.25, 99.99])) for i in range(80)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = touch_attribution(spark.createDataFrame(events, EVENTS), spark.createDataFrame(sales, SALES)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = plain_credits(events, sales)
    assert len(got) == len(expected) and {r[0] for r in got} == set(expected)
    for row in got:
        assert list(row)[1:] == pytest.approx(expected[row[0]])


@pytest.mark.parametrize("rows", [0, 20])
def test_credits_with_long_timelines_cut_by_the_hour(spark, monkeypatch, rows):
    monkeypatch.setattr(journeys, "LONG_TIMELINE", rows)
    test_credits_equal_a_plain_count(spark, 4, "Europe/Berlin")


def test_only_long_timelines_are_cut(spark):
    rows = spark.range(journeys.LONG_TIMELINE + 2).selectExpr(
        "if(id = 0, 'one', 'everyone') AS user_id", "timestamp_ntz'2026-03-29 02:30:00' AS at")
    got = journeys.cut_long_timelines(rows, "at").distinct().collect()
    assert {tuple(r)[::2] for r in got} == {("one", None), ("everyone", "2026-03-29 02")}


def test_without_rows_there_is_no_credit(spark):
    assert touch_attribution(spark.createDataFrame([], EVENTS), spark.createDataFrame([], SALES)).collect() == []
