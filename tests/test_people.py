"""People behind accounts, products bought together, and channels of a journey.

All accounts, purchases and ads are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from adpulse.functions.components import connected
from adpulse.operators import baskets, identity, journeys, paths, removal

LOADED = dt.datetime(2026, 1, 1)


def test_connected_finds_long_chains_and_hubs(spark):
    rnd = random.Random(1)
    chain = list(range(1000, 1200))
    rnd.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((7, i) for i in range(8, 300)), (400, 401), (401, 402), (402, 400), (500, 500)]
    got = {r.id: r.component for r in connected(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert got == {**{i: 1000 for i in chain}, **{i: 7 for i in range(7, 300)}, 400: 400, 401: 400, 402: 400}


def test_accounts_of_one_person(spark):
    rows = [("u5", "a@x.example"), ("u3", " A@X.example  "), ("u3", "b@x.example"), ("u9", "B@x.EXAMPLE"),
            ("u1", None), ("u2", "  "), ("u4", "é@x.example"), ("u6", "É@x.example"), ("u7", "\ta@x.example"),
            ("u5", "a@x.example")]
    got = identity.resolve_customers(spark.createDataFrame(rows, "user_id string, email string")).collect()
    alone = {(u, u, 1) for u in ("u1", "u2", "u4", "u6", "u7")}
    assert set(map(tuple, got)) == alone | {(u, "u3", 3) for u in ("u3", "u5", "u9")}
    assert len(got) == 8


def test_a_shared_address_is_split_over_tasks(spark):
    """The join that links the accounts of one address splits it when it is large."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        from adpulse.session import written
        rows = written(spark.range(60_000).selectExpr("cast(id as string) user_id", "'info@x.example' email"), "t")
        first = written(rows.groupBy("email").agg({"user_id": "min"}).toDF("email", "a"), "t")
        joined = rows.repartition(8).join(first, "email")
        assert joined.selectExpr("count(a)").collect()[0][0] == 60_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("few, block", [(64, 512), (3, 4), (0, 7)])
def test_bought_together_equals_a_plain_count(spark, monkeypatch, few, block):
    monkeypatch.setattr(baskets, "FEW_PRODUCTS", few)
    monkeypatch.setattr(baskets, "BLOCK", block)
    rnd = random.Random(2)
    sales = [(f"u{rnd.randint(0, 40)}", f"p{rnd.randint(0, 29)}") for _ in range(150)]
    sales += [("everything", f"p{i}") for i in range(30)] * 2 + [(f"heavy{i % 90}", f"p{i * i % 31}") for i in range(900)]
    sales += [(None, "p1"), ("u1", None), ("u1", "unknown")]
    products = [(f"p{i}",) for i in range(30)] + [("unsold",)]
    got = baskets.bought_together(spark.createDataFrame(products, "product_id string"),
                                  spark.createDataFrame(sales, "user_id string, product_id string"))
    bought = defaultdict(set)
    for user, product in sales:
        if user and (product,) in products:
            bought[user].add(product)
    common = Counter((a, b) for held in bought.values() for a in held for b in held if a != b)
    buyers = Counter(p for held in bought.values() for p in held)
    expected = []
    for product in buyers:
        ranked = sorted((-n, b) for (a, b), n in common.items() if a == product)[:10]
        expected += [(product, i, b, -n, -n / buyers[product]) for i, (n, b) in enumerate(ranked, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_removal_effect_of_a_chain_solved_by_hand():
    """Start leads to A or B alike; A to B or a purchase alike; B to a purchase once in four times."""
    got = removal.removal_effects(
        {(None, "A"): 2, (None, "B"): 2, ("A", "B"): 1}, {("A", "converted"): 1, ("B", "lost"): 2, ("B", "converted"): 1},
        {"A": 2, "B": 3})
    # p(B) = 1/3, p(A) = 1/2 + 1/2 * 1/3 = 2/3, p = 1/2.  Without A: 1/6.  Without B: 1/4.
    assert [(c, n) for c, n, _, _ in got] == [("A", 2), ("B", 3)]
    assert [e for _, _, e, _ in got] == pytest.approx([2 / 3, 1 / 2])
    assert [a for _, _, _, a in got] == pytest.approx([2 * 4 / 7, 2 * 3 / 7])


def _journeys(touches, sales):
    """Plain cutting of timelines: the channels of each journey, and whether it converted."""
    out = []
    for user in {t[0] for t in touches}:
        cuts = sorted({at for u, at in sales if u == user and at})
        pieces = defaultdict(list)
        for _, at, event, channel in sorted((t for t in touches if t[0] == user), key=lambda t: t[1:3]):
            pieces[next((cut for cut in cuts if cut >= at), None)].append(channel)
        out += [(channels, cut is not None) for cut, channels in pieces.items()]
    return out


def test_removal_effect_equals_plain_journeys(spark):
    rnd = random.Random(3)
    start = dt.datetime(2026, 3, 1)
    channel = {"c0": "Email", "c1": "Search", "c2": "Video", "c3": None}
    events, sales = [], []
    for i in range(600):
        # Times meet often, within the hour and at purchases; one customer has half of all rows.
        at = start + dt.timedelta(minutes=20 * rnd.randint(0, 400))
        user = "placeholder" if i % 2 else f"u{rnd.randint(0, 20)}"
        events.append((f"e{i}", user, f"c{rnd.randint(0, 4)}", rnd.choice(["click", "impression", "Click"]), at))
        if i % 6 < 2:
            sales.append((f"s{i}", user, at + dt.timedelta(minutes=rnd.choice([0, 20, 500]))))
    events += [("x1", None, "c0", "click", start), ("x2", "u1", "c0", "click", None)]
    sales += [("y1", None, start), ("y2", "u1", None)]
    got = removal.channel_removal_effect(
        spark.createDataFrame([*channel.items()], "campaign_id string, channel string"),
        spark.createDataFrame(events, "event_id string, user_id string, campaign_id string, event_type string, "
                                      "timestamp timestamp_ntz"),
        spark.createDataFrame(sales, "conversion_id string, user_id string, timestamp timestamp_ntz")).collect()
    touches = [(u, at, e, channel[c]) for e, u, c, kind, at in events
               if u and at and channel.get(c) and kind in ("click", "impression")]
    journeys = _journeys(touches, [(u, at) for _, u, at in sales])
    steps = Counter()
    for channels, converted in journeys:
        path = ["start", *channels, "converted" if converted else "lost"]
        steps.update(zip(path, path[1:]))
    states = ["start", "Email", "Search", "Video"]

    def chance(removed=None):
        """The share of journeys that convert, by following the chain for many steps."""
        total = Counter()
        for (a, _), n in steps.items():
            total[a] += n
        at, done = Counter({"start": 1.0}), 0.0
        for _ in range(3000):
            after = Counter()
            for (a, b), n in steps.items():
                share = at[a] * n / total[a]
                if b == "converted":
                    done += share
                elif b in states and b != removed:
                    after[b] += share
            at = after
        return done

    expected = {c: 1 - chance(c) / chance() for c in states[1:]}
    purchases = sum(converted for _, converted in journeys)
    assert {r.channel: r.journeys for r in got} == {c: sum(c in j for j, _ in journeys) for c in expected}
    assert {r.channel: r.removal_effect for r in got} == pytest.approx(expected)
    assert {r.channel: r.attributed_conversions for r in got} == pytest.approx(
        {c: purchases * e / sum(expected.values()) for c, e in expected.items()})


def test_nothing_converted_or_nothing_touched(spark):
    campaigns = spark.createDataFrame([("c", "Email")], "campaign_id string, channel string")
    events = spark.createDataFrame([("e", "u", "c", "click", LOADED)], "event_id string, user_id string, "
                                   "campaign_id string, event_type string, timestamp timestamp_ntz")
    sales = spark.createDataFrame([], "user_id string, timestamp timestamp_ntz")
    assert [tuple(r) for r in removal.channel_removal_effect(campaigns, events, sales).collect()] == [
        ("Email", 1, None, None)]
    assert removal.channel_removal_effect(campaigns, events.limit(0), sales).collect() == []


@pytest.mark.parametrize("rows", [0, 20])
def test_removal_effect_with_long_timelines_cut_by_the_hour(spark, monkeypatch, rows):
    monkeypatch.setattr(journeys, "LONG_TIMELINE", rows)
    test_removal_effect_equals_plain_journeys(spark)


def test_paths_do_not_depend_on_where_timelines_are_cut(spark, monkeypatch):
    """Ads and purchases are made up for the test."""
    campaigns = spark.createDataFrame([(f"c{i}", f"channel {i % 3}") for i in range(5)], "campaign_id string, channel string")
    moment = "timestamp_ntz'2026-03-01' + make_interval(0, 0, 0, 0, 0, {} * id % 2000) AS timestamp"
    user = "if(id % 3 = 0, 'everyone', concat('u', id % 7)) AS user_id"
    events = spark.range(300).selectExpr("concat('e', id) AS event_id", user, "concat('c', id * id % 5) AS campaign_id",
                                         "'click' AS event_type", moment.format(37))
    sales = spark.range(60).selectExpr("concat('v', id) AS conversion_id", user, moment.format(91), "1.5D AS revenue")

    def found():
        return sorted(map(tuple, paths.conversion_paths(campaigns, events, sales).collect()))

    whole = found()
    monkeypatch.setattr(journeys, "LONG_TIMELINE", 5)
    assert found() == whole and sum(row[1] for row in whole) == 60
