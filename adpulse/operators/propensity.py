"""How likely each customer is to buy in the next 90 days.

A logistic regression learns from the last 90 days: what customers had done before
them, and who bought in them.  It then scores what customers have done up to now.
Both looks see only rows that were loaded by their moment, so late rows are missing
from the examples just as they are missing from today's picture.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import wall_clock
from adpulse.schemas import LOADED_AT
from adpulse.session import written

HORIZON = dt.timedelta(days=90)
LOOKBACK_DAYS = 180
# Feature name, kind of action and the days it looks back.
COUNTS = (("ads_30", "ad", 30), ("ads_90", "ad", 90), ("ads_180", "ad", LOOKBACK_DAYS),
          ("clicks_180", "click", LOOKBACK_DAYS), ("sales_90", "sale", 90), ("sales_180", "sale", LOOKBACK_DAYS))
FEATURES = [name for name, _, _ in COUNTS] + ["idle_days"]
_BOUGHT = "bought"
_PAST, _NOW = 0, 1


def _actions(raw: DataFrame, key: str, kind: F.Column, moments: tuple[dt.datetime, dt.datetime],
             sales: bool = False) -> DataFrame:
    """Each customer's actions as known at both moments, and the purchases made between them.

    One aggregation finds the newest version of a record at either moment.
    """
    version = F.struct(LOADED_AT, "user_id", "timestamp", kind.alias("kind"))
    latest = raw.filter(F.col(key).isNotNull() & (F.col(LOADED_AT) <= wall_clock(moments[_NOW]))).groupBy(key).agg(
        *[F.max(F.when(F.col(LOADED_AT) <= wall_clock(at), version)).alias(f"v{i}") for i, at in enumerate(moments)])

    def seen(i, version, kind, start, end):
        at = F.col(f"{version}.timestamp")
        return F.when((at > wall_clock(start)) & (at <= wall_clock(end)), F.struct(
            F.lit(i).alias("moment"), F.col(f"{version}.user_id").alias("user_id"), kind.alias("kind"),
            F.datediff(F.lit(end.date()), F.to_date(at)).alias("days")))

    looks = [seen(i, f"v{i}", F.col(f"v{i}.kind"), at - dt.timedelta(days=LOOKBACK_DAYS), at)
             for i, at in enumerate(moments)]
    if sales:
        looks.append(seen(_PAST, f"v{_NOW}", F.lit(_BOUGHT), *moments))
    return latest.select(F.inline(F.array_compact(F.array(*looks)))).filter("user_id is not null")


def customer_activity(users: DataFrame, events: DataFrame, conversions: DataFrame, now: dt.datetime) -> DataFrame:
    """One row per customer and moment: ``FEATURES``, and whether the customer bought afterwards.

    Moment 1 is now, moment 0 is 90 days earlier; only moment 0 knows who ``bought``.
    Counts are partial before they are shuffled, so a customer id with a large share of
    all events costs no more than others.
    """
    moments = (now - HORIZON, now)
    ad = F.when(F.col("event_type") == "click", "click").otherwise("ad")
    actions = _actions(events, "event_id", ad, moments).unionByName(
        _actions(conversions, "conversion_id", F.lit("sale"), moments, sales=True))
    of_kind = {"ad": F.col("kind").isin("ad", "click"), "click": F.col("kind") == "click", "sale": F.col("kind") == "sale"}
    done = actions.groupBy("user_id", "moment").agg(
        *[F.count(F.when(of_kind[kind] & (F.col("days") < days), 1)).alias(name) for name, kind, days in COUNTS],
        F.min(F.when(F.col("kind") != _BOUGHT, F.col("days"))).alias("idle_days"),
        F.max((F.col("kind") == _BOUGHT).cast("int")).alias(_BOUGHT))
    customers = users.filter("user_id is not null").groupBy("user_id").agg(F.min(LOADED_AT).alias("since")).select(
        "user_id", F.explode(F.array_compact(F.array(*[
            F.when(F.col("since") <= wall_clock(at), F.lit(i)) for i, at in enumerate(moments)]))).alias("moment"))
    return customers.join(done, ["user_id", "moment"], "left").fillna(
        {"idle_days": LOOKBACK_DAYS, _BOUGHT: 0, **{name: 0 for name, _, _ in COUNTS}})


def purchase_propensity(users: DataFrame, events: DataFrame, conversions: DataFrame, now: dt.datetime) -> DataFrame:
    """Score every customer known at ``now`` with the chance to buy in the 90 days after it.

    The inputs are raw logs of versions; rows loaded after ``now`` are not looked at.
    Where the past 90 days hold no buyer, or nobody but buyers, there is nothing to tell
    customers apart by: all get the share of buyers, with one of each kind added.
    """
    activity = written(customer_activity(users, events, conversions, now), "activity")
    # Counts have long tails: the step from one to two says more than that from 50 to 51.
    features = VectorAssembler(inputCols=[f"log_{name}" for name in FEATURES], outputCol="features").transform(
        activity.select("user_id", "moment", F.col(_BOUGHT).cast("double").alias("label"),
                        *[F.log1p(name).alias(f"log_{name}") for name in FEATURES]))
    examples, today = (features.filter(F.col("moment") == moment) for moment in (_PAST, _NOW))
    known, buyers = activity.filter(F.col("moment") == _PAST).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(_BOUGHT), F.lit(0))).first()
    if buyers in (0, known):
        return today.select("user_id", F.lit((buyers + 1) / (known + 2)).alias("score"))
    model = LogisticRegression(regParam=0.001).fit(examples)
    # Sums over tasks differ in their last digits from run to run.
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(today).select("user_id", chance.alias("score"))
