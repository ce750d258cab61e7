"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import written


def connected(links: DataFrame, label: str) -> DataFrame:
    """The smallest ``id`` reachable from each id of ``links`` (columns ``a`` and ``b``).

    Every id starts with itself as its component.  In each round an id takes the
    smallest component among its neighbours, hands it to the id it pointed to
    before, and then jumps to where its new component points.  Pointers thus
    double their reach, and rounds grow with the logarithm of a chain's length.

    An id with very many links is no bottleneck: its neighbours' components are
    aggregated before the shuffle, and every join reads written tables, whose hot
    keys are split.  A lost executor repeats one step at most.
    """
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = written(links.where("a <> b").select(F.inline(both)).distinct(), label)
    now = written(edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct(), label)
    while True:
        seen = edges.join(now, edges["b"] == now["id"]).groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("smallest"))
        offers = now.join(seen, "id").where("smallest < component").select(
            F.explode(F.array("id", "component")).alias("id"), F.col("smallest").alias("component"))
        pointers = written(now.union(offers).groupBy("id").agg(F.min("component").alias("component")), label)
        ahead = pointers.select(F.col("id").alias("component"), F.col("component").alias("next"))
        after = written(pointers.join(ahead, "component").select("id", F.col("next").alias("component")), label)
        if after.join(now.withColumnRenamed("component", "before"), "id").where("component <> before").isEmpty():
            return after
        now = after
