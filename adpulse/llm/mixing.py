"""Mixing of sources to target weights.

The mix is as large as the corpus.  Each source has a target, in words, by its
weight; no source is repeated more than ``MAX_REPEATS`` times, and what it
cannot take goes to the others by weight.  Targets are handed out as blocks of
equal size: Sainte-Lague apportionment (each next block goes to the highest
quotient ``claim / (2 * blocks + 1)``) first gives every source its blocks and
then shares a source's blocks among its shards.  Within a shard, documents
stand in a seeded order and the blocks are taken from its start, so a draw
cuts one document at most; a shard with more blocks than words is repeated.

A source has as many shards as its own size needs: a small one is a single
shard, and the hottest one only has more shards.  No task sees more than one
shard's row of numbers per document.  What a full shard cannot take goes to the
source's other shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import written
from adpulse.llm.text import packed, text_key, unpacked, words

MAX_REPEATS = 3
SHARD_WORDS = 4_000_000
MAX_BLOCK_WORDS = 2048
#: The smallest source is dealt at least so many blocks, so rounding stays under one per cent.
MIN_BLOCKS = 100


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its size, its target and the words of a block.

    Sources by code point, NULL last, weigh 1, 2, 3 and so on in turns.  Where
    the weights would repeat a source too often, its target stops there.
    """
    whole = Window.partitionBy()
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", (F.row_number().over(whole.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    most = ranked.withColumn("most", MAX_REPEATS * F.col("source_size")).withColumn(
        "full_at", F.col("most") / F.col("weight"))
    # Sources fill up in the order of full_at.  The level (words per unit of weight) is what
    # is left once those before are full, shared by the rest; the first that holds counts.
    by_level = whole.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - F.coalesce(before, F.lit(0))) / rest
    levels = most.withColumn("level", level)
    holds = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(whole)
    targets = levels.withColumn("target", F.least(
        F.col("most").cast("double"), F.col("weight") * holds["level"]))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(whole)
    return targets.select(
        "source", "source_size", "target",
        F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCK_WORDS), F.floor(smallest / MIN_BLOCKS)))
        .cast("long").alias("block"))


def apportion(cells: DataFrame, claim: str, seats: Column, within: list[str],
              order: list[str]) -> DataFrame:
    """Adds ``seats``: the group's seats dealt to its cells by highest quotients.

    The method gives a cell its exact share but for a seat or two, so only the
    quotients around that share are ranked, not one per seat.
    """
    group = Window.partitionBy(*within)
    total = F.sum(claim).over(group)
    sure = F.greatest(F.lit(0), F.floor(F.col("_all") * F.col(claim) / F.col("_total")) - 2)
    based = cells.withColumn("_all", seats).withColumn("_total", total).withColumn(
        "_sure", F.when(F.col(claim) > 0, sure).otherwise(0).cast("long")).withColumn(
        "_open", F.col("_all") - F.sum("_sure").over(group))
    asked = based.withColumn("_next", F.explode(F.sequence(F.lit(0), F.lit(5))))
    quotient = F.col(claim) / (2 * (F.col("_sure") + F.col("_next")) + 1)
    placed = asked.withColumn("_place", F.row_number().over(
        group.orderBy(quotient.desc(), *[F.col(c).asc_nulls_last() for c in order], "_next")))
    won = F.sum(F.when((F.col("_place") <= F.col("_open")) & (F.col(claim) > 0), 1).otherwise(0))
    return placed.groupBy(*cells.columns).agg(
        (F.first("_sure") + won).cast("long").alias("seats"))


def _shard_takes(cells: DataFrame, quotas: DataFrame, cell_count: int, shard_words: int) -> DataFrame:
    """The shard of each cell of a source, with the shard's size and the words taken from it."""
    known = cells.join(quotas, cells["source"].eqNullSafe(quotas["source"])).drop(quotas["source"])
    own = F.least(F.lit(cell_count), F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)))
    placed = known.withColumn("shard", F.floor(F.col("cell") * own / cell_count))
    shards = placed.groupBy("source", "shard", *[c for c in quotas.columns if c != "source"]).agg(
        F.sum("cell_size").alias("shard_size"))
    most = MAX_REPEATS * F.col("shard_size")
    first = apportion(shards, "shard_size", F.col("blocks"), ["source"], ["shard"]).withColumn(
        "first", F.least(F.col("seats") * F.col("block"), most)).withColumn("room", most - F.col("first"))
    source = Window.partitionBy("source")
    before = F.sum("room").over(source.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("room")
    left = F.col("blocks") * F.col("block") - F.sum("first").over(source)
    takes = first.withColumn("take", F.col("first") + F.greatest(F.lit(0), F.least("room", left - before)))
    p, t = placed.select("source", "cell", "shard").alias("p"), takes.alias("t")
    return p.join(t, F.col("p.source").eqNullSafe(F.col("t.source")) & (F.col("p.shard") == F.col("t.shard"))) \
        .select("p.*", "t.source_size", "t.target", "t.shard_size", "t.take")


def allocate(docs: DataFrame, seed: int = 0, shard_words: int = SHARD_WORDS) -> DataFrame:
    """What the mix takes of each document.

    Returns ``_key``, doc_id, size, source_size, target and taken (words, with
    repeats).  A text without words takes nothing, and a corpus without words
    has targets of 0.  Every row is a document; the same seed and documents
    give the same mix.
    """
    sizes = written(docs.select(
        text_key(F.col("doc_id"), F.col("text")).alias("_key"), "doc_id", "source",
        F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # Documents are dealt to cells, which are then put together to shards by source.
    count = max(1, math.ceil(total / shard_words))
    dealt = sizes.withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "_key"), F.lit(count)))
    targets = source_targets(sizes)
    quotas = apportion(
        targets, "target", F.round(F.sum("target").over(Window.partitionBy()) / F.col("block"))
        .cast("long"), [], ["source"]).withColumnRenamed("seats", "blocks")
    cells = dealt.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    s, d = _shard_takes(cells, quotas, count, shard_words).alias("s"), dealt.alias("d")
    rows = d.join(s, F.col("d.source").eqNullSafe(F.col("s.source"))
                  & (F.col("d.cell") == F.col("s.cell"))).select(
        "d.*", "s.shard", "s.source_size", "s.target", "s.shard_size", "s.take")
    in_order = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64(F.lit(seed + 1), "_key"), "_key")
    start = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    whole = F.when(F.col("shard_size") > 0, F.floor(F.col("take") / F.col("shard_size"))).otherwise(0)
    part = F.least(F.col("size"), F.greatest(
        F.lit(0), F.col("take") - whole * F.col("shard_size") - start))
    return rows.select("_key", "doc_id", "size", "source_size", "target",
                       (whole * F.col("size") + part).cast("long").alias("taken"))


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Size, target and words taken per document; see :func:`allocate`."""
    return allocate(docs.select("doc_id", "source", "text"), seed).drop("_key")


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: documents repeated or left out, always whole.

    The document that a draw would cut is taken if half of it or more was drawn.
    """
    copies = allocate(docs, seed).where("size > 0").groupBy("_key").agg(
        F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("_copies")) \
        .where("_copies > 0")
    repeated = (packed(docs).withColumn("_key", text_key(F.col("doc_id"), F.col("text"))).join(copies, "_key")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    return unpacked(repeated, docs.columns)
