"""A manifest that proves which rows a dataset was published with.

Every row is a leaf: the SHA-256 of its fields.  The rows of a source, by
``doc_id``, are the leaves of a tree with 16 children per node, and the roots
of all sources are the leaves of one more such tree.  Its root stands for the
whole dataset; a row is proved by the digests beside its path to the root.

Only every second level is stored, in rows that hold the 256 nodes below one
node of the next stored level.  The level between is computed again wherever a
proof needs it, and dropped once the proof has taken the digests it needs.

Rows are numbered within their source by a range sort, so neither a source nor
the dataset is ever in one task, and a task holds 256 digests at a time.
NULL fields have a digest of their own, rows with the same id follow in the
order of their digests, and an empty table has no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.llm.storage import written

FAN_OUT = 16
#: Nodes below one node of the next stored level, two levels up.
SUBTREE = FAN_OUT ** 2
#: What a row's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def row_digest(field) -> Column:
    """The digest of a row; ``field`` gives the column of each name in ``FIELDS``.

    A field is written as its length in bytes and its value, so no two rows
    run together to the same text.
    """
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[framed(field(name)) for name in FIELDS])


def numbered(rows: DataFrame, tree: str, order: list[str], label: str) -> DataFrame:
    """Adds each row's ``position`` in its tree, from 0, and the tree's ``size``.

    Rows are sorted by ranges over all tasks.  What comes before a task's rows is
    then known from counts, one for each task and tree in it.
    """
    ordered = written(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                      .withColumn("_row", F.monotonically_increasing_id()), label)
    runs = ordered.groupBy(F.col(tree).alias("_tree"), F.shiftright("_row", 33).alias("_task")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_count"))
    whole = Window.partitionBy("_tree")
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_tree", "_task", F.sum("_count").over(whole).alias("size"),
                       (F.coalesce(F.sum("_count").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return ordered.join(runs, F.col(tree).eqNullSafe(F.col("_tree"))
                        & (F.shiftright("_row", 33) == F.col("_task"))).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("position"), "size")


def _parents(digests: Column) -> Column:
    """The digests one level up."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FAN_OUT).cast("int"))
    return F.transform(runs, lambda i: digest(
        F.array_join(F.slice(digests, i * FAN_OUT + 1, FAN_OUT), "")))


def _digests(nodes: str) -> Column:
    return F.transform(nodes, lambda node: node["digest"])


def _store(nodes: DataFrame, label: str) -> DataFrame:
    """Nodes of one level, 256 to a row; other columns stay with their node."""
    others = [c for c in nodes.columns if c not in ("tree", "size", "position", "digest")]
    return written(
        nodes.groupBy("tree", "size", F.floor(F.col("position") / SUBTREE).alias("subtree")).agg(
            F.array_sort(F.collect_list(F.struct("position", "digest", *others))).alias("nodes")), label)


def _tops(level: DataFrame) -> DataFrame:
    """The node above each row of a stored level; a tree's only node stays as it is."""
    above = level.select("tree", "size", "subtree", _digests("nodes").alias("_nodes")).withColumn(
        "_between", _parents(F.col("_nodes")))
    return above.select(
        "tree", F.ceil(F.col("size") / SUBTREE).alias("size"), F.col("subtree").alias("position"),
        F.when(F.col("size") == 1, F.col("_nodes")[0]).when(F.col("size") <= FAN_OUT, F.col("_between")[0])
        .otherwise(digest(F.array_join("_between", ""))).alias("digest"))


def build(leaves: DataFrame, label: str) -> list[DataFrame]:
    """The stored levels of all trees, leaves first.

    ``leaves`` has ``tree``, ``size``, ``position`` and ``digest``.  The last level
    has one row for each tree.
    """
    levels = [_store(leaves, label)]
    while not levels[-1].where(F.col("size") > SUBTREE).isEmpty():
        levels.append(_store(_tops(levels[-1]), label))
    return levels


def _beside(digests: Column, i: Column) -> Column:
    """The digests before and after the one at place ``i``, each as one text."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                    F.array_join(F.slice(digests, i + 2, F.lit(FAN_OUT)), "").alias("after"))


def _places(values: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.size(values) - 1))


def _prove_level(level: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of a stored level's nodes, from those of the stored level above."""
    above = above.select(F.col("tree").alias("_tree"), F.col("position").alias("_position"), "proof", "top")
    rows = level.join(above, F.col("tree").eqNullSafe(F.col("_tree"))
                      & (F.col("subtree") == F.col("_position")))
    # The level between, one of its nodes per row with the nodes below it.
    rows = rows.withColumn("_between", _parents(_digests("nodes"))).withColumn("_i", _places(F.col("_between")))
    rows = rows.select(
        "tree", "size", "top", F.slice("nodes", F.col("_i") * FAN_OUT + 1, F.lit(FAN_OUT)).alias("_run"),
        F.when(F.col("size") > FAN_OUT, F.concat(F.array(_beside(F.col("_between"), F.col("_i"))), "proof"))
        .otherwise(F.col("proof")).alias("proof"))
    rows = rows.withColumn("_i", _places(F.col("_run")))
    return rows.select(
        "tree", "top", F.col("_run")[F.col("_i")].alias("_node"),
        F.when(F.col("size") > 1, F.concat(F.array(_beside(_digests("_run"), F.col("_i"))), "proof"))
        .otherwise(F.col("proof")).alias("proof")).select("tree", "top", "_node.*", "proof")


def prove(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its proof, up to the nodes of ``above`` and on along their own proofs.

    ``above`` has a row for each tree: ``tree``, ``position`` 0, the ``proof`` of its
    root and ``top``, which every leaf below is given.
    """
    for level in reversed(levels):
        above = _prove_level(level, above)
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    return F.aggregate(proof, leaf, lambda below, beside: digest(beside["before"], below, beside["after"]))


def manifest(docs: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Each row's ``doc_id``, ``leaf``, ``proof``, ``subroot`` of its source and ``root``.

    ``proof`` lists, from the leaf up, the digests before and after the node on
    the path.  ``extra`` names more columns to keep, which should be small.
    """
    extra = extra or {}
    rows = written(docs.select(F.col("source").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                               row_digest(F.col).alias("digest"),
                               *[value.alias(name) for name, value in extra.items()]), "manifest-leaves")
    sources = build(numbered(rows, "tree", ["doc_id", "digest", *extra], "manifest-order"), "manifest-level")
    subroots = _tops(sources[-1]).select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    whole = build(numbered(subroots, "tree", ["source"], "manifest-order"), "manifest-level")
    no_proof = F.array().cast("array<struct<before: string, after: string>>")
    root = _tops(whole[-1]).select("tree", "position", no_proof.alias("proof"), F.col("digest").alias("top"))
    by_source = prove(whole, root).select(
        F.col("source").alias("tree"), F.lit(0).alias("position"), "proof",
        F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return prove(sources, by_source).select(
        "doc_id", F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof", *extra)


def check_received(docs: DataFrame, received: str = "received") -> DataFrame:
    """Whether the rows that a reader received are those that were published.

    ``docs`` are the published rows; their column ``received`` holds the fields
    that arrived, as a struct.  ``folded_root`` is the root that these lead to.
    """
    arrived = row_digest(lambda name: F.col(received)[name])
    rows = manifest(docs, {"arrived": arrived})
    siblings = F.transform("proof", lambda beside: F.concat(beside["before"], beside["after"]))
    return rows.select(
        "doc_id", "leaf", "subroot", "root", digest(F.array_join(siblings, "")).alias("proof_sha256"),
        folded(F.col("arrived"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
