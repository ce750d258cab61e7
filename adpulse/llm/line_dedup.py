"""Removal of lines that many documents share, such as menus, footers and notices.

Each text is split into lines.  A line's key is the line without white space
at its ends and with A-Z in lower case; only its 128-bit hash is shuffled.
Keys that enough documents hold lose their lines everywhere but in the
document with the largest id, and what is left is put together by position.

A key that a third of all documents hold costs one partial count per task.
The join that finds its lines again reads the counted keys from a written
table, so adaptive execution can split it where it is skewed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import written
from adpulse.llm.text import packed, text_key, unpacked

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key_hash(line: Column, min_chars: int) -> Column:
    """The hash of a line's key; NULL for a line too short to be judged."""
    key = F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")),
                      string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(line) >= min_chars, F.aggregate(
        F.array(key), F.lit(None).cast("struct<a:bigint,b:bigint>"),
        lambda _, k: F.when(F.length(k) >= min_chars, F.struct(
            F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b")))))


def shared_line_places(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                       min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document (``_key``) that loses lines: their places, from 0."""
    keys = written(docs.select(
        text_key(F.col("doc_id"), F.col("text")).alias("_key"),
        F.transform(_lines(F.col("text")), lambda x: _key_hash(x, min_chars)).alias("hashes")),
        "lines")
    shared = written(
        keys.select("_key.id", F.explode(F.array_distinct("hashes")).alias("hash"))
        .where("hash is not null").groupBy("hash")
        .agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_documents).select("hash", "keeper"), "shared-lines")
    places = keys.select("_key", F.posexplode("hashes").alias("place", "hash")) \
        .where("hash is not null")
    return (places.join(shared, "hash").where("_key.id < keeper")
            .groupBy("_key").agg(F.collect_set("place").alias("_dropped")))


def _with_kept_text(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """The input with ``_lines``, ``_dropped`` (places) and ``_kept`` (text)."""
    dropped = shared_line_places(docs, min_documents, min_chars)
    joined = (
        docs.withColumn("_key", text_key(F.col("doc_id"), F.col("text")))
        .join(dropped, "_key", "left").withColumn("_lines", _lines(F.col("text"))))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.array_join(F.transform(places, lambda p: F.get("_lines", p)), "\n")
    return joined.withColumn("_kept", F.when(F.col("_dropped").isNull(), F.coalesce(
        F.col("text"), F.lit(""))).otherwise(kept))


def line_report(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines, dropped lines and a digest of what is left, per document.

    A NULL or empty text is one empty line.  Each row counts as a document;
    rows that share the largest id all keep their lines, and a row without id
    ranks below all others.
    """
    kept = _with_kept_text(docs.select("doc_id", "text"), min_documents, min_chars)
    return kept.select(
        "doc_id", F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.encode("_kept", "UTF-8"), 256).alias("kept_sha256"))


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without the lines that others share; a text may become empty."""
    kept = _with_kept_text(packed(docs), min_documents, min_chars)
    return unpacked(kept, docs.columns, F.when(F.col("text").isNotNull(), F.col("_kept")))
