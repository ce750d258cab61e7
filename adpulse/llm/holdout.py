"""Which documents a classifier may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Characters of a sample in all.  Texts are taken whole, long ones as readily as short ones;
#: one that alone would take more than a tenth of this is left out.
MAX_SAMPLE_CHARS = 16_000_000


def held_out(doc_id: Column) -> Column:
    """One document in five, by id, is never learned from; nor is one without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def labelled_sample(labelled: DataFrame, docs: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` texts with their label, none of them held out, of bounded length in all.

    The rows are those whose ids hash lowest, so the sample is the same for
    the same tables.  Only ids are sorted; their texts are fetched afterwards.
    """
    chosen = (labelled.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
              .select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    texts = (docs.select("doc_id", "text").where(F.length("text").between(1, MAX_SAMPLE_CHARS // 10))
             .join(F.broadcast(chosen), "doc_id").withColumn("_order", F.xxhash64("doc_id", "text"))
             .orderBy("_order").limit(rows))
    so_far = F.sum(F.length("text")).over(Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, 0))
    return texts.withColumn("_chars", so_far).where(F.col("_chars") <= MAX_SAMPLE_CHARS).select("text", "label")
