"""Helpers for jobs that find groups of related rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import written


def map_groups(df: DataFrame, key: str, work: Callable[[pa.Table], Iterator[pa.RecordBatch]],
               schema: str, parts: int | None = None) -> DataFrame:
    """Applies ``work`` to the rows of each value of ``key`` (a long).

    Like a grouped map, but groups are cut from sorted batches, which costs
    little for very many small ones.  ``parts`` is the number of tasks, if not
    left to Spark.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(key).to_numpy()
            bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                if open_group and (start or open_group[-1].column(key)[0].as_py() != keys[0]):
                    yield from work(pa.Table.from_batches(open_group))
                    open_group = []
                open_group.append(batch.slice(start, end - start))
        if open_group:
            yield from work(pa.Table.from_batches(open_group))

    dealt = df.repartition(parts, key) if parts else df.repartition(key)
    return dealt.sortWithinPartitions(key).mapInArrow(run, schema)


def in_chunk_pairs(members: DataFrame, group: str, sizes: DataFrame, most: int) -> DataFrame:
    """Deals each group's rows so that every two of them meet, with about ``most`` in one place.

    ``sizes`` has each group's ``size``; a group that it lacks is left out.  A group up
    to ``most`` stays together.  A larger one is cut into chunks, and each pair of
    chunks meets in a place of its own.  Adds ``_place`` and ``_side``: 0 and 1 for
    the two chunks of a pair, 2 for a chunk by itself.
    """
    chunks = written(sizes.select(group, F.greatest(F.ceil(F.col("size") / most), F.lit(1)).alias("_chunks")), "chunks")
    dealt = members.join(chunks, group).withColumn("_chunk", F.pmod(F.xxhash64("id"), "_chunks"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    return met.withColumn("_place", F.xxhash64(
        group, F.least("_chunk", "_other"), F.greatest("_chunk", "_other"))).withColumn(
        "_side", F.when(F.col("_chunk") == F.col("_other"), 2).otherwise(
            (F.col("_chunk") > F.col("_other")).cast("int"))).drop("_chunks", "_chunk", "_other")
