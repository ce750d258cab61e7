"""Finds vectors that are nearly the same, such as embeddings of copied texts.

Vectors link if their cosine is at least 0.9.  In each of several passes, all
vectors are ordered by the signs of their products with random vectors, read
as one long number, and each is compared with the next few in that order.
Near vectors agree in most signs, so they soon stand side by side.  Pairs that
hold are joined across passes, and within each group found all links are
counted, so a group larger than the window is still counted in full.

The more vectors lie between two near ones, the more passes are needed.  How
crowded the order is gets measured around some of the vectors, and there are so
many passes that a pair at the threshold is missed with a probability of 1e-4
on average, whatever the number of vectors and however they are spread.

Equal vectors take part as one, which counts as often as there are copies.  Ranges
of the order are dealt to tasks by size, and a task holds one batch and one window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.components import connected
from adpulse.llm.groups import in_chunk_pairs, map_groups
from adpulse.llm.storage import written

SIMILAR = 0.9
#: The chance that a pair at the threshold stands side by side in no pass.
MISSED = 1e-4
SIGNS = 32
WINDOW = 256
#: Vectors around which the order is measured, and the passes measured.
PROBES, TRIALS = 64, 8
#: Rows of the order in one task.  Pairs that a task's border parts are lost to that pass.
LEAST_ROWS, MOST_ROWS = 2**15, 2**20
#: Vectors compared with each other in one place.
MAX_TOGETHER = 4096


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as unit rows, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    # Dividing by the largest component first keeps squares from over- or underflowing.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _orders(rows: np.ndarray, passes: int) -> Iterator[np.ndarray]:
    """The places of the vectors in the order of each pass."""
    random = np.random.default_rng(rows.shape[1])
    for _ in range(passes):
        signs = rows @ random.normal(size=(rows.shape[1], SIGNS)) > 0
        yield signs @ (1 << np.arange(SIGNS, dtype=np.int64)[::-1])


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = np.array(batch.column("vector").value_lengths())
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def _order_keys(batches: Iterator[pa.RecordBatch], passes: int) -> Iterator[pa.RecordBatch]:
    """One row per vector and pass, with the vector's place in that pass's order."""
    for batch in batches:
        for length, own in _by_length(batch):
            for k, order in enumerate(_orders(_matrix(own.column("vector")), passes)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), length * passes + k, np.int64)), pa.array(order),
                     own.column("id"), own.column("vector")], ["pass", "order", "id", "vector"])


def _crowd(batches: Iterator[pa.RecordBatch], probes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How many vectors first differ from a probe in which sign, per probe and trial.

    Vectors near the probe do not count: they are of its group and part nobody
    from it.  Slot -1 has the number of all vectors.
    """
    firsts = dict(zip(probes, np.cumsum([0, *map(len, probes.values())]).tolist()))
    counts = np.zeros(sum(map(len, probes.values())) * TRIALS * (SIGNS + 1), np.int64)
    total = 0
    for batch in batches:
        total += len(batch)
        for length, own in _by_length(batch):
            if length not in probes:
                continue
            rows, around = _matrix(own.column("vector")), probes[length]
            far = rows @ around.T < SIMILAR
            slots = (firsts[length] + np.arange(len(around))) * TRIALS
            for k, (order, place) in enumerate(zip(_orders(rows, TRIALS), _orders(around, TRIALS))):
                # The exponent is the number of signs from the first that differs to the last.
                rest = np.frexp((order[:, None] ^ place).astype(float))[1]
                counts += np.bincount(((slots + k) * (SIGNS + 1) + rest)[far], minlength=len(counts))
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1, *slots.tolist()], pa.int64()), pa.array([total, *counts[slots].tolist()], pa.int64())],
        ["slot", "n"])


def plan_passes(vectors: DataFrame) -> tuple[int, int]:
    """The number of passes that keeps to ``MISSED``, and the number of vectors."""
    probes: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("id"), "id").limit(PROBES).collect():
        probes.setdefault(len(row["vector"]), []).append(row["vector"])
    around = {length: _matrix(pa.array(own)) for length, own in probes.items()}
    found = vectors.mapInArrow(lambda batches: _crowd(batches, around), "slot long, n long") \
        .groupBy("slot").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(sum(map(len, probes.values())) * TRIALS * (SIGNS + 1) + 1, np.int64)
    for row in found:
        counts[row["slot"]] = row["n"]
    if not counts[-1]:
        return 1, 0
    # Two vectors that agree on so many signs that only a window's worth of others does are compared.
    crowd = counts[:-1].reshape(-1, TRIALS, SIGNS + 1).cumsum(2)
    needed = SIGNS + 1 - np.maximum(1, (crowd < WINDOW).sum(2))
    met = ((1 - math.acos(SIMILAR) / math.pi) ** needed).mean(1)
    met *= 1 - WINDOW / LEAST_ROWS
    passes = 1
    while ((1 - met) ** passes).mean() > MISSED:
        passes += 1
    return passes, int(counts[-1])


def _joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row that each row is linked with, directly or not."""
    group = np.arange(count)
    while True:
        before = group.copy()
        least = np.minimum(group[a], group[b])
        np.minimum.at(group, a, least)
        np.minimum.at(group, b, least)
        group = group[group]
        if (group == before).all():
            return group


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = None
    for batch in batches:
        whole = pa.Table.from_batches([*([] if kept is None else kept.to_batches()), batch])
        for number in np.unique(whole.column("pass").to_numpy()):
            own = whole.filter(pa.array(whole.column("pass").to_numpy() == number))
            ids, rows = own.column("id").to_numpy(), _matrix(own.column("vector"))
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for start in range(0, len(rows), WINDOW):
                # Each vector meets the rest of its block and the whole next one.
                near = np.triu(rows[start:start + WINDOW] @ rows[start:start + 2 * WINDOW].T >= SIMILAR, 1)
                if near.any():
                    tied = _joined(near.shape[1], *np.nonzero(near))
                    a.append(start + np.arange(len(tied)))
                    b.append(start + tied)
            group = _joined(len(ids), np.concatenate(a), np.concatenate(b))
            linked = np.flatnonzero(group != np.arange(len(ids)))
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(ids[group[linked]])], ["a", "b"])
        kept = whole.slice(max(0, len(whole) - WINDOW))


def _count_links(place: pa.Table) -> Iterator[pa.RecordBatch]:
    ids, side = place.column("id").to_numpy(), place.column("_side").to_numpy()
    rows, copies = _matrix(place.column("vector")), place.column("copies").to_numpy()
    counts = np.zeros(len(ids), np.int64)
    pairs = [(2, 2)] if side[0] == 2 else [(0, 1), (1, 0)]
    for one, other in pairs:
        here, there = np.flatnonzero(side == one), np.flatnonzero(side == other)
        for start in range(0, len(here), 512):
            part = here[start:start + 512]
            counts[part] = (rows[part] @ rows[there].T >= SIMILAR) @ copies[there]
    if side[0] == 2:
        counts -= 1  # each links with itself
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["id", "n"])


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """n_links, component_id (the smallest id reachable) and kept per vector.

    Vectors that are NULL, zero or hold a NULL or non-finite number link with
    nothing, and only vectors of one length are compared.  Each row needs an
    id of its own; one without an id is returned without links.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    value = F.when(usable & F.col("vec_id").isNotNull(), F.struct(
        F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    vectors = written(embeddings.select("vec_id", "embedding", value.alias("value")).where("value is not null").groupBy("value").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")), "vectors")
    kind = vectors.schema["vector"].dataType.simpleString()
    alone = vectors.select("id", "vector")
    passes, count = plan_passes(alone)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(count * passes // LEAST_ROWS, max(tasks, count * passes // MOST_ROWS))
    ordered = alone.mapInArrow(lambda batches: _order_keys(batches, passes),
                               f"pass long, order long, id long, vector {kind}") \
        .repartitionByRange(max(1, tasks), "pass", "order", "id").sortWithinPartitions("pass", "order", "id")
    groups = connected(ordered.mapInArrow(_compare_neighbours, "a long, b long"), "near")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    met = in_chunk_pairs(vectors.join(groups, "id"), "component", sizes, MAX_TOGETHER)
    counts = map_groups(met.select("_place", "_side", "id", "vector", "copies"), "_place", _count_links,
                        "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = written(vectors.select("value", "id", "copies").join(groups, "id", "left").join(counts, "id", "left").select(
        "value", F.coalesce("n", F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component")),
        "vector-groups")
    component = F.coalesce("component", "vec_id")
    return embeddings.select("vec_id", value.alias("value")).join(found, "value", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
