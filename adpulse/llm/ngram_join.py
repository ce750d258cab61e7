"""Groups documents whose sets of word n-grams are nearly equal.

Two documents link if the Jaccard similarity of their sets is high enough; by
default the sets hold 4-grams and the similarity is at least 0.85.

1. Documents with equal sets become one, so exact copies are never compared.
2. The n-grams are hashed into 64 groups, and the counts per group make a set
   a point.  The overlap of two sets is at most the sum, over the groups, of
   the smaller count.  Points are searched in an R-tree: a node keeps its
   points' largest counts, and is skipped if even those cannot reach the
   overlap needed.
3. Trees are built over blocks of documents that agree on three minimum
   hashes.  Each document has so many such blocks that a pair at the threshold
   misses all of them with a probability of 2e-11 at most.
4. What the trees could not rule out is compared exactly.

In a block or group only what is not yet connected is searched, so thousands
of near copies cost about one comparison each rather than one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.bytes import PrefixHashes, mixed_bits, text_bytes, text_chunks, word_places
from adpulse.functions.components import connected
from adpulse.llm.groups import in_chunk_pairs, map_groups
from adpulse.llm.storage import written
from adpulse.llm.text import packed, unpacked

WORDS = 4
#: Similarity in per cent.
SIMILAR = 85
GROUPS = 64
#: Minimum hashes per block, and the chance that a pair at the threshold shares no block.
HASHES, MISSED = 3, 2e-11
LEAF = 32
#: Documents in one tree, and n-grams of all sets compared in one place.  Larger blocks and
#: groups are dealt over pairs of chunks, so that every two members still meet.
MAX_BLOCK, MAX_SHINGLES = 20_000, 4_000_000
#: Hash values that tell which texts cannot be candidates, before any text is shuffled.
SLOTS = 2**21
#: Stands for a NULL id: behind all others.
NO_ID = 2**63 - 1


def _factors(seed: int, count: int) -> np.ndarray:
    """Random odd numbers."""
    return np.random.default_rng(seed).integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


_SET_FACTORS = _factors(11, 2)


def block_count(similar: int) -> int:
    """Blocks per document for a similarity in per cent."""
    alike = (similar / 100) ** HASHES
    return math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike < 1 else 1


def shingle_sets(texts: pa.Array, width: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram by itself."""
    data, offsets = text_bytes(texts)
    factors = _factors(12, width)
    for a, b in text_chunks(offsets):
        own = offsets[a:b + 1] - offsets[a]
        part = data[offsets[a]:offsets[b]]
        starts, ends, before = word_places(part, own)
        words = mixed_bits(PrefixHashes(part, fold_case=True).of(starts, ends)
                           + (ends - starts).astype(np.uint64))
        last = max(0, len(words) - width + 1)
        grams = np.zeros(last, np.uint64)
        for k in range(width):
            grams += words[k:last + k] * factors[k]
        grams = mixed_bits(grams)
        for start, end in zip(before[:-1], before[1:]):
            if end - start >= width:
                yield np.unique(grams[start:end - width + 1])
            else:
                short = words[start:end] * factors[:end - start]
                yield mixed_bits(short.sum(keepdims=True, dtype=np.uint64)) if end > start else short


def _signatures(batches: Iterator[pa.RecordBatch], width: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Per document: size and hashes of its set, its point and the keys of its blocks."""
    factors = _factors(13, blocks * HASHES)
    for batch in batches:
        ids = batch.column(0)
        rows, sets = [], []

        def flush() -> pa.RecordBatch:
            sizes = np.array([len(s) for s in sets])
            every = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            hashes = np.zeros((len(sets), 2), np.uint64)
            keys = np.zeros((len(sets), blocks), np.uint64)
            if len(starts):
                for k in range(2):
                    hashes[sizes > 0, k] = np.add.reduceat(mixed_bits(every ^ _SET_FACTORS[k]), starts)
                for k in range(blocks * HASHES):
                    least = np.minimum.reduceat(every * factors[k], starts)
                    keys[sizes > 0, k // HASHES] += mixed_bits(least + np.uint64(k))
            row = np.repeat(np.arange(len(sets)), sizes)
            points = np.bincount(row * GROUPS + (every >> np.uint64(58)).astype(np.int64),
                                 minlength=len(sets) * GROUPS).astype("<u4").reshape(-1, GROUPS)
            return pa.RecordBatch.from_arrays([
                ids.take(pa.array(rows)), pa.array(sizes), pa.array(hashes[:, 0].view(np.int64)),
                pa.array(hashes[:, 1].view(np.int64)), pa.array([p.tobytes() for p in points], pa.binary()),
                pa.array(list(mixed_bits(keys).view(np.int64)), pa.list_(pa.int64()))],
                ["id", "n", "h1", "h2", "point", "blocks"])

        total = 0
        for row, own in enumerate(shingle_sets(batch.column(1), width)):
            rows.append(row)
            sets.append(own)
            total += len(own)
            if total > 100_000:
                yield flush()
                rows, sets, total = [], [], 0
        if rows:
            yield flush()


class CountTree:
    """An R-tree of one level over points of counts, for overlap searches."""

    def __init__(self, points: np.ndarray):
        self.sizes = points.sum(1)
        # Neighbours by size share a leaf, so its largest counts stay near its points.
        self.order = np.argsort(self.sizes, kind="stable")
        self.points = points[self.order]
        leaves = np.arange(0, len(points), LEAF)
        self.most = np.maximum.reduceat(self.points, leaves)
        self.smallest = self.sizes[self.order][leaves]

    def search(self, point: np.ndarray, wanted: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
        """Those of the ``wanted`` (a mask) whose overlap with ``point`` may reach the threshold."""
        size = point.sum()
        open_leaves = _may_link(np.minimum(self.most, point).sum(1), size, self.smallest, similar)
        inside = np.repeat(open_leaves, LEAF)[:len(self.order)] & wanted[self.order]
        at = np.flatnonzero(inside)
        found = self.order[at]
        return found[_may_link(np.minimum(self.points[at], point).sum(1), size, self.sizes[found], similar)]


def _may_link(overlap: np.ndarray, size: int, sizes: np.ndarray, similar: int) -> np.ndarray:
    """Whether sets of these sizes, sharing so many elements, are similar enough."""
    return (100 + similar) * overlap.astype(np.int64) >= similar * (size + sizes.astype(np.int64))


def _spread(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """A number per connected group.  ``linked`` finds a row's links among those not yet reached."""
    group, left = np.full(count, -1), np.ones(count, bool)
    for first in range(count):
        if not left[first]:
            continue
        left[first], group[first], reached = False, first, [first]
        while reached and left.any():
            found = linked(reached.pop(), left)
            left[found], group[found] = False, first
            reached.extend(found.tolist())
    return group


def _tied(ids: np.ndarray, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links from each row to its group's first."""
    rows = np.flatnonzero(group != np.arange(len(group)))
    if len(rows):
        yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(ids[group[rows]])], ["a", "b"])


def _search_block(block: pa.Table, similar: int) -> Iterator[pa.RecordBatch]:
    ids = block.column("id").to_numpy()
    if len(ids) < 2:
        return
    points = np.frombuffer(b"".join(block.column("point").to_pylist()), "<u4").reshape(-1, GROUPS)
    tree = CountTree(points.astype(np.int32))
    yield from _tied(ids, _spread(len(ids), lambda row, left: tree.search(points[row], left, similar)))


def _compare_sets(place: pa.Table, similar: int) -> Iterator[pa.RecordBatch]:
    """Exact links among the sets that meet in one place."""
    ids = place.column("id").to_numpy()
    sets = [np.frombuffer(s, "<u8") for s in place.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    values, every = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(values), bool)
    state = {"rows": np.arange(len(ids)), "every": every, "starts": ends - sizes}

    def linked(row: int, left: np.ndarray) -> np.ndarray:
        if 2 * np.count_nonzero(left[state["rows"]]) < len(state["rows"]):
            rows = state["rows"][left[state["rows"]]]
            state.update(rows=rows, every=np.concatenate([every[ends[r] - sizes[r]:ends[r]] for r in rows]),
                         starts=np.cumsum(sizes[rows]) - sizes[rows])
        own = every[ends[row] - sizes[row]:ends[row]]
        marked[own] = True
        shared = np.add.reduceat(marked[state["every"]], state["starts"], dtype=np.int64)
        marked[own] = False
        rows = state["rows"]
        return rows[left[rows] & _may_link(shared, sizes[row], sizes[rows], similar)]

    yield from _tied(ids, _spread(len(ids), linked))


def _candidate_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = batch.column("h1").to_numpy()
        rows, found = [], []
        for row, own in enumerate(shingle_sets(batch.column("text"), width)):
            own_hash = mixed_bits(own ^ _SET_FACTORS[0]).sum(dtype=np.uint64).astype(np.int64)
            if own_hash == same[row]:
                rows.append(row)
                found.append(own.astype("<u8").tobytes())
        kept = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [kept.column("id"), kept.column("component"), pa.array(found, pa.binary())],
            ["id", "component", "shingles"])


def near_groups(docs: DataFrame, width: int = WORDS, similar: int = SIMILAR) -> DataFrame:
    """n_shingles and component_id (the smallest id reachable by links) per document.

    Sets hold n-grams of ``width`` words, and link if ``similar`` per cent alike.
    Texts without words link with nothing.  A NULL id counts as larger than
    any other; rows that share an id are one document where groups are joined.
    """
    node = F.coalesce("doc_id", F.lit(NO_ID))
    all_docs = written(docs.select(node.alias("id"), "text").mapInArrow(
        lambda batches: _signatures(batches, width, block_count(similar)),
        "id long, n long, h1 long, h2 long, point binary, blocks array<long>"), "ngrams")
    same_set = ["h1", "h2"]
    first = F.min_by(F.struct("n", "point", "blocks"), "id")
    distinct = written(all_docs.where("n > 0").groupBy(*same_set).agg(
        F.min("id").alias("id"), first.alias("first")).select(*same_set, "id", "first.*"), "sets")
    blocks = distinct.select("id", F.explode("blocks").alias("block"))
    shared = blocks.groupBy("block").agg(F.count("*").alias("size")).where("size > 1")
    met = in_chunk_pairs(blocks, "block", shared, MAX_BLOCK).select("id", "_place")
    near = map_groups(met.join(distinct.select("id", "point"), "id"), "_place",
                      lambda place: _search_block(place, similar), "a long, b long")
    candidates = written(connected(near, "candidates").join(distinct.select("id", "h1", "n"), "id"), "candidates")
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    taken = F.broadcast(candidates.select(slot.alias("slot")).distinct())  # SLOTS rows at most
    texts = docs.select(node.alias("id"), "text").join(taken, slot == F.col("slot"), "left_semi")
    sets = texts.join(candidates.select("id", "component", "h1"), "id").mapInArrow(
        lambda batches: _candidate_sets(batches, width), "id long, component long, shingles binary")
    sizes = candidates.groupBy("component").agg(F.sum("n").alias("size"))
    links = map_groups(in_chunk_pairs(sets, "component", sizes, MAX_SHINGLES), "_place",
                       lambda place: _compare_sets(place, similar), "a long, b long")
    groups = connected(links, "links")
    of_set = distinct.select(*same_set, "id").join(groups, "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component"))
    joined = all_docs.select("id", "n", *same_set).join(of_set, same_set, "left")
    return joined.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component", "id"), F.lit(NO_ID)).alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = WORDS, similar: int = SIMILAR) -> DataFrame:
    """One document of each group: the one with the smallest id, and one row where rows share it.

    A NULL id counts as larger than any other.  Texts without words all stay.
    """
    # Rows are told apart by numbers of their own, written so that they hold.
    rows = written(packed(docs).withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_groups(rows.select(F.col("_row").alias("doc_id"), "text"), width, similar)
    ids = rows.select("_row", F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"))
    first = groups.withColumnRenamed("doc_id", "_row").join(ids, "_row").groupBy("component_id").agg(
        F.min(F.struct("_id", "_row")).alias("first")).select("first._row")
    return unpacked(rows.join(first, "_row", "left_semi"), docs.columns)
