"""The best-matching documents of each search item, by exact lexical scores.

A score is the sum, over the item's terms, of a weight for the term's rarity times
its saturated frequency in the document: an inner product of two sparse
vectors.  Documents are gathered in blocks, and each block in a ball tree: every
node has the centre and radius of its documents' vectors, which bound the score
that any of them can reach.  A search opens the most promising nodes first and
stops once no other can beat the documents found.  Bounds are rounded up, and
scores are computed in whole numbers, so results are exact.

Tasks search their own documents and hand on the best of each item, so what is
shuffled grows with the tasks and not with the documents.  Search items are
handled a bounded number of characters at a time.

A NULL or empty text has no terms and is found by no item; an item without known
terms finds nothing.  Items that share an id are one item with the terms of all.
Equal scores rank by ascending ``doc_id``, and repeated rows are found repeatedly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.llm.bytes import text_bytes, text_chunks, word_places
from adpulse.llm.storage import written

#: Documents returned for each item.
BEST = 10
#: Characters of search items handled in one pass over the documents.
ITEM_CHARS = 4_000_000
#: Documents and vector entries of one ball tree, and documents of a leaf.
BLOCK_ROWS, BLOCK_ENTRIES, LEAF_ROWS = 8192, 4_000_000, 64

#: By byte: what is neither an ASCII letter or digit nor part of another character.
NO_TERM = np.ones(256, bool)
NO_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def terms_of(texts: pa.Array) -> Iterator[tuple[int, int, pa.DictionaryArray, np.ndarray]]:
    """Terms of some rows at a time: first row, row after the last, terms, and each row's first place."""
    data, offsets = text_bytes(texts)
    for first, last in text_chunks(offsets, 8 << 20):
        own = offsets[first:last + 1]
        chunk = LOWER[data[own[0]:own[-1]]]
        starts, ends, rows = word_places(chunk, own - own[0], NO_TERM)
        # With the signs between them left out, terms stand one after the other.
        bounds = np.concatenate(([0], np.cumsum(ends - starts)))
        terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(chunk[~NO_TERM[chunk]])])
        yield first, last, terms.dictionary_encode(), rows


@dataclass
class Items:
    """Search items with their terms as numbers in one vocabulary."""

    ids: list
    starts: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        by_id: dict = {}
        texts = rows.column("text").combine_chunks()
        for first, last, terms, places in terms_of(texts):
            words = terms.dictionary.to_pylist()
            numbers = terms.indices.to_numpy()
            for row in range(first, last):
                own = numbers[places[row - first]:places[row - first + 1]]
                by_id.setdefault(rows.column("item_id")[row].as_py(), set()).update(words[i] for i in np.unique(own))
        known = {term: i for i, term in enumerate(sorted(set().union(*by_id.values())))}
        lists = [np.array(sorted(known[t] for t in terms), np.int64) for terms in by_id.values()]
        return cls(list(by_id), np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int64),
                   np.concatenate(lists) if lists else np.empty(0, np.int64),
                   pa.array(list(known), pa.large_binary()))


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Each document's number of terms, and how often it holds those of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, terms, places in terms_of(batch.column("text")):
                number = pc.fill_null(pc.index_in(terms.dictionary, value_set=vocabulary), -1).to_numpy()
                found = number[terms.indices.to_numpy()].astype(np.int64) if len(terms) else np.empty(0, np.int64)
                row = np.repeat(np.arange(last - first), np.diff(places))
                keys, times = np.unique((row * len(vocabulary) + found)[found >= 0], return_counts=True)
                starts = pa.array(np.searchsorted(keys, np.arange(last - first + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first), pa.array(np.diff(places), pa.int64()),
                    pa.ListArray.from_arrays(starts, pa.array(keys % max(len(vocabulary), 1), pa.int32())),
                    pa.ListArray.from_arrays(starts, pa.array(times, pa.int32()))],
                    ["doc_id", "size", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, size long, terms array<int>, times array<int>")


@dataclass
class Block:
    """Documents as sparse vectors: the entries of one after those of the other."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def dot(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Inner products of some documents with a dense vector."""
        entries, starts = self.entries(rows)
        return np.add.reduceat(vector[self.terms[entries]] * self.values[entries], starts)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents' entries, and where each document's begin; no document is empty."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(lengths)
        return np.repeat(self.starts[rows] - (ends - lengths), lengths) + np.arange(ends[-1]), ends - lengths


class BallTree:
    """Nodes of nearby documents, with bounds on their inner products with the items."""

    def __init__(self, block: Block, items: Items, weights: np.ndarray):
        self.block, self.children, self.rows = block, [], []
        self._dense = np.zeros(len(weights))
        self._squares = np.add.reduceat(block.values.astype(float) ** 2, block.starts[:-1])
        self._items, self._weights = items, weights[items.terms].astype(float)
        self._filled = np.flatnonzero(np.diff(items.starts))
        bounds: list[np.ndarray] = []
        self._grow(np.arange(len(block.ids)), bounds)
        self.bounds = np.array(bounds)

    def _grow(self, rows: np.ndarray, bounds: list[np.ndarray]) -> int:
        node = len(bounds)
        entries, _ = self.block.entries(rows)
        terms = self.block.terms[entries]
        centre = self._dense
        np.add.at(centre, terms, self.block.values[entries] / len(rows))
        distances = self._distances(rows, centre)
        bounds.append(self._bounds(centre, math.sqrt(distances.max())))
        centre[terms] = 0
        self.rows.append(rows)
        self.children.append(())
        if len(rows) > LEAF_ROWS and distances.max() > 0:
            # Halves: nearer to one far document, or to the one farthest from it.
            one = rows[distances.argmax()]
            from_one = self._distances_to(rows, one)
            side = from_one - self._distances_to(rows, rows[from_one.argmax()])
            order, half = np.argpartition(side, len(rows) // 2), len(rows) // 2
            self.children[node] = (self._grow(np.sort(rows[order[:half]]), bounds),
                                   self._grow(np.sort(rows[order[half:]]), bounds))
        return node

    def _distances(self, rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Squared distances to a dense vector, at least as large as the true ones."""
        square = float(centre @ centre)
        away = self._squares[rows] - 2 * self.block.dot(rows, centre) + square
        return np.maximum(away, 0) + 1e-9 * (self._squares[rows] + square)

    def _distances_to(self, rows: np.ndarray, row: int) -> np.ndarray:
        own = slice(self.block.starts[row], self.block.starts[row + 1])
        self._dense[self.block.terms[own]] = self.block.values[own]
        away = self._distances(rows, self._dense)
        self._dense[self.block.terms[own]] = 0
        return away

    def _bounds(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """What no document of a node exceeds, by item.

        The centre's own product, and the radius times the length of the item's
        vector over terms that the node holds; rounded up beyond any error.
        """
        out = np.zeros(len(self._items.ids))
        held = centre[self._items.terms]
        at = self._items.starts[:-1][self._filled]
        if len(at):
            product = np.add.reduceat(self._weights * held, at)
            length = np.sqrt(np.add.reduceat(self._weights ** 2 * (held > 0), at))
            out[self._filled] = (product + length * radius) * (1 + 1e-9) + 1
        return out

    def search(self, item: int, weights: np.ndarray, best: list[tuple[int, int]], most: int) -> None:
        """Adds the item's matches to ``best``, a heap of (score, -doc_id) of at most ``most``.

        ``weights`` is the item's own vector, in whole numbers.
        """
        bounds = self.bounds[:, item]
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if len(best) == most and -bound < best[0][0]:
                return
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            scores = self.block.dot(self.rows[node], weights)
            least = best[0][0] if len(best) == most else 1
            for i in np.flatnonzero(scores >= max(least, 1)):
                match = (int(scores[i]), -int(self.block.ids[self.rows[node][i]]))
                if len(best) < most:
                    heapq.heappush(best, match)
                else:
                    heapq.heappushpop(best, match)


def _blocks(batches: Iterator[pa.RecordBatch], documents: int, terms: int) -> Iterator[Block]:
    """Documents with known terms, a bounded number at a time."""
    waiting: list[pa.RecordBatch] = []
    rows = entries = 0

    def block() -> Block:
        table = pa.Table.from_batches(waiting).combine_chunks()
        lists, times = (table.column(name).combine_chunks() for name in ("terms", "times"))
        lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
        # Whole numbers of any length: the products outgrow 64 bits on large corpora.
        norms = np.array([10 + 90 * size * documents // terms for size in table.column("size").to_pylist()], np.int64)
        times = times.flatten().to_numpy().astype(np.int64)
        return Block(table.column("doc_id").to_numpy(), np.concatenate(([0], np.cumsum(lengths))),
                     lists.flatten().to_numpy().astype(np.int64),
                     1_000_000_000 * times // (1000 * times + 8 * np.repeat(norms, lengths)))

    for batch in batches:
        for start in range(0, len(batch), 1024):
            part = batch.slice(start, 1024)
            waiting.append(part)
            rows, entries = rows + len(part), entries + len(part.column("terms").flatten())
            if rows >= BLOCK_ROWS or entries >= BLOCK_ENTRIES:
                yield block()
                waiting, rows, entries = [], 0, 0
    if rows:
        yield block()


def _search(counts: DataFrame, items: Items, weights: np.ndarray, documents: int, terms: int,
            most: int) -> DataFrame:
    """The best matches of each item in every task."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items.ids]
        own = np.zeros(len(weights), np.int64)
        for block in _blocks(batches, documents, terms):
            tree = BallTree(block, items, weights)
            for item in range(len(items.ids)):
                mine = items.terms[items.starts[item]:items.starts[item + 1]]
                own[mine] = weights[mine]
                tree.search(item, own, best[item], most)
                own[mine] = 0
        found = [(number, -doc, score) for number, matches in enumerate(best) for score, doc in matches]
        if found:
            numbers, docs, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([
                pa.array([items.ids[n] for n in numbers], pa.int64()), pa.array(docs, pa.int64()),
                pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    return counts.where("size(terms) > 0 and doc_id is not null").mapInArrow(
        find, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = math.ceil(chars / ITEM_CHARS) or 1
    found = None
    for number in range(passes):
        chosen = Items.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow())
        counts = written(term_counts(docs, chosen.vocabulary), "term-counts")
        totals = counts.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
        documents, terms = totals[0], totals[1] or 0
        # One row for each term of the chosen items at most.
        held = {row["term"]: row["count"] for row in
                counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(term, 0) + 1)))
                            for term in range(len(chosen.vocabulary))], np.int64)
        part = _search(counts, chosen, weights, documents, terms, most)
        found = part if found is None else found.unionByName(part)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score")
