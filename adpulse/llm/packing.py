"""Packing of documents into training sequences of a fixed number of tokens.

A document is its token ids and an end mark.  Only documents longer than a
sequence are cut.  What has to be packed is then just a histogram of lengths,
with as many rows as a sequence has tokens, so the plan costs the same for any
corpus: patterns of two or three lengths that fill a sequence are enumerated,
non-negative least squares finds how often to repeat each so that together
they use up the histogram, the counts are rounded down, and the few pieces
left are packed best-fit.  The plan says which pieces, by rank within their
length, go where; ranks and places are then found in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import written
from adpulse.llm.tokens import token_ids, tokenizer_json

SEQUENCE = 2048
END = 0
#: Middle lengths tried for each smallest length of a pattern of three.
MIDDLES = 16
#: Pieces of one length that one task ranks.
RANKED = 200_000


def patterns(size: int, middles: int = MIDDLES) -> np.ndarray:
    """Rows of two or three lengths, largest first, that fill a sequence; 0 where there is no third."""
    small = np.arange(1, size // 2 + 1)
    pairs = np.stack([size - small, small, np.zeros_like(small)], 1)
    low = np.repeat(np.arange(1, size // 3 + 1), middles)
    step = np.tile(np.linspace(0, 1, middles), size // 3)
    middle = low + ((size - low) // 2 - low) * step
    middle = middle.astype(np.int64)
    return np.concatenate([pairs, np.unique(np.stack([size - low - middle, middle, low], 1), axis=0)])


def fit_repeats(shapes: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often each pattern is used so that all use up ``counts``.

    Accelerated projected gradient; a pattern has three entries at most, so a
    round costs a few passes over the patterns.
    """
    used = (shapes > 0).astype(float)
    size = len(counts)
    wanted = counts.astype(float)
    wanted[0] = 0
    # A bound of the largest eigenvalue: entries of a pattern times patterns of a length.
    step = 1 / (3 * max(1, np.bincount(shapes.ravel(), used.ravel(), size).max()))
    x = ahead = np.zeros(len(shapes))
    speed = 1.0
    for _ in range(rounds):
        miss = np.bincount(shapes.ravel(), (used * ahead[:, None]).ravel(), size) - wanted
        new = np.maximum(0, ahead - step * (miss[shapes] * used).sum(1))
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def plan(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go, from ``counts`` by length (its last is a whole sequence).

    Rows: length, first rank, pieces of this length in one sequence, first
    sequence, offset.  The pieces of a length from that rank on fill the
    sequences in a row.
    """
    size = len(counts) - 1
    left, ranks = counts.astype(np.int64), np.zeros(size + 1, np.int64)
    rows, sequences = [], 0

    def use(lengths: list[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        at = 0
        for length, pieces in lengths:
            rows.append((length, ranks[length], pieces, sequences, at))
            ranks[length] += pieces * times
            left[length] -= pieces * times
            at += length * pieces
        sequences += times

    if left[size]:
        use([(size, 1)], int(left[size]))
    shapes = patterns(size)
    repeats = np.floor(fit_repeats(shapes, left)).astype(np.int64)
    for k in np.flatnonzero(repeats):
        lengths, pieces = np.unique(shapes[k][shapes[k] > 0], return_counts=True)
        if times := min(int(repeats[k]), int((left[lengths] // pieces).min())):
            use(list(zip(lengths.tolist(), pieces.tolist()))[::-1], times)
    # Best fit of what is left: the longest piece, then always the longest that still fits.
    while len(there := np.flatnonzero(left)):
        room, lengths = size, []
        while len(there := there[there <= room]):
            length = int(there[-1])
            pieces = min(int(left[length]), room // length)
            lengths.append((length, pieces))
            room -= length * pieces
            there = there[:-1]
        use(lengths, min(int(left[n]) // pieces for n, pieces in lengths))
    return np.array(rows, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """The documents' pieces: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""
    definition = tokenizer_json(tokenizer)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else "")
    names = [x.split()[0] for x in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, rows, ids = batch.column(0).to_pylist(), [], []
            for row, own in token_ids(batch.column(1), definition):
                own = np.append(own, np.uint32(END)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), SEQUENCE)):
                    part = own[start:start + SEQUENCE]
                    rows.append((doc_ids[row], piece, start, len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        ids.append(part.astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    columns + ([pa.array(ids, pa.list_(pa.int32()))] if with_ids else []), names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every piece with its sequence and its offset there.

    A NULL or empty text is its end mark alone.  Every row is a document of its
    own, also where ids repeat or are NULL; pieces of one length are
    interchangeable, so any order among them is as good.
    """
    pieces = written(token_pieces(docs, tokenizer, with_ids), "pieces")
    counts = np.zeros(SEQUENCE + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length, 2048 at most
        counts[row["length"]] = row["count"]
    places = plan(counts)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    shares = max(1, int(counts.max()) // RANKED + 1)
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_share")) - F.col("count")
    shares_before = dealt.groupBy("length", "_share").count().withColumn("_before", before).drop("count")
    own = Window.partitionBy("length", "_share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.join(shares_before, ["length", "_share"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(own) - 1)
    # One number orders a plan's rows by length and rank, as ranks stay under 2**48.
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            row = places[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            turn = rank - row[:, 1]
            kept = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [
                    pa.array(row[:, 3] + turn // row[:, 2]),
                    pa.array(row[:, 4] + turn % row[:, 2] * length)],
                [*kept, "sequence_id", "offset"])

    kept = ranked.select(*pieces.columns, F.col("_rank").cast("long"))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema]
    return kept.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))
