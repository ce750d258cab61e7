"""Removes passages of 50 bytes or more that an earlier document already has.

Whether a 50-byte string ("window") also starts in a document with a smaller
id is decided exactly, over all documents, without ever sorting them as one:

1. A window's anchor is the least hash among its 24-byte parts, so equal
   windows have equal anchors.  Windows in a row with one anchor form a run.
   Of all text, only hashes of anchors and runs are shuffled.
2. Where a whole run stands in an earlier document, it is settled.  Where only
   the anchor is shared, as at the ends of a copied passage, the text of the
   first copy of each run goes on.
3. Suffixes that start in those runs are sorted by merging.  Prefix hashes and
   a binary search give the common start of two suffixes in a few steps, and
   equal neighbours are verified byte by byte.  The first document of each
   set of equal suffixes keeps its own.

Copies within a task are settled before anything is shuffled, so a passage
that a third of all documents hold sends one row per task.

Texts and anchors are dealt to buckets whose number grows with the text, so a
task needs the same memory however much there is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.bytes import PrefixHashes, mixed_bits, text_bytes, text_chunks
from adpulse.llm.groups import map_groups
from adpulse.llm.storage import written

WINDOW = 50
PART = 24
#: Bytes of text to a bucket.
BUCKET_BYTES = 32 << 20
#: Bytes of open runs, and number of their suffixes, that are sorted at once.
SORTED_BYTES, SORTED_SUFFIXES = 4 << 20, 1 << 20
#: Stands for a NULL id: behind all others.
NO_ID = 2**63 - 1
_LOW = np.uint64(0xFFFFFFFF)


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first; equal leading bytes cost nothing."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    open_ = zstandard.ZstdDecompressor().decompress
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(open_(x), np.uint8) for x in column.drop_null().to_pylist()]
    return np.concatenate([np.ascontiguousarray(p.reshape(size, -1).T).view(kind).ravel()
                           for p in parts]) if parts else np.empty(0, kind)


class _Runs:
    """The runs of some whole texts: first window, number of windows, place of the anchor, hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.hashes = PrefixHashes(data)
        count = max(0, len(data) - WINDOW + 1)
        parts = mixed_bits(self.hashes.of_all(PART))
        # Hash above, place below: the minimum is the leftmost least hash.
        least = (parts & ~_LOW) | np.arange(len(parts), dtype=np.uint64)
        reach, width = WINDOW - PART + 1, 1
        while 2 * width <= reach:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < reach:
            least = np.minimum(least[:width - reach], least[reach - width:])
        inside = np.zeros(count + 1, np.int64)
        lengths = np.diff(offsets)
        long = lengths >= WINDOW
        np.add.at(inside, offsets[:-1][long], 1)
        np.add.at(inside, offsets[1:][long] - WINDOW + 1, -1)
        inside = np.cumsum(inside[:count]) > 0
        least = (least[:count] & _LOW).astype(np.int64)
        new = inside.copy()
        new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
        # Windows of the next text start anew even where nothing lies between.
        new[offsets[:-1][long]] = True
        self.first = np.flatnonzero(new)
        windows = np.cumsum(np.append(0, inside))
        ends = np.append(self.first[1:], count)
        self.windows = windows[ends] - windows[self.first]
        self.row = np.searchsorted(offsets, self.first, "right") - 1
        self.at = least[self.first] - self.first
        self.anchor = parts[least[self.first]]
        self.run = mixed_bits(self.hashes.of(self.first, self.first + self.windows + WINDOW - 1)
                              + self.windows.astype(np.uint64))


def _run_keys(ids: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Names a run in a document."""
    return mixed_bits(runs ^ mixed_bits(ids.astype(np.uint64)))


def _bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed_bits(values.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each bucket with its part of the columns."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
    for start, end in zip(starts, [*starts[1:], len(bucket)]):
        yield int(bucket[start]), *[c[start:end] for c in columns]


def _rows(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _settle(anchor: np.ndarray, run: np.ndarray, ids: np.ndarray):
    """Sorts runs by anchor; says which are the first of equal ones and which copy an earlier document."""
    order = np.lexsort((ids, run, anchor))
    anchor, run, ids = anchor[order], run[order], ids[order]
    first = np.ones(len(ids), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])
    holder = ids[first][np.cumsum(first) - 1]
    return anchor, run, ids, first, ids > holder


_KINDS = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
_NAMES = ["bucket", "kind", "a", "b", "c"]
_SCHEMA = "bucket long, kind int, a binary, b binary, c binary"
#: Kinds of rows: anchors with runs and ids; keys of copied runs; keys of open runs; keys with masks.
_ANCHORS, _COPIED, _OPEN, _MASKS = range(4)


def _find_runs(buckets: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = text_bytes(batch.column(1))
            found = []
            for a, b in text_chunks(offsets):
                runs = _Runs(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                found.append((runs.anchor, runs.run, ids[a + runs.row]))
            if not found:
                continue
            anchor, run, own, first, copied = _settle(*(np.concatenate(c) for c in zip(*found)))
            rows = [(k, _ANCHORS, *map(_packed, c)) for k, *c in _by_bucket(
                _bucket(anchor[first], buckets), anchor[first], run[first], own[first])]
            rows += [(k, _COPIED, _packed(keys), None, None) for k, keys in _by_bucket(
                _bucket(own[copied], buckets), _run_keys(own[copied], run[copied]))]
            yield from _rows(rows, _NAMES, _KINDS)
    return find


def _match_runs(buckets: int):
    def match(group: pa.Table) -> Iterator[pa.RecordBatch]:
        kind = group.column("kind").to_numpy()
        for batch in group.filter(pa.array(kind == _COPIED)).to_batches():  # settled before
            yield batch
        found = group.filter(pa.array(kind == _ANCHORS))
        anchor, run, ids, first, copied = _settle(
            _unpacked(found.column("a"), np.uint64), _unpacked(found.column("b"), np.uint64),
            _unpacked(found.column("c"), np.int64))
        if not len(ids):
            return
        # An anchor stays open if different runs around it are in different documents.
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        shared = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(np.where(first, ids, ids.min()), starts)
        open_ = first & np.repeat(shared, np.diff(np.append(starts, len(ids))))
        rows = [(k, kind, _packed(keys), None, None)
                for kind, chosen in ((_COPIED, copied), (_OPEN, open_))
                for k, keys in _by_bucket(_bucket(ids[chosen], buckets), _run_keys(ids[chosen], run[chosen]))]
        yield from _rows(rows, _NAMES, _KINDS)
    return match


def _texts(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and offsets of the texts among a bucket's rows, in parts of about 1 MB."""
    own = group.filter(pc.is_valid(group.column("id")))
    ids = own.column("id").to_numpy()
    open_ = zstandard.ZstdDecompressor().decompress
    texts, first, size = [], 0, 0
    for end, packed in enumerate(own.column("text").to_pylist(), 1):
        texts.append(open_(packed))
        size += len(texts[-1])
        if size >= 1 << 20 or end == len(ids):
            yield ids[first:end], np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
            texts, first, size = [], end, 0


def _member(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the values among sorted keys; -1 for those that are none."""
    if not len(keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def _open_texts(buckets: int):
    """Per open run: its anchor, where that stands, its key, its document and its bytes."""
    def find(group: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = np.unique(_unpacked(group.column("a"), np.uint64))
        if not len(keys):
            return
        for ids, data, offsets in _texts(group):
            runs = _Runs(data, offsets)
            own = _run_keys(ids[runs.row], runs.run)
            chosen = np.flatnonzero(_member(own, keys) >= 0)
            # A run that a document repeats is needed once.
            chosen = chosen[np.unique(own[chosen], return_index=True)[1]]
            ends = runs.first[chosen] + runs.windows[chosen] + WINDOW - 1
            lengths = ends - runs.first[chosen]
            bucket = _bucket(runs.anchor[chosen], buckets)
            table = np.stack([runs.anchor[chosen].view(np.int64), runs.at[chosen], own[chosen].view(np.int64),
                              ids[runs.row[chosen]], lengths], 1)
            rows = []
            for k, numbers, first in _by_bucket(bucket, table, runs.first[chosen]):
                size = numbers[:, 4]
                at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
                rows.append((k, _OPEN, numbers.tobytes(), data[at].tobytes(), None))
            yield from _rows(rows, _NAMES, _KINDS)
    return find


class SuffixSorter:
    """Sorts suffixes by their first bytes, comparing them by hashes."""

    def __init__(self, data: np.ndarray, length: int = WINDOW):
        self.data, self.length, self.hashes = data, length, PrefixHashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start, found by halving steps."""
        found = np.zeros(len(a), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            fits = np.flatnonzero(found + step <= self.length)
            x, y = a[fits] + found[fits], b[fits] + found[fits]
            found[fits[self.hashes.of(x, x + step) == self.hashes.of(y, y + step)]] += step
            step >>= 1
        return found

    def less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        common = self.common(a, b)
        at = np.minimum(common, self.length - 1)
        return np.where(common == self.length, or_equal, self.data[a + at] < self.data[b + at])

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Order by group, then by bytes: a merge sort of all groups at once.

        In each round, neighbouring sorted blocks of a group are merged: every
        suffix finds by binary search how many of the other block go before it.
        """
        order = np.argsort(groups, kind="stable")
        new = np.append(True, groups[order][1:] != groups[order][:-1])
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(order)))
        begin, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
        place = np.arange(len(order)) - begin
        width = 1
        while width < sizes.max(initial=0):
            block = place // width
            low = (block ^ 1) * width
            moving = np.flatnonzero(low < size)
            own, left = order[moving], (block[moving] & 1).astype(bool)
            first = begin[moving] + low[moving]
            low, high = first.copy(), np.minimum(first + width, begin[moving] + size[moving])
            while len(busy := np.flatnonzero(low < high)):
                middle = (low[busy] + high[busy]) // 2
                before = self.less(starts[order[middle]], starts[own[busy]], left[busy])
                low[busy[before]] = middle[before] + 1
                high[busy[~before]] = middle[~before]
            merged = begin[moving] + (block[moving] & ~1) * width + place[moving] % width + low - first
            order[merged] = own
            width *= 2
        return order


def _copied_windows(anchor: np.ndarray, at: np.ndarray, ids: np.ndarray, lengths: np.ndarray,
                    data: np.ndarray) -> np.ndarray:
    """Per run, a bit for each window that a smaller id has too; ``data`` has the runs one by one."""
    windows = lengths - WINDOW + 1
    masks = np.zeros(len(ids), np.uint64)
    sorter = SuffixSorter(data)
    view = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    run = np.repeat(np.arange(len(ids)), windows)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    begins = np.cumsum(lengths) - lengths
    # Equal windows have their anchor at the same place and start alike, so only such are
    # compared: for common anchors, that saves most of the rounds.  A very common anchor's
    # windows are sorted place by place.
    rounds = min(WINDOW - PART + 1, len(run) // SORTED_SUFFIXES + 1)
    turn = (at[run] - inside) % rounds
    for k in range(rounds):
        chosen = np.flatnonzero(turn == k)
        if not len(chosen):
            continue
        own, place = run[chosen], inside[chosen]
        starts = begins[own] + place
        alike = mixed_bits(anchor.astype(np.uint64)[own] + (at[own] - place).astype(np.uint64)) \
            ^ sorter.hashes.of(starts, starts + WINDOW // 2)
        order = sorter.sort(starts, alike)
        sorted_, owner = starts[order], ids[own[order]]
        near = np.flatnonzero(alike[order][1:] == alike[order][:-1])
        near = near[sorter.common(sorted_[near], sorted_[near + 1]) == WINDOW]
        new = np.ones(len(order), bool)
        for part in np.array_split(near, len(near) // 100_000 + 1):
            new[part + 1] = (view[sorted_[part]] != view[sorted_[part + 1]]).any(1)
        first = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
        copied = order[owner > first]
        np.bitwise_or.at(masks, own[copied], np.uint64(1) << place[copied].astype(np.uint64))
    return masks


def _sort_suffixes(buckets: int):
    """Per open run, a bit for each window that an earlier document has too."""
    def work(group: pa.Table) -> Iterator[pa.RecordBatch]:
        table = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 5) for x in group.column("a").to_pylist()])
        data = np.frombuffer(b"".join(group.column("b").to_pylist()), np.uint8)
        begins = np.cumsum(table[:, 4]) - table[:, 4]
        order = np.argsort(table[:, 0], kind="stable")
        table, begins = table[order], begins[order]
        # Windows are only equal under one anchor, so anchors are taken a few at a time.
        edges = np.flatnonzero(np.append(True, table[1:, 0] != table[:-1, 0]))
        edges = np.append(edges, len(table))
        found = []
        for a, b in text_chunks(np.append(0, np.cumsum(table[:, 4]))[edges], SORTED_BYTES):
            rows = slice(edges[a], edges[b])
            anchor, at, keys, ids, lengths = table[rows].T
            places = np.repeat(begins[rows] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            masks = _copied_windows(anchor, at, ids, lengths, data[places])
            hit = masks > 0
            found.append((ids[hit], keys[hit], masks[hit]))
        ids, keys, masks = (np.concatenate(c) for c in zip(*found))
        yield from _rows([(k, _MASKS, _packed(a), _packed(b), None) for k, a, b in _by_bucket(
            _bucket(ids, buckets), keys.view(np.uint64), masks)], _NAMES, _KINDS)
    return work


def _cut(group: pa.Table) -> Iterator[pa.RecordBatch]:
    """Spans to remove and a digest of the rest, for the texts of a bucket."""
    masked = pc.is_valid(group.column("b"))
    whole = _unpacked(group.filter(pc.invert(masked)).column("a"), np.uint64)
    keys = np.concatenate([whole, _unpacked(group.filter(masked).column("a"), np.uint64)])
    masks = np.concatenate([np.full(len(whole), 2**64 - 1, np.uint64),
                            _unpacked(group.filter(masked).column("b"), np.uint64)])
    order = np.argsort(keys)
    keys, masks = keys[order], masks[order]
    for ids, data, offsets in _texts(group):
        runs = _Runs(data, offsets)
        at = _member(_run_keys(ids[runs.row], runs.run), keys)
        hit = np.flatnonzero(at >= 0)
        run = np.repeat(hit, runs.windows[hit])
        inside = np.arange(len(run)) - np.repeat(np.cumsum(runs.windows[hit]) - runs.windows[hit],
                                                 runs.windows[hit])
        gone = (masks[at[run]] >> inside.astype(np.uint64)) & np.uint64(1) == 1
        begins = runs.first[run[gone]] + inside[gone]
        depth = np.bincount(begins, minlength=len(data) + 1) - np.bincount(
            begins + WINDOW, minlength=len(data) + 1)
        removed = np.cumsum(depth)[:len(data)] > 0
        rows = []
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = np.concatenate(([False], removed[a:b], [False]))
            edges = np.flatnonzero(own[1:] != own[:-1])
            rows.append((ids[k], b - a, edges[::2], edges[1::2],
                         hashlib.sha256(data[a:b][~removed[a:b]].tobytes()).hexdigest()))
        yield from _rows(rows, ["id", "n_bytes", "starts", "ends", "kept_sha256"],
                         [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string()])


def bucket_count(docs: DataFrame) -> int:
    """One bucket for each shuffle partition, and more where those would hold too much text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The byte spans to remove from each text, and the SHA-256 of what is left.

    Returns doc_id, n_bytes, starts, ends and kept_sha256.  Matches never cross
    documents and are judged on the texts as given.  A NULL text is empty.  A
    row without id comes after all others; rows that share an id are one
    document and lose nothing to each other.
    """
    buckets = bucket_count(docs)
    own = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            texts = [pack((t or "").encode()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_bucket(batch.column(0).to_numpy(), buckets)), batch.column(0),
                 pa.array(texts, pa.binary())], ["bucket", "id", "text"])

    texts = own.mapInArrow(pack_texts, "bucket long, id long, text binary")

    def with_marks(marks: DataFrame) -> DataFrame:
        return texts.unionByName(marks.select("bucket", "a", "b"), allowMissingColumns=True)

    runs = written(map_groups(own.mapInArrow(_find_runs(buckets), _SCHEMA), "bucket",
                              _match_runs(buckets), _SCHEMA, buckets), "runs")
    open_runs = map_groups(with_marks(runs.where(F.col("kind") == _OPEN)), "bucket",
                           _open_texts(buckets), _SCHEMA, buckets)
    masks = map_groups(open_runs, "bucket", _sort_suffixes(buckets), _SCHEMA, buckets)
    return map_groups(
        with_marks(runs.where(F.col("kind") == _COPIED).union(masks)), "bucket", _cut,
        "id long, n_bytes long, starts array<long>, ends array<long>, kept_sha256 string", buckets).select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "starts", "ends", "kept_sha256")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Bytes, removed bytes and spans per document; see :func:`repeated_spans`."""
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a),
                          F.lit(0).cast("long"), lambda x, y: x + y)
    return repeated_spans(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), "kept_sha256")
