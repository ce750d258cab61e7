"""Arrow text columns as bytes, for work on whole columns with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: By byte: ASCII white space, the blank and the controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


#: By byte: what is no ASCII letter; letters outside ASCII are made of the other bytes.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), offsets


def text_chunks(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a text is never cut."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = last


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHashes:
    """Polynomial hashes modulo 2**64 of every part of some bytes, each in constant time."""

    _BASE = 0x9E3779B97F4A7C15
    _CODES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        codes = self._CODES.copy()
        if fold_case:
            codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
        self._grow(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * self._powers[:len(data)], out=self._sums[1:])

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls._powers) < size:
            for name, base in (("_powers", cls._BASE), ("_inverse", pow(cls._BASE, -1, 2**64))):
                steps = np.full(2 * size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of ``data[start:end]`` for pairs of places."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def of_all(self, length: int) -> np.ndarray:
        """The hashes of all parts of one length, by start."""
        last = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:last]) * self._inverse[:last]


def word_places(data: np.ndarray, offsets: np.ndarray,
                breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ``breaks``, and how many come before each row."""
    solid = ~breaks[data]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    starts[first] = solid[first]
    ends[:-1] &= ~solid[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = solid[last]
    begun = np.flatnonzero(starts)
    return begun, np.flatnonzero(ends) + 1, np.searchsorted(begun, offsets)
