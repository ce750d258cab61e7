"""Token ids of whole Arrow columns of text."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from adpulse.llm.bytes import SPACE, text_bytes, text_chunks

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words remembered per Python worker, with their ids; then the memory starts anew.
MAX_REMEMBERED = 1_000_000

_FILL = b"\xff"
_LETTER_OR_DIGIT = np.zeros(256, bool)
for _first, _last in ("09", "AZ", "az"):
    _LETTER_OR_DIGIT[ord(_first):ord(_last) + 1] = True
_ASCII = np.arange(256) < 128
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def tokenizer_json(path: str | None = None) -> str:
    """The word tokenizer's definition, by default from the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER),
              encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that ignore case and drop white space, and that never join
    a letter or digit with an ASCII sign beside it.  Texts are cut there, so a
    text's ids are those of its parts in a row.  Special tokens that a text spells
    out exactly are tokens of their own, also inside words.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = {token.content.encode(): number for number, token in
                         self._tokenizer.get_added_tokens_decoder().items()}
        self._spelt = re.compile(b"|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        # Where a special token stands, its place is filled with a byte that no text has.
        self._known: dict[bytes, int] = {_FILL * len(text): i for i, text in enumerate(self._special)}
        self._ids = [np.array([number], np.uint32) for number in self._special.values()]

    def _special_places(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Starts and ends of the special tokens, none of which runs from one text into the next."""
        found = [match.span() for match in self._spelt.finditer(data.tobytes())]
        ends = np.searchsorted(offsets, [start for start, _ in found], "right")
        return [(start, end) for (start, end), row in zip(found, ends) if end <= offsets[row]]

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """A number for each word; new words are encoded and remembered."""
        if len(self._known) + len(words) > MAX_REMEMBERED:
            self._forget()
        new = [w for w in words if w not in self._known]
        texts = [w.decode("utf-8") for w in new]
        for word, encoded in zip(new, self._tokenizer.encode_batch(texts, add_special_tokens=False)):
            self._known[word] = len(self._ids)
            self._ids.append(np.array(encoded.ids, np.uint32))
        return np.fromiter((self._known[w] for w in words), np.int64, len(words))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts in ``data``, one after the other, and where each text's start."""
        special = self._special_places(data, offsets)
        data = _LOWER[data]
        for start, end in special:
            data[start:end] = _FILL[0]
        solid = ~SPACE[data]
        alnum, sign = _LETTER_OR_DIGIT[data], _ASCII[data] & solid & ~_LETTER_OR_DIGIT[data]
        starts = solid.copy()
        starts[1:] &= ~solid[:-1] | (alnum[:-1] & sign[1:]) | (
            sign[:-1] & alnum[1:] & (data[:-1] != ord("'")))
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        starts[first] = solid[first]
        for start, end in special:
            starts[start] = True
            starts[end:end + 1] = solid[end:end + 1]
        places = np.flatnonzero(starts)
        # Without white space, a word ends where the next one starts.
        before = np.concatenate(([0], np.cumsum(solid)))
        bounds = np.append(before[places], before[-1]).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places), [
            None, pa.py_buffer(bounds), pa.py_buffer(data[solid])]).dictionary_encode()
        numbers = self._numbers(words.dictionary.to_pylist())
        used = [self._ids[n] for n in numbers]
        lengths = np.fromiter(map(len, used), np.int64, len(used))
        flat = np.concatenate(used) if used else np.empty(0, np.uint32)
        at = np.cumsum(lengths) - lengths
        which = words.indices.to_numpy()
        total = np.concatenate(([0], np.cumsum(lengths[which])))
        ids = flat[np.repeat(at[which] - total[:-1], lengths[which]) + np.arange(total[-1])]
        return ids, total[np.searchsorted(places, offsets)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer, with what it remembers, per Python worker."""
    return WordTokenizer(definition)


def token_ids(texts: pa.Array, definition: str):
    """Yields (row, its ids) for each text; NULL has none."""
    tokenizer = word_tokenizer(definition)
    data, offsets = text_bytes(texts)
    for first, last in text_chunks(offsets, 8 << 20):
        own = offsets[first:last + 1]
        ids, starts = tokenizer.encode(data[own[0]:own[-1]], own - own[0])
        for row in range(first, last):
            yield row, ids[starts[row - first]:starts[row - first + 1]]
