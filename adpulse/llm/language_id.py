"""Language identification, words first.

A word that training texts hold is scored by its frequency in each language.
Only a word never seen falls back to its longest character n-grams that are
known, from five letters down to one.  A text takes the language under which
its words are likeliest together.

The model is a table of all word and n-gram hashes of a bounded sample, shipped
to the tasks; texts are scored whole, in one scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.bytes import (NO_LETTER, PrefixHashes, mixed_bits, text_bytes, text_chunks,
                               word_places)
from adpulse.llm.holdout import held_out, labelled_sample

UNKNOWN = "und"
#: Documents learned from, at most.
SAMPLE = 3000
#: Lengths in bytes that a word falls back to; 0 is the word itself.
LENGTHS = (0, 5, 4, 3, 2, 1)


@dataclass
class LanguageModel:
    languages: list[str]
    #: By length: sorted hashes, and a row of log frequencies per language for each.
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


def _entries(data: np.ndarray, offsets: np.ndarray, length: int, chosen: np.ndarray | None = None):
    """Hashes of the words (length 0) or of their n-grams, each with the number of its word."""
    hashes = PrefixHashes(data, fold_case=True)
    starts, ends, before = word_places(data, offsets, NO_LETTER)
    words = np.arange(len(starts)) if chosen is None else chosen
    if length == 0:
        return mixed_bits(hashes.of(starts[words], ends[words])), words, before
    own = np.maximum(0, ends[words] - starts[words] - length + 1)
    word = np.repeat(words, own)
    at = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(own) - own, own)
    return mixed_bits(hashes.of(at, at + length)), word, before


def train(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """Log frequencies of words and n-grams per language, add-half smoothed."""
    languages = sorted(set(labels))
    data, offsets = text_bytes(texts)
    language = np.searchsorted(languages, labels)
    tables = {}
    for length in LENGTHS if languages else ():
        found, spoken = [], []
        for a, b in text_chunks(offsets):
            hashes, word, before = _entries(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
            found.append(hashes)
            spoken.append(language[a + np.searchsorted(before, word, "right") - 1])
        keys, which = np.unique(np.concatenate(found), return_inverse=True)
        counts = np.bincount(which * len(languages) + np.concatenate(spoken),
                             minlength=len(keys) * len(languages)).reshape(-1, len(languages))
        total = counts.sum(0) + 0.5 * len(keys) + 0.5
        tables[length] = keys, np.log((counts + 0.5) / total)
    return LanguageModel(languages, tables)


def _log_odds(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text: how likely its words are in each language."""
    size = len(model.languages)
    starts, _, before = word_places(data, offsets, NO_LETTER)
    scores = np.zeros((len(starts), size))
    unseen = np.arange(len(starts))
    for length, (keys, logs) in model.tables.items():
        if not len(unseen) or not len(keys):
            continue
        hashes, word, _ = _entries(data, offsets, length, unseen)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        word, at = word[known], at[known]
        times = np.bincount(word, minlength=len(starts))
        for k in range(size):
            scores[:, k] += np.bincount(word, logs[at, k], len(starts)) / np.maximum(1, times)
        unseen = unseen[times[unseen] == 0]
    so_far = np.concatenate((np.zeros((1, size)), np.cumsum(scores, 0)))
    return so_far[before[1:]] - so_far[before[:-1]]


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify_languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The likeliest language of every document and its probability among those learned.

    A NULL text, or one without a letter, is ``und`` with score 0; so is every
    text if there was nothing to learn from.  Of languages that are equally
    likely, the first by name is taken.  Rows are judged by their text alone.
    """
    learned = labelled_sample(docs, docs, "lang", sample).toArrow()
    model = train(learned.column("text"), learned.column("label").to_pylist())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            data, offsets = text_bytes(batch.column(2))
            for a, b in text_chunks(offsets) if model.languages else ():
                odds = _log_odds(model, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                best = odds.argmax(1)
                names += [model.languages[k] for k in best]
                scores += (1 / np.exp(odds - odds.max(1, keepdims=True)).sum(1)).tolist()
            if not model.languages:
                names, scores = [UNKNOWN] * len(batch), [0.0] * len(batch)
            for row, text in enumerate(batch.column(2)):
                if not _has_letter(text.as_py()):
                    names[row], scores[row] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")
