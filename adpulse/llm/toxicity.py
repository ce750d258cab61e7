"""Toxicity classifier on subword vectors.

A word is the mean of the vectors of its character n-grams and of itself, a
text the mean of its words, and a linear softmax on top gives the probability.
Vectors and softmax are trained together, in numpy, on a bounded sample of
labelled documents.  A misspelt insult that was never seen still shares most
of its n-grams with those that were.

The n-grams are hashed into a fixed number of vectors.  For scoring, each
vector is folded with the softmax into one number, so a task needs one small
table whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.bytes import (NO_LETTER, PrefixHashes, mixed_bits, text_bytes, text_chunks,
                               word_places)
from adpulse.llm.holdout import held_out, labelled_sample

#: Labelled documents learned from, at most.
SAMPLE = 6000
LENGTHS = (4, 5, 6)
VECTORS = 1 << 19
SIZE = 4
#: Vectors learned are those that toxic and other texts use differently, by so many standard
#: errors.  The rest, nearly all, could only be learned by heart.  The number is the one with
#: the fewest errors when parts of the learnable documents were predicted from the others.
MIN_DIFFERENCE = 3.5
STEPS = 1500
BATCH = 200


def _vector_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """The number of the vector of an n-gram; length 0 stands for whole words."""
    return (mixed_bits(hashes + np.uint64(length)) >> np.uint64(64 - VECTORS.bit_length() + 1)) \
        .astype(np.int64)


def _parts(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many vectors make up each word."""
    return 1 + sum(np.maximum(0, ends - starts - n + 1) for n in LENGTHS)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, vector and weight; a text's weights add up to 1."""
    hashes = PrefixHashes(data, fold_case=True)
    starts, ends, before = word_places(data, offsets, NO_LETTER)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    weights = 1 / (_parts(starts, ends) * np.diff(before)[rows])
    found = [(rows, _vector_of(hashes.of(starts, ends), 0), weights)]
    for n in LENGTHS:
        own = np.maximum(0, ends - starts - n + 1)
        word = np.repeat(np.arange(len(starts)), own)
        at = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(own) - own, own)
        found.append((rows[word], _vector_of(hashes.of(at, at + n), n), weights[word]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _telling(parts: list[tuple[np.ndarray, ...]], labels: np.ndarray) -> np.ndarray:
    """By vector, whether toxic texts use it clearly more or less often than others."""
    users = np.zeros((2, VECTORS))
    for k, (row, vector, _) in enumerate(parts):
        once = np.unique(row * VECTORS + vector)
        toxic = labels[k * BATCH + once // VECTORS].astype(int)
        users += np.bincount(toxic * VECTORS + once % VECTORS, minlength=2 * VECTORS).reshape(2, -1)
    sizes = np.array([len(labels) - labels.sum(), labels.sum()])
    share = (users.sum(0) + 1) / (len(labels) + 2)
    error = np.sqrt(share * (1 - share) * (1 / sizes).sum())
    return np.abs(users[1] / sizes[1] - users[0] / sizes[0]) > MIN_DIFFERENCE * error


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """The weight of each vector towards toxic, and the bias.

    With labels of one kind only, or none, all weights are 0 and the bias
    gives that label.
    """
    toxic = float(np.mean(labels)) if len(labels) else 0.0
    if toxic in (0.0, 1.0):
        return np.zeros(VECTORS, np.float32), 5.0 if toxic else -5.0
    data, offsets = text_bytes(texts)
    parts = [_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
             for a, b in ((i, min(i + BATCH, len(labels))) for i in range(0, len(labels), BATCH))]
    common = _telling(parts, labels)
    # From here on, the telling vectors are numbered in a row.
    number = np.cumsum(common) - 1
    size = int(common.sum())
    kept = [common[vector] for _, vector, _ in parts]
    parts = [(row[k], number[vector[k]], weight[k])
             for k, (row, vector, weight) in zip(kept, parts)]
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (SIZE, size))
    softmax, bias = random.normal(0, 1, SIZE), np.log(toxic / (1 - toxic))
    moved = [np.zeros_like(vectors), np.zeros(SIZE), 0.0]  # squared gradients so far
    for step in range(STEPS):
        if step % len(parts) == 0:
            order = random.permutation(len(parts))
        k = order[step % len(parts)]
        row, vector, weight = parts[k]
        wanted = labels[k * BATCH:(k + 1) * BATCH]
        means = np.stack([np.bincount(row, weight * v[vector], len(wanted)) for v in vectors])
        miss = (1 / (1 + np.exp(-(softmax @ means + bias))) - wanted) / len(wanted)
        slopes = (np.outer(softmax, np.bincount(vector, weight * miss[row], size)),
                  means @ miss, miss.sum())
        for i, slope in enumerate(slopes):
            moved[i] = moved[i] + slope * slope
        vectors -= 0.5 * slopes[0] / (np.sqrt(moved[0]) + 1e-8)
        softmax = softmax - 0.2 * slopes[1] / (np.sqrt(moved[1]) + 1e-8)
        bias -= 0.2 * slopes[2] / (moved[2] ** 0.5 + 1e-8)
    weights = np.zeros(VECTORS, np.float32)
    weights[common] = softmax @ vectors
    return weights, float(bias)


def _scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    hashes = PrefixHashes(data, fold_case=True)
    starts, ends, before = word_places(data, offsets, NO_LETTER)
    sums = weights[_vector_of(hashes.of(starts, ends), 0)].astype(float)
    for n in LENGTHS:
        so_far = np.concatenate(([0.0], np.cumsum(
            weights[_vector_of(hashes.of_all(n), n)], dtype=float)))
        long = ends - starts >= n
        sums[long] += so_far[ends[long] - n + 1] - so_far[starts[long]]
    so_far = np.concatenate(([0.0], np.cumsum(sums / _parts(starts, ends))))
    words = np.diff(before)
    return 1 / (1 + np.exp(-((so_far[before[1:]] - so_far[before[:-1]]) / np.maximum(1, words) + bias)))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Probability of being toxic for every document.

    A NULL text, or one without a word, gets the score that no word speaks
    for or against.  Rows are scored by their text alone, so repeated rows
    agree and NULL ids stay.
    """
    learned = labelled_sample(labels, docs, "toxic", sample).toArrow()
    weights, bias = train(learned.column("text"), learned.column("label").to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            found = [_scores(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], weights, bias)
                     for a, b in text_chunks(offsets)]
            scores = np.concatenate(found) if found else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores),
                 pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")
