"""Finds licence notices in texts.

The templates are the licences' own notices and, where a licence is short, its
text (folder ``licenses``), besides the short sentences by which files name a
licence.  A template is indexed by the places of its rarest words: those that few
templates share (IDF).  A text is only looked at more closely if it holds one of the
very rarest.  Its licence words then meet the index, and words of one template that
stand at the same places relative to each other add up to a score.  A template counts
as found if enough of its weight is there and its key phrase stands in full.

Three base phrases are counted besides, wherever their words stand in a row.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import written
from adpulse.llm.text import text_key

#: Phrases that always give their label.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Label, how files name the licence, key phrase in it.
SENTENCES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification "
            "are permitted", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "to the extent possible under law the author has waived all copyright", "waived all copyright"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
)
#: Label of each notice in the folder ``licenses``, and its key phrase.
NOTICES = {
    "agpl-3.0": "affero general public license",
    "apache-2.0": "apache license version 2 0",
    "bsd": "source and binary forms",
    "bsl-1.0": "covered by this license",
    "cc0": "waived all copyright",
    "gpl-2.0": "either version 2 of the license",
    "gpl-3.0": "either version 3 of the license",
    "isc": "with or without fee",
    "lgpl": "lesser general public license",
    "mit": "without restriction including without limitation the rights to use",
    "mpl-2.0": "mozilla public license",
    "unlicense": "free and unencumbered software",
    "zlib": "must not be misrepresented",
}
#: Places of a template that are indexed, at most: those of its rarest words, and the key phrase.
INDEXED = 24
#: Share of a template's weight that has to be in place.
MIN_SCORE = 0.6
#: Words by template whose presence makes a text worth a closer look.
RAREST = 2

#: What separates words: ASCII characters but digits and lower-case letters.
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


@lru_cache(maxsize=1)
def templates() -> tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...]:
    """Label, words and key phrase of every template."""
    folder = resources.files("adpulse.llm") / "licenses"
    notices = [(label, (folder / f"{label}.txt").read_text("utf-8"), phrase) for label, phrase in NOTICES.items()]
    return tuple((label, tuple(re.split(_BREAK + "+", text.lower().strip(" .:\n"))), tuple(phrase.split()))
                 for label, text, phrase in (*SENTENCES, *notices))


@lru_cache(maxsize=1)
def _postings() -> list[tuple[str, int, str, int, float, bool, int]]:
    """Word, template, label, place, share of the template's weight, in key phrase, words there."""
    known = templates()
    holders = Counter(w for _, words, _ in known for w in set(words))
    rows = []
    for number, (label, words, key) in enumerate(known):
        first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        weights = [math.log(1 + len(known) / holders[w]) for w in words]
        in_key = range(first, first + len(key))
        rarest = sorted(range(len(words)), key=lambda i: (-weights[i], i))[:INDEXED]
        places = sorted({*rarest, *in_key})
        total = sum(weights[i] for i in places)
        rows += [(words[i], number, label, i, weights[i] / total, i in in_key, len(key)) for i in places]
    return rows


def _phrase_starts(text: str, words: str, phrase: str) -> Column:
    first, *rest = phrase.split()

    def starts(w: Column, i: Column) -> Column:
        there = w == first
        for k, other in enumerate(rest, 1):
            there = there & (F.get(words, i + k) == other)
        return F.when(there, i)

    # Only a text with the phrase's longest word somewhere is searched word by word.
    return F.when(F.contains(F.col(text), F.lit(max(phrase.split(), key=len))), F.filter(
        F.transform(words, starts), lambda i: i.isNotNull())).otherwise(
            F.array().cast("array<int>"))


def _scanned(docs: DataFrame) -> DataFrame:
    """Per document: number of words, places of base phrases and, if worth a look, licence words."""
    postings = _postings()
    by_template: dict[int, list] = {}
    for p in postings:
        by_template.setdefault(p[1], []).append(p)
    rarest = {p[0] for own in by_template.values()
              for p in sorted(own, key=lambda p: -p[4])[:RAREST]}
    vocabulary = sorted({p[0] for p in postings})
    # lower() also changes letters outside ASCII, but never into one that a phrase has.
    lower = docs.withColumn("_lower", F.lower(F.coalesce("text", F.lit(""))))
    split = lower.withColumn("_words", F.array_remove(F.split("_lower", _BREAK), ""))
    licence_words = F.filter(
        F.transform("_words", lambda w, i: F.when(
            w.isin(vocabulary), F.struct(w.alias("word"), i.alias("place")))),
        lambda x: x.isNotNull())
    return split.select(
        "doc_id", text_key(F.col("doc_id"), F.col("text")).alias("_key"),
        F.size("_words").cast("long").alias("n_words"),
        *[_phrase_starts("_lower", "_words", p).alias(label) for p, label in BASE_PHRASES.items()],
        F.when(F.arrays_overlap("_words", F.array(*map(F.lit, sorted(rarest)))), licence_words).alias("_hits"))


def _found_templates(scanned: DataFrame) -> DataFrame:
    """Per document (``_key``): labels of the templates it holds and the best score."""
    names = ("word", "template", "label", "at", "weight", "in_key", "key_words")
    index = scanned.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in _postings()])))
    hits = (scanned.where("_hits is not null").select("_key", "_hits").dropDuplicates(["_key"])
            .select("_key", F.inline("_hits")))
    return (
        hits.join(F.broadcast(index), "word")  # as many rows as the templates have words
        .groupBy("_key", "template", "label", (F.col("place") - F.col("at")).alias("start"))
        .agg(F.sum("weight").alias("score"), F.count_if("in_key").alias("n_key"),
             F.first("key_words").alias("key_words"))
        .where((F.col("score") >= MIN_SCORE) & (F.col("n_key") == F.col("key_words")))
        .groupBy("_key").agg(F.collect_set("label").alias("_labels"),
                             F.least(F.max("score"), F.lit(1.0)).alias("_score")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Base phrases, labels and score per document.

    A NULL or empty text has no words, no labels (an empty string) and score
    0.  Rows that repeat get the same result; NULL ids stay.
    """
    scanned = written(_scanned(docs.select("doc_id", "text")), "licenses")
    places = F.concat(*[F.col(f"`{label}`") for label in BASE_PHRASES.values()])
    base = F.filter(F.array(*[F.when(F.size(F.col(f"`{label}`")) > 0, F.lit(label))
                              for label in BASE_PHRASES.values()]), lambda x: x.isNotNull())
    joined = scanned.join(_found_templates(scanned), "_key", "left")
    found = F.coalesce("_labels", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, found)), ",").alias("labels"),
        F.coalesce("_score", F.when(F.size(base) > 0, 1.0).otherwise(0.0)).alias("score"))
