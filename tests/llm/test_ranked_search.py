"""Ranked search against a plain scan of small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from adpulse.llm import ranked_search

DOCS = "doc_id long, text string, size long, terms string"
ITEMS = "item_id long, text string"


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _plain_search(docs, items, most=10):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in held.items()}
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for doc, c in counts:
            norm = 10 + 90 * sum(c.values()) * n // total if c else 0
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def _texts(count):
    rnd = random.Random(3)
    words = [f"{a}{b}" for a in ("the", "Ein", "été", "x9", "OF") for b in ("", "ing", "s", "ß", "tion", "7")]
    return [(i, " ".join(rnd.choices(words[i % 5:], k=rnd.randint(1, 60)))) for i in range(count)]


ODD = [(900, None), (901, ""), (902, " \n--!"), (903, "the " * 30_000), (904, "same words here"),
       (905, "same words here"), (906, "same words here"), (907, "SAME,words;here"), (908, "été" * 9000)]
QUERIES = [(1, "the ing EIN"), (2, "same words"), (3, None), (4, "unknownword"), (5, "Étés x9 7 of"),
           (6, "été thes"), (6, "x9tion"), (7, "")]


@pytest.mark.parametrize("block_rows, leaf_rows, item_chars", [(8192, 64, 4_000_000), (1024, 4, 20)])
def test_results_equal_a_plain_scan(spark, monkeypatch, block_rows, leaf_rows, item_chars):
    # Low limits make several trees per task, deep ones, and several passes.
    monkeypatch.setattr(ranked_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", item_chars)
    monkeypatch.setattr(ranked_search, "LEAF_ROWS", leaf_rows)
    docs = _texts(3000) + ODD
    table = spark.createDataFrame([(*row, 0, "x") for row in docs], DOCS).repartition(2)
    got = ranked_search.search(table, spark.createDataFrame(QUERIES, ITEMS))
    assert sorted(map(tuple, got.collect())) == _plain_search(docs, QUERIES)


def test_bounds_hold_and_nodes_are_left_closed():
    """No document beats its node's bound, and a search leaves out part of the tree."""
    import numpy as np

    rnd = np.random.default_rng(4)
    rows, terms = 2000, 60
    # Two kinds of documents that share no terms.
    own = [np.sort(rnd.choice(terms // 2, 5, replace=False)) + (i % 2) * terms // 2 for i in range(rows)]
    block = ranked_search.Block(np.arange(rows), np.arange(rows + 1) * 5, np.concatenate(own),
                                rnd.integers(1, 10**6, rows * 5))
    items = ranked_search.Items([1, 2], np.array([0, 3, 5]), np.array([1, 2, 9, 40, 55]), None)
    weights = rnd.integers(1, 9000, terms)
    tree = ranked_search.BallTree(block, items, weights)
    for item, wanted in enumerate(([1, 2, 9], [40, 55])):
        vector = np.zeros(terms, np.int64)
        vector[wanted] = weights[wanted]
        for node, members in enumerate(tree.rows):
            assert block.dot(members, vector).max() <= tree.bounds[node, item]
        scores = block.dot(np.arange(rows), vector)
        opened, inner = [], tree.block.dot
        tree.block.dot = lambda chosen, v: opened.append(len(chosen)) or inner(chosen, v)
        best = []
        tree.search(item, vector, best, 3)
        tree.block.dot = inner
        assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores)), reverse=True)[:3]
        assert sum(opened) < rows * 0.75


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert ranked_search.search(docs, items).collect() == []
    assert ranked_search.search(docs, spark.createDataFrame(QUERIES, ITEMS)).collect() == []
    assert ranked_search.search(spark.createDataFrame([(1, "a", 0, "")], DOCS), items).collect() == []
