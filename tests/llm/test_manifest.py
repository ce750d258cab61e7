"""Manifest proofs against a plain tree over small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from adpulse.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size long, tree string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _plain_tree(digests):
    """The root, and for each digest those before and after its path, level by level."""
    proofs = [[] for _ in digests]
    nodes, below = list(digests), [[i] for i in range(len(digests))]
    while len(nodes) > 1:
        above, members = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(_digest(*run))
            members.append(sum(below[start:start + 16], []))
        nodes, below = above, members
    return nodes[0], proofs


def _plain_manifest(rows):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        by_source.setdefault(row[1], []).append(_leaf(row))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _plain_tree(by_source[s]) for s in sources}
    root, upper = _plain_tree([trees[s][0] for s in sources])
    return root, sorted((leaf, trees[s][0], [*proof, *upper[i]])
                        for i, s in enumerate(sources) for leaf, proof in zip(by_source[s], trees[s][1]))


def _rows(counts):
    return [(i * 7 % count, source, None if i % 3 else "en", i, f"Text {i} of {source}", 1, "x")
            for source, count in counts.items() for i in range(count)]


@pytest.mark.parametrize("rows", [
    # One level of storage, two of them, a run of one node, and a lone leaf.
    _rows({None: 3, "a": 16, "b": 17, "B": 273, "é": 1, "large": 4100}),
    # Missing ids and texts, repeated rows and repeated ids.
    [(None, "a", None, None, None, 1, "x"), (None, "a", None, None, "", 1, "x"),
     (1, "a", "en", 1, "same", 1, "x"), (1, "a", "en", 1, "same", 1, "x"), (1, "a", "en", 1, "other", 1, "x")],
    # As many sources as need two levels of their own.
    _rows({f"s{i}": 1 + i % 2 for i in range(40)}),
    [(5, None, None, None, "alone", 1, "x")]])
def test_proofs_equal_a_plain_tree(spark, rows):
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    root, expected = _plain_manifest(rows)
    assert {r.root for r in got} == {root}
    assert sorted((r.leaf, r.subroot, [tuple(p) for p in r.proof]) for r in got) == expected


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame(_rows({"a": 300, None: 2}), SCHEMA)
    text = F.when(F.col("n_chars") == 7, "changed").otherwise(F.col("text"))
    arrived = F.struct("doc_id", "source", "lang", "n_chars", text.alias("text"))
    got = merkle.check_received(docs.withColumn("received", arrived)).collect()
    assert len(got) == 302
    # Row number 7 of source "a"; the other source has no such row.
    assert [r.doc_id for r in got if not r.verified] == [49]
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
