"""Each operator on small made-up texts, against a plain version of itself."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from adpulse.llm import (embedding_dedup, holdout, language_id, license_scan, line_dedup, mixing, ngram_join,
                         packing, quality, suffix_dedup, toxicity)

from adpulse.llm.bytes import text_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, _key string"
SPACE = " \t\n\x0b\x0c\r"


def _texts():
    """Made-up prose with copies, near copies, shared lines, junk and odd rows."""
    rnd = random.Random(5)
    syllables = {"en": ["the", "ing", "an", "ou", "st", "er"], "de": ["sch", "ung", "ein", "keit", "tz", "ü"]}
    words = {k: ["".join(rnd.choices(v, k=rnd.randint(1, 4))) for _ in range(300)] for k, v in syllables.items()}
    footer = "  Subscribe to our Newsletter for more. "
    rows = []
    for i in range(120):
        lang = "de" if i % 3 == 0 else "en"
        lines = [" ".join(rnd.choices(words[lang], k=rnd.randint(5, 40))) for _ in range(rnd.randint(1, 9))]
        if i % 4 == 0:
            lines.append(footer if i % 8 else footer.upper())
        rows.append([i, "\n".join(lines), lang])
    rows[40][1] = rows[7][1]
    near = rows[9][1].split(" ")
    near[len(near) // 2] = "changed"
    rows[90][1] = " ".join(near)
    rows[50][1] = rows[11][1][:80] + " éé " + rows[12][1][-70:]
    rows += [[200, None, "en"], [201, "", None], [202, " \n\t ", "en"], [203, "x", "en"],
             [204, "a b", "en"], [205, "a b", "de"], [206, "long " * 9000, "en"],
             [207, "All rights reserved. Licensed under CC BY-NC 4.0.", "en"],
             [208, "the GNU General Public License, version 3", "en"], [209, "12 34 !!", "en"]]
    return [(i, t, lang, None if i % 11 == 0 else f"s{i % 5}", len(t or ""), 1, "x") for i, t, lang in rows]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _components(items, linked):
    parent = {i: i for i in items}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in items:
        for b in items:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in items}


def test_near_groups(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = _words(_lower(text))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    groups = _components(list(sets), lambda a, b: sets[a] and sets[b] and (
        100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_groups(docs).collect()}
    assert found == {i: (len(sets[i]), groups[i]) for i in sets}
    assert groups[40] == 7 and groups[205] == 204
    kept = {r.doc_id for r in ngram_join.keep_one_of_each(docs).collect()}
    assert kept == {i for i in sets if groups[i] == i}


def test_near_groups_larger_than_one_place(docs, monkeypatch):
    """Low limits deal blocks and groups over several places; the groups stay the same."""
    expected = {tuple(r) for r in ngram_join.near_groups(docs, similar=30).collect()}
    monkeypatch.setattr(ngram_join, "MAX_BLOCK", 2)
    monkeypatch.setattr(ngram_join, "MAX_SHINGLES", 200)
    assert {tuple(r) for r in ngram_join.near_groups(docs, similar=30).collect()} == expected


def test_pipeline_drops_copies_with_a_fifth_added(spark):
    """The words are made up for the test."""
    text = " ".join(f"w{k}" for k in range(84))
    longer = text + "".join(f" more{k}" for k in range(20))
    other = text + "".join(f" else{k}" for k in range(24))
    docs = spark.createDataFrame([(1, text), (2, longer), (3, "a b c d e f"), (4, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 4]
    assert ngram_join.keep_one_of_each(docs).count() == 4


def test_one_copy_stays_without_ids_of_their_own(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (7, "f g h i j"), (7, "f g h i j"), (7, "k l m n o"),
            (None, "p q r s t"), (9, "p q r s t"), (8, "p q r s t")]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [
        ("a b c d e", None), ("f g h i j", 7), ("k l m n o", 7), ("p q r s t", 8)]


def test_count_tree_finds_all_that_may_link():
    points = np.random.default_rng(0).integers(0, 6, (200, ngram_join.GROUPS)).astype(np.int32)
    points[100:] = points[:100]
    points[100:, 0] += 1
    tree = ngram_join.CountTree(points)
    for row in range(0, 200, 17):
        overlap = np.minimum(points, points[row]).sum(1)
        wanted = np.flatnonzero(185 * overlap >= 85 * (points[row].sum() + points.sum(1)))
        assert sorted(tree.search(points[row], np.ones(200, bool))) == wanted.tolist()


def test_repeated_spans(docs, rows):
    seen = {}
    expected = {}
    for i, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.repeat_report(docs).collect()}
    assert found == expected
    assert found[40][1] == found[40][0] > 0


def test_repeated_spans_in_small_buckets(spark, monkeypatch):
    """More text makes more buckets, not larger ones; the result does not depend on their size."""
    rnd = np.random.default_rng(5)
    phrase = "a phrase that stands in every one of these texts"
    # Made-up texts: one phrase between random letters, some of which recur around it.
    sides = ["".join(rnd.choice(list("abcdefgh "), 30)) for _ in range(8)]
    rows = [(i, sides[rnd.integers(8)] + phrase + sides[rnd.integers(8)] + str(i)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {tuple(r) for r in suffix_dedup.repeat_report(docs).collect()}
    before = suffix_dedup.bucket_count(docs)
    for name, value in (("BUCKET_BYTES", 1000), ("SORTED_BYTES", 500), ("SORTED_SUFFIXES", 100)):
        monkeypatch.setattr(suffix_dedup, name, value)
    assert suffix_dedup.bucket_count(docs) > before
    assert suffix_dedup.bucket_count(docs.union(docs)) == pytest.approx(2 * suffix_dedup.bucket_count(docs), abs=1)
    assert {tuple(r) for r in suffix_dedup.repeat_report(docs).collect()} == whole

    seen, removed = set(), {}
    for i, text in rows:
        own = [text[k:k + 50] for k in range(len(text) - 49)]
        removed[i] = len({k + j for k, w in enumerate(own) if w in seen for j in range(50)})
        seen.update(own)
    assert {r[0]: r[2] for r in whole} == removed


def test_most_common_anchor_is_sorted_by_parts(monkeypatch):
    """The windows around one anchor may be sorted place by place, with the same outcome."""
    rnd = np.random.default_rng(6)
    lengths = np.full(400, 70)
    data = np.concatenate([np.concatenate((rnd.integers(0, 2, 3).repeat(7), np.arange(28), rnd.integers(0, 2, 3).repeat(7)))
                           for _ in lengths]).astype(np.uint8)
    runs = np.full(400, 9), np.full(400, 23), rnd.permutation(400), lengths, data
    whole = suffix_dedup._copied_windows(*runs)
    monkeypatch.setattr(suffix_dedup, "SORTED_SUFFIXES", 500)
    assert whole.any() and (suffix_dedup._copied_windows(*runs) == whole).all()


def test_suffix_sorter_orders_like_bytes():
    data = np.frombuffer(b"abracadabra-abracadabra-abra" + b"a" * 50, np.uint8)
    starts = np.arange(28)
    order = suffix_dedup.SuffixSorter(data).sort(starts, starts % 2)
    plain = sorted(range(28), key=lambda s: (s % 2, data[s:s + 50].tobytes(), s))
    assert order.tolist() == plain


def test_line_dedup(docs, rows):
    holders = {}
    keys = {i: [_lower(x.strip(SPACE)) for x in (t or "").split("\n")] for i, t, *_ in rows}
    for i, own in keys.items():
        for key in own:
            holders.setdefault(key, set()).add(i)
    expected = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i])
                if len(k) < 20 or len(holders[k]) < 3 or i == max(holders[k])]
        expected[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in line_dedup.line_report(docs).collect()} == expected
    assert sum(e[1] for e in expected.values()) > 20
    assert line_dedup.drop_shared_lines(docs).columns == docs.columns


def test_mixing_meets_targets(docs, rows):
    found = mixing.mix_report(docs).collect()
    sources = {i: s for i, _, _, s, *_ in rows}
    taken, target = {}, {}
    for r in found:
        assert r.size == len(_words(dict((x[0], x[1]) for x in rows)[r.doc_id])) and r.taken <= 3 * r.size
        taken[sources[r.doc_id]] = taken.get(sources[r.doc_id], 0) + r.taken
        target[sources[r.doc_id]] = r.target
    assert math.isclose(sum(target.values()), sum(r.size for r in found))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_report(docs.repartition(5)).collect()))


def test_small_sources_meet_targets_in_large_corpora(spark):
    """The texts are made up: one source is small, the other needs many shards."""
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(5, 40), "b" if i < 200 else "a") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.allocate(docs, shard_words=500).collect()
    for own in ([r for r in found if r.doc_id < 200], [r for r in found if r.doc_id >= 200]):
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target
        assert all(r.taken <= 3 * r.size for r in own)


def test_apportion_deals_by_highest_quotient(spark):
    claims = {"a": 53.0, "b": 24.0, "c": 16.0, "d": 7.0}
    seats = dict.fromkeys(claims, 0)
    for _ in range(41):
        best = max(claims, key=lambda c: claims[c] / (2 * seats[c] + 1))
        seats[best] += 1
    from pyspark.sql import functions as F
    cells = spark.createDataFrame(list(claims.items()), "name string, claim double")
    dealt = mixing.apportion(cells, "claim", F.lit(41), [], ["name"]).collect()
    assert {r["name"]: r["seats"] for r in dealt} == seats


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(packing.tokenizer_json())
    found = packing.pack(docs, with_ids=True).collect()
    sequences, ids = {}, {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ids.setdefault(r.doc_id, {})[r.start] = r.ids
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.SEQUENCE
    assert len(sequences) <= -(-sum(r.length for r in found) // packing.SEQUENCE) + 1
    for i, text, *_ in rows:
        whole = [x for start in sorted(ids[i]) for x in ids[i][start]]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_special_tokens_in_texts_keep_their_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(packing.tokenizer_json())
    rnd = random.Random(6)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "a", "B", " ", "'s", "é", "1", "|>"]
    texts = ["<|endoftext|>", "a<|endoftext|>b", *("".join(rnd.choices(parts, k=rnd.randint(1, 9))) for _ in range(500))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.ids for r in packing.token_pieces(table, with_ids=True).collect()}
    assert found == {i: tokenizer.encode(text, add_special_tokens=False).ids + [0] for i, text in enumerate(texts)}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_leave_columns_of_any_name_as_they_are(spark, rows, stage):
    names = ["_key", "_lines", "_words", "_good", "_kept", "_row", "_rest", "_q", "value", "size", "shard"]
    docs = spark.createDataFrame([(i, text, "s", *(f"{name}{i}" for name in names)) for i, text, *_ in rows[:60]],
                                 ["doc_id", "text", "source", *names])
    kept = stage(spark, docs, "").collect()
    assert kept
    for row in kept:
        assert list(row.asDict()) == docs.columns
        assert all(row[name] == f"{name}{row.doc_id}" for name in names)


def test_embeddings(spark):
    rnd = np.random.default_rng(3)
    base = rnd.normal(size=(40, 16))
    vectors = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, base[:9] + rnd.normal(0, .05, (9, 16))]))]
    odd = [(100, None), (101, [0.0] * 16), (102, [math.nan] * 16), (103, [None] * 16), (104, [])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors}
    groups = _components(list(unit), lambda a, b: unit[a] @ unit[b] >= 0.9)
    expected = {i: (sum(unit[i] @ unit[j] >= 0.9 for j in unit) - 1, groups[i], groups[i] == i) for i in unit}
    expected |= {i: (0, i, True) for i, _ in odd}
    found = embedding_dedup.near_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"))
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == expected


def test_copies_of_vectors_and_large_groups(spark, monkeypatch):
    """Equal vectors count one by one, also where a group is dealt over several places."""
    monkeypatch.setattr(embedding_dedup, "MAX_TOGETHER", 7)
    rnd = np.random.default_rng(5)
    centre = rnd.normal(size=(3, 24))
    rows = np.concatenate([centre[0] + rnd.normal(0, .25, (60, 24)), np.repeat(centre[1:2], 50, 0), centre[2:],
                           np.repeat(centre[:1], 30, 0)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = _components(range(len(unit)), lambda a, b: near[a, b])
    found = embedding_dedup.near_vectors(spark.createDataFrame(
        list(enumerate(rows.tolist())), "vec_id long, embedding array<double>").repartition(3))
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == {
        i: (near[i].sum() - 1, group[i], group[i] == i) for i in range(len(unit))}


def test_embeddings_that_crowd_in_one_direction(spark):
    """Many vectors lie between two near ones; links of the paired ones are as by brute force."""
    rnd = np.random.default_rng(8)
    crowd = 1.7 * np.ones(64) + rnd.normal(size=(20000, 64))
    crowd /= np.linalg.norm(crowd, axis=1, keepdims=True)
    side = rnd.normal(size=(400, 64))
    side -= (side * crowd[:400]).sum(1, keepdims=True) * crowd[:400]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    unit = np.concatenate([crowd, 0.905 * crowd[:400] + math.sqrt(1 - 0.905**2) * side])
    expected = (unit[:400] @ unit.T >= 0.9).sum(1) - 1
    found = embedding_dedup.near_vectors(spark.createDataFrame(
        list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")).where("vec_id < 400")
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate(expected.tolist()))


def test_quality_counts_and_verdict(docs, rows):
    found = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for i, text, *_ in rows:
        w = _words(text)
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        often = {g for g in grams if grams.count(g) > 1} if len(w) < 2000 else set(grams)
        covered = {k + j for k, g in enumerate(grams) if g in often for j in range(3)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines))), i
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (r.base_failed and r.kept)
    assert quality.keep_good(docs).count() == sum(r.kept for r in found.values()) > 60


def test_languages(docs, rows):
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in rows if i < 120 and i != 50)
    assert all(found[i].lang_pred == "und" for i in (200, 201, 202, 209))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())


def test_every_learned_word_is_known():
    """Scores equal a plain version in which every word of the texts counts, however rare."""
    import pyarrow as pa
    rnd = random.Random(4)
    texts = [" ".join("".join(rnd.choices("abcdefgh" if i % 2 else "efghijkl", k=6)) for _ in range(3000)) for i in range(40)]
    model = language_id.train(pa.array(texts), ["one", "two"] * 20)
    count = {lang: {} for lang in ("one", "two")}
    for i, text in enumerate(texts):
        for word in text.split():
            count[("one", "two")[i % 2]][word] = count[("one", "two")[i % 2]].get(word, 0) + 1
    different = set(count["one"]) | set(count["two"])
    assert len(different) > 50_000 and len(model.tables[0][0]) == len(different)
    known = [texts[0].split()[7], texts[1].split()[8]]
    data, offsets = text_bytes(pa.array([" ".join(known)]))
    plain = [sum(math.log((own.get(w, 0) + 0.5) / (sum(own.values()) + 0.5 * len(different) + 0.5)) for w in known)
             for own in count.values()]
    assert language_id._log_odds(model, data, offsets)[0] == pytest.approx(plain)


def test_samples_take_long_texts_within_a_bound(spark, monkeypatch):
    monkeypatch.setattr(holdout, "MAX_SAMPLE_CHARS", 1_000_000)
    docs = spark.createDataFrame([(i, "word " * (15_000 if i % 10 == 0 else 3), "en") for i in range(200)],
                                 "doc_id long, text string, lang string")
    taken = [len(r.text) for r in holdout.labelled_sample(docs, docs, "lang", 1000).collect()]
    assert 10 < sum(n > 20_000 for n in taken) and sum(taken) <= 1_000_000


def test_toxicity_learns_misspelt_insults(spark):
    """The insults are mild and made up for the test."""
    rnd = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        words = ["".join(rnd.choices(["ta", "ri", "mo", "en", "lu"], k=3)) for _ in range(40)]
        if i % 4 == 0:
            words[rnd.randrange(40)] = rnd.choice(["blockhead", "blockheads"]) if i < 390 else "blockheadz"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"),
                                    spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in found) >= 392


def test_licenses(docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (found[207].base_labels, found[207].labels) == ("cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert (found[207].n_base, found[207].first_word, found[207].last_word) == (2, 0, 5)
    assert found[208].base_labels == "gpl" and found[200].labels == "" and found[200].n_words == 0


def test_licenses_equal_a_plain_scan(spark):
    """Notices in full, cut, changed or wrapped in other words, against a scan of every place."""
    rnd = random.Random(9)
    postings = {}
    for word, number, label, at, weight, in_key, key_words in license_scan._postings():
        postings.setdefault((number, label, key_words), []).append((word, at, weight, in_key))
    texts = ["", "the license", "Licensed under the MIT license."]
    for _, words, _ in license_scan.templates():
        for cut in (1.0, 0.7, 0.3):
            kept = [w if rnd.random() > 0.05 else "x" for w in words[:int(len(words) * cut) + 1]]
            texts.append(" ".join([*rnd.choices(["a", "source", "code", "free"], k=7), *kept, "end"]))
        texts.append("# " + "\n#  ".join(words).upper())
    found = {r.doc_id: r for r in license_scan.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text)) if w]
        expected = {label for phrase, label in license_scan.BASE_PHRASES.items()
                    if phrase in " ".join(words) and f" {phrase} " in f" {' '.join(words)} "}
        for (_, label, key_words), places in postings.items():
            for start in range(-300, len(words)):
                there = [(w, k) for word, at, w, k in places if 0 <= start + at < len(words) and words[start + at] == word]
                if sum(k for _, k in there) == key_words and sum(w for w, _ in there) >= license_scan.MIN_SCORE:
                    expected.add(label)
        assert found[i].labels == ",".join(sorted(expected)), text[:80]
    # Every template is found where it stands in full.
    assert all(label in found[6 + 4 * k].labels.split(",") for k, (label, *_) in enumerate(license_scan.templates()))


@pytest.mark.parametrize("work", [
    ngram_join.near_groups, ngram_join.keep_one_of_each, suffix_dedup.repeat_report, line_dedup.line_report,
    line_dedup.drop_shared_lines, mixing.mix_report, mixing.mixed, packing.pack, quality.quality_report,
    quality.keep_good, language_id.identify_languages, license_scan.scan_licenses])
def test_empty_null_and_repeated_rows(spark, work):
    """Nothing crashes on an empty table, nor on rows that repeat or are all NULL."""
    assert work(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None,) * 7, (None,) * 7, (1, "a b c", "en", None, 5, 1, "y"), (1, "a b c", "en", None, 5, 1, "y")]
    work(spark.createDataFrame(odd, SCHEMA)).collect()
