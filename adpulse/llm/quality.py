"""Quality filter by weak supervision.

Eight simple rules each call a document good or bad, or abstain.  No rule is
trusted on its own: expectation-maximisation over how often the rules agree
estimates how each of them votes on good and on bad documents, without any
labels, and gives every document the probability that it is good.

The rules only see counts taken from the text, so no text is ever shuffled.  All documents of the corpus take part in the estimate, reduced to
one row per combination of votes (3**8 = 6,561 at most).
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import written
from adpulse.llm.text import SPACE, packed, unpacked, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
ROUNDS = 12
GOOD, BAD, ABSTAIN = 1, 0, -1
#: Believed share of good documents.  It is given, not estimated: rules that mostly accuse
#: say nothing about the documents that none of them accuses.
GOOD_SHARE = 0.8


def _repeated_places(windows: Column, ordered: Column) -> Column:
    """Start places, ascending, of the windows whose key occurs twice or more.

    ``ordered`` holds the keys sorted.  Most texts repeat few windows, and
    looking each window up in that short list is quickest; where many repeat,
    sorting the places by key brings equal ones together.
    """
    twice = F.array_distinct(F.filter(ordered, lambda h, k: h == F.get(ordered, k - 1)))
    places = F.sequence(F.lit(0), F.size(windows) - 1)
    looked_up = F.aggregate(
        F.array(twice), F.array().cast("array<int>"),
        lambda _, few: F.filter(places, lambda i: F.array_contains(few, F.get(windows, i))))
    by_key = F.aggregate(
        F.array(F.sort_array(F.arrays_zip(windows.alias("h"), places.alias("i")))),
        F.array().cast("array<int>"),
        lambda _, s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"])
                     | x["h"].eqNullSafe(F.get(s, k + 1)["h"])),
            lambda x: x["i"])))
    return F.when(F.size(twice) == 0, F.array().cast("array<int>")) \
        .when(F.size(twice) <= 50, looked_up).otherwise(by_key)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The input with the counts that rules are made of, in one struct column ``_q``."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("_words", words(F.col(text)))
    # The last two words of a text start no window of three.
    windows = split.withColumn("_windows", F.slice(
        F.transform("_words", lambda w, i: F.xxhash64(
            w, F.get("_words", i + 1), F.get("_words", i + 2))),
        F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    placed = windows.withColumn("_ordered", F.sort_array("_windows")).withColumn(
        "_places", _repeated_places(F.col("_windows"), F.col("_ordered")))
    # A window covers three words, or fewer where the next repeated one starts earlier.
    covered = F.aggregate(
        F.transform("_places", lambda p, k: F.least(
            F.lit(3), F.coalesce(F.get("_places", k + 1) - p, F.lit(3)))),
        F.lit(0), lambda a, b: a + b)
    lines = placed.withColumn("_lines", F.filter(
        F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACE}]")))

    def count(pattern: str) -> Column:
        return F.regexp_count(body, F.lit(pattern)).cast("long")

    return lines.withColumn("_q", F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", F.lit(0).cast("long"), lambda a, w: a + F.length(w))
        .alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        covered.cast("long").alias("n_repeat_words"),
        count(r"\p{Lu}").alias("n_upper"),
        count(r"[\p{P}\p{S}]").alias("n_signs"),
        count(r"(?<!\S)[^\s\p{L}]+(?!\S)").alias("n_letterless"),
    )).drop("_words", "_windows", "_ordered", "_places", "_lines")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rules(q: Column) -> dict[str, Column]:
    """The votes on a document: 1 good, 0 bad, -1 abstains (also where a ratio has no base).

    Junk comes in kinds, and a text free of one kind may be of another.  So
    most rules only accuse; two of them also speak for a document.
    """
    def share(n: str, of: str) -> Column:
        return F.coalesce(q[n] / F.nullif(q[of], F.lit(0)), F.lit(0.0))

    never = F.lit(False)
    length = share("word_chars", "n_words")
    return {
        "size": _vote(q["n_words"] >= 100, q["n_words"] < 20),
        "length": _vote(length.between(3, 10), (length < 2) | (length > 15)),
        "symbols": _vote(never, share("n_symbols", "n_words") > 0.15),
        "case": _vote(never, share("n_upper", "word_chars") > 0.4),
        "repeats": _vote(never, share("n_repeat_words", "n_words") > 0.3),
        "lines": _vote(never, share("n_dup_lines", "n_lines") > 0.4),
        "signs": _vote(never, share("n_signs", "word_chars") > 0.1),
        "letters": _vote(never, share("n_letterless", "n_words") > 0.2),
    }


#: Per rule and vote: the vote's probability on a good and on a bad document.
Model = Mapping[str, Mapping[int, tuple[float, float]]]


def _posterior(model: Model, votes: Mapping[str, Column]) -> Column:
    """Probability that a document with these votes is good; an abstention says nothing."""
    log_odds = F.lit(math.log(GOOD_SHARE / (1 - GOOD_SHARE)))
    for name, vote in votes.items():
        weight = {v: math.log(p / q) for v, (p, q) in model[name].items()}
        log_odds = log_odds + F.when(vote == GOOD, weight[GOOD]).when(
            vote == BAD, weight[BAD]).otherwise(0.0)
    return 1 / (1 + F.exp(-log_odds))


def fit_rules(counted: DataFrame, rounds: int = ROUNDS) -> Model:
    """How the rules vote on good and on bad documents, estimated from all documents.

    An empty corpus leaves the starting guess, in which a rule seldom accuses
    a good document.
    """
    votes = rules(F.col("_q"))
    names = list(votes)
    patterns = written(counted.select(*[v.alias(k) for k, v in votes.items()])
                       .groupBy(names).count(), "votes")
    columns = {k: F.col(k) for k in names}
    model: Model = {k: {GOOD: (0.5, 0.4), BAD: (0.01, 0.3)} for k in names}
    for _ in range(rounds):
        good = F.col("count") * _posterior(model, columns)
        sums = [F.sum(good).alias("good"), F.sum("count").alias("all")]
        for k in names:
            for v in (GOOD, BAD):
                sums += [F.sum(F.when(F.col(k) == v, good)).alias(f"good_{k}_{v}"),
                         F.sum(F.when(F.col(k) == v, F.col("count"))).alias(f"all_{k}_{v}")]
        s = patterns.agg(*sums).first()
        if not s["all"]:
            break
        n_good, n_bad = s["good"], s["all"] - s["good"]
        model = {k: {} for k in names}
        for k in names:
            for v in (GOOD, BAD):
                g, a = s[f"good_{k}_{v}"] or 0.0, s[f"all_{k}_{v}"] or 0
                # One imagined document per vote keeps every probability above 0.
                model[k][v] = ((g + 1) / (n_good + 3), (a - g + 1) / (n_bad + 3))
    return model


def base_failed(q: Column) -> Column:
    """Too short, or over half of its words stand in windows that repeat."""
    return (q["n_words"] < MIN_WORDS) | (
        100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])


def judged(counted: DataFrame) -> DataFrame:
    """Rows with counts ``_q``, with their quality probability ``_good`` and verdict ``_kept``."""
    model = fit_rules(counted)
    good = _posterior(model, rules(F.col("_q")))
    return counted.withColumn("_good", good).withColumn(
        "_kept", ~base_failed(F.col("_q")) & (F.col("_good") >= 0.5))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts, probability and verdict per document.

    NULL and empty texts have no words, so they fail.  Each row is judged by
    its text alone: repeated rows get the same verdict and NULL ids stay.
    """
    q = F.col("_q")
    counted = written(with_counts(docs.select("doc_id", "text")).select("doc_id", "_q"), "quality")
    return judged(counted).select(
        "doc_id", *[q[c].alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(q).alias("base_failed"), F.col("_kept").alias("kept"),
        F.col("_good").alias("good_probability"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return unpacked(judged(written(with_counts(packed(docs)), "quality")).where("_kept"), docs.columns)
