"""Toxicity scores on held-out made-up texts; the insults are invented words."""

import math
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tablemill.llm.toxicity import (
    COUNT_SCHEMA, DISCOUNT, PAIR_SCHEMA, LikelihoodRatio, _forms, likelihood_ratios, pair_ratios, pair_totals,
    score_toxicity)
from tablemill.llm.wordhash import Words, text_bytes


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    plain = [a + b for a in ("ba", "de", "fi", "gol", "hu") for b in ("man", "ter", "lin", "sor", "ket", "dan")]
    docs, labels = [], []
    for i in range(1600):
        toxic = i % 4 == 0
        words = [rng.choice(plain) for _ in range(rng.randrange(20, 200))]
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), "zarkov" + rng.choice(["", "a", "en", "ski", "or", "ut"]))
        docs.append((i, " ".join(words), 1 - toxic))
        labels.append((i, int(toxic)))
    docs += [(5000, None, 0), (5001, "", 0), (5002, "word " * 200_000, 0), (None, "text", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic int").repartition(4)
    known = spark.createDataFrame(labels + [(1, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(frame, known).collect()}
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows.values())
    held = [i for i, _ in labels if rows[i].held_out]
    assert held == [i for i, _ in labels if crc32(str(i).encode()) % 4 == 2]
    assert sum(rows[i].predicted == (i % 4 == 0) for i in held) >= 0.97 * len(held)
    assert rows[5000].score == rows[5001].score < 0.3


def test_the_same_ordinary_words_are_told_apart_by_their_order(spark):
    """Every made-up text holds both words; only next to each other, in one order, are they an insult."""
    rng = random.Random(5)
    plain = [a + b for a in ("ba", "de", "fi", "gol", "hu") for b in ("man", "ter", "lin", "sor", "ket", "dan")]
    docs, labels = [], []
    for i in range(2000):
        toxic = i % 4 == 0
        words = [rng.choice(plain) for _ in range(rng.randrange(20, 60))]
        for _ in range(2):
            place = rng.randrange(len(words))
            words[place:place] = ["muddy", "kettle"] if toxic else ["kettle", "muddy"]
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows = score_toxicity(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                          spark.createDataFrame(labels, "doc_id long, toxic int")).where("held_out").collect()
    assert len(rows) > 400
    assert sum(row.predicted == (row.doc_id % 4 == 0) for row in rows) >= 0.97 * len(rows)


def test_words_never_share_counts_however_many_there_are(spark):
    """An unseen form of a toxic word keeps its stem's ratio beside three million ordinary words."""
    forms = lambda text: [form.tolist() for form in _forms(Words(*text_bytes(pa.array([text]))))]
    insults = [f"zarkov{i}" for i in range(400)]  # An invented word, in many forms.
    rows = [(*form, 5, 0, 0) for form in zip(*forms(" ".join(insults)))]
    root = rows[0][2]
    plain = spark.range(3_000_000).selectExpr(
        "xxhash64(id) word", "xxhash64(id % 300000, 1) stem", "xxhash64(id % 60000, 2) root", "0L toxic", "3L ordinary",
        "0L tokens")
    tokens = plain.select("root").distinct().selectExpr(
        "cast(null as long) word", "cast(null as long) stem", "root", "0L toxic", "0L ordinary", "50L tokens")
    counts = spark.createDataFrame([*rows, (None, None, root, 0, 0, 2000)], COUNT_SCHEMA).union(plain).union(tokens)
    ratio = LikelihoodRatio(*likelihood_ratios(counts))
    unseen = ratio(Words(*text_bytes(pa.array([" ".join(f"zarkovs{i}" for i in range(1000))]))))
    assert unseen.min() > 1 and np.unique(unseen).size == 1


def test_pair_ratios_equal_a_direct_count(spark):
    rng = random.Random(8)
    pairs = {(rng.randrange(9), rng.randrange(9)): {"t": rng.choice([0, 0, 1, 90]), "o": rng.choice([1, 2, 70])}
             for _ in range(60)}
    for n in pairs.values():
        n["a"] = n["t"] + n["o"]
    frame = spark.createDataFrame([(*pair, n["t"], n["o"]) for pair, n in pairs.items()], PAIR_SCHEMA)

    def ratio(before: int, word: int) -> float:
        n, after = pairs[before, word], [m for (first, _), m in pairs.items() if first == before]
        second = [m for (_, last), m in pairs.items() if last == word]
        total = lambda c, rows: sum(m[c] for m in rows)

        def share(c: str, backoff: float) -> float:
            given = total(c, after)
            kinds = sum(m[c] > 0 for m in after)
            return (max(n[c] - DISCOUNT, 0) + DISCOUNT * kinds * backoff) / given if given else backoff

        both, likelihood = share("a", len(second) / len(pairs)), {}
        for c in "to":
            expected = total("a", second) * total(c, pairs.values()) / total("a", pairs.values())
            liking = (total(c, second) + 0.5) / (expected + 0.5)
            likelihood[c] = math.log(share(c, both * liking) / liking + 1e-12)
        found = likelihood["t"] - likelihood["o"]
        return math.copysign(max(abs(found) - 2 * math.sqrt(1 / (n["t"] + 0.5) + 1 / (n["o"] + 0.5)), 0), found)

    expected = {pair: ratio(*pair) for pair, n in pairs.items() if n["a"] > 1 and ratio(*pair)}
    assert len(expected) > 5
    assert {(row.before, row.word): row.ratio for row in pair_ratios(frame).collect()} == pytest.approx(expected)


def test_pair_counts_are_shuffled_without_totals_of_both_classes(spark):
    pairs = spark.createDataFrame([(1, 2, 3, 4), (1, 3, 0, 1)], PAIR_SCHEMA)
    plan = lambda frame: frame._jdf.queryExecution().executedPlan().toString()
    assert pair_totals(pairs).first().asDict() == {"t": 3, "o": 5, "a": 8, "kinds": 2}
    assert "hashpartitioning" not in plan(pair_totals(pairs))
    assert plan(pair_ratios(pairs)).count("partial_sum(") == 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, labels).first().score <= 0.5
    assert score_toxicity(docs.limit(0), labels).count() == 0
