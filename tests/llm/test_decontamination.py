"""Benchmark passages planted in made-up documents, whole and rephrased."""

import random

import numpy as np
import pyarrow as pa

from tablemill.llm.decontamination import (
    answer_words, common_subsequence, find_benchmark_passages, latent_space, word_counts)
from tablemill.llm.wordhash import Words, text_bytes


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.3 else "w" + str(int(rng.paretovariate(0.4)) % 9000)
    text = lambda n: [word() for _ in range(n)]
    items = [text(rng.randrange(15, 60)) for _ in range(20)]
    docs, planted = [], set()
    for i in range(300):
        words = text(rng.randrange(0, 400))
        if i % 3 == 0:
            item = i // 3 % 20
            passage = list(items[item])
            if i % 2:
                for _ in range(len(passage) // 10):
                    passage[rng.randrange(len(passage))] = word()
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
            planted.add((i, item))
        docs.append((i, " ".join(words), i))
    docs += [(900, None, 0), (901, "", 0), (902, "word " * 100_000, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long").repartition(3)
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)] + [(50, None), (51, " ")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(frame, benchmark).collect()}
    assert found <= planted and len(found) >= 0.95 * len(planted)
    assert find_benchmark_passages(frame, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(frame.limit(0), benchmark).count() == 0


def test_common_subsequence_equals_the_table_method():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 14))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(a, b) == table[-1][-1]


def test_answer_words_are_the_rarest_in_a_large_vocabulary(spark):
    """Frequencies are each word's own, although 600,000 words are in use."""
    item = [f"item{i}" for i in range(30)]  # Made-up words; the later ones are rarer.
    hashes = Words(*text_bytes(pa.array([" ".join(item)]))).hashes
    docs = spark.range(600).selectExpr(
        "concat_ws(' ', transform(sequence(0, 999), i -> concat('w', id * 1000 + i))) text").union(spark.range(30).selectExpr(
            "concat_ws(' ', transform(sequence(0, 29 - id), i -> concat('item', i))) text"))
    asked = np.sort(hashes)
    counts = word_counts(docs, asked)
    assert counts[-1] == 600_000
    assert counts[np.searchsorted(asked, hashes)].tolist() == list(range(30, 0, -1))
    assert answer_words(hashes, asked, counts) == set(hashes[-5:].tolist())


def test_latent_space_is_fitted_on_every_document(spark):
    """With fewer words than dimensions, the space is the inverse root of the passages' own products."""
    rng = np.random.default_rng(4)
    names = [f"word{i}" for i in range(20)]  # Made-up words.
    asked = np.sort(Words(*text_bytes(pa.array([" ".join(names)]))).hashes)
    drawn = rng.integers(20, size=(9000, 32))  # One passage each.
    docs = spark.createDataFrame([(i, " ".join(names[k] for k in row)) for i, row in enumerate(drawn)],
                                 "doc_id long, text string")
    place = np.searchsorted(asked, Words(*text_bytes(pa.array([" ".join(names)]))).hashes)
    passages = np.zeros((9000, 20))
    np.add.at(passages, (np.arange(9000)[:, None], place[drawn]), 1)
    space = latent_space(docs, asked, np.append(np.ones(20), 0).astype(np.float32))[:20].astype(np.float64)
    expected = np.linalg.inv(passages.T @ passages)
    assert np.allclose(space @ space.T, expected, atol=0.01 * np.abs(expected).max())
