"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tablemill.llm.periodic_runs import document_runs, find_runs, run_report


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, max(len(words) // 4, 1) + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def test_finds_what_an_exhaustive_search_finds():
    rng = random.Random(5)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 6)):
            count, kinds = rng.choice([0, 1, 5, 6, 7, 8, 20, 60, 200]), rng.choice([1, 2, 3, 10])
            words = [rng.randrange(kinds) for _ in range(count)]
            if count and rng.random() < 0.6:
                begin, period = rng.randrange(count), rng.randint(1, max(1, count // 5))
                words = [words[i] if i < begin else words[begin + (i - begin) % period] for i in range(count)]
            texts.append(words)
        found = find_runs([np.array(words, np.int64) for words in texts])
        assert [[tuple(run) for run in runs.tolist()] for runs in found] == [every_run(words) for words in texts]


def test_one_word_repeated_many_times_is_one_run():
    assert find_runs([np.zeros(100_000, np.int64)])[0].tolist() == [[0, 100_000, 1]]


def test_documents(spark):
    # Made up for the test: repeated words and phrases, other white space, a null id, a repeated row.
    rows = [(1, "x a b\ta b a b a b a b a b"), (2, "no  no no no no no yes"), (3, None), (4, ""), (None, "é " * 7),
            (5, "one two three"), (5, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'z' AS runs", "1 AS collapsed")
    got = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in document_runs(docs).collect()}
    assert got == {1: ([], "x a b a b a b a b a b a b"), 2: ([(0, 6, 1)], "no yes"), 3: ([], ""), 4: ([], ""),
                   None: ([(0, 7, 1)], "é"), 5: ([], "one two three")}
    assert document_runs(docs).count() == 7
    assert document_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_the_most_periods(spark):
    text = "a b " * 4 + "stop " + "c d e " * 6 + "stop " + "f " * 6
    row = run_report(spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 9, 18, 3, 6000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,8,2\n9,18,3\n28,6,1\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b stop c d e stop f").hexdigest()
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
