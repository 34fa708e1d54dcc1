"""Manifest proofs against a tree built in memory."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tablemill.llm.merkle_manifest import document_proofs, verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each leaf its siblings before and after, level by level."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, above):
            low = place // 8 * 8
            path.append(("".join(nodes[low:place]), "".join(nodes[place + 1:low + 8])))
        nodes = [digest(*nodes[low:low + 8]) for low in range(0, len(nodes), 8)]
        above = [place // 8 for place in above]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = [sorted((row for row in rows if row[2] == lang), key=lambda row: row[0]) for lang in langs]
    trees = [tree([leaf(row) for row in part]) for part in parts]
    root, tops = tree([subroot for subroot, _ in trees])
    return {row[0]: (leaf(row), subroot, root, path + top)
            for part, (subroot, paths), top in zip(parts, trees, tops) for row, path in zip(part, paths)}


def test_proofs_equal_those_of_a_tree_in_memory(spark):
    # Sizes around full blocks and runs; one language holds most rows.
    sizes = {"en": 4700, None: 513, "é": 512, "de": 65, "": 8, "fr": 1, "aa": 9, "ab": 2, "ac": 3, "ad": 1}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [(number * 7919 % 1_000_003, f"s{number % 3}" if number % 5 else None, lang, number % 11 or None,
             f"text {number} ü" if number % 13 else None) for number, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7).withColumn("path", F.lit("clash"))
    got = {row.doc_id: (row.leaf, row.subroot, row.root, [tuple(step) for step in row.path])
           for row in document_proofs(docs).collect()}
    assert got == expected(rows)


def test_a_changed_text_no_longer_leads_to_the_root(spark):
    rows = [(number, "s", "en", 1, f"Text {number}") for number in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(
        "received", F.when(F.col("doc_id") == 4, F.lower("text")).otherwise(F.col("text")))
    checked = verified_documents(docs, "received").collect()
    assert {row.doc_id for row in checked if not row.verified} == {4}
    assert all((row.folded_root == row.root) == row.verified for row in checked)
    path = expected(rows)[0][3]
    assert next(row for row in checked if row.doc_id == 0).proof_sha256 == digest(*(a + b for a, b in path))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert verified_documents(empty).count() == 0
    one = verified_documents(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect()[0]
    assert one.leaf == one.subroot == one.root == one.folded_root == digest("1:1", "----")
    assert one.proof_sha256 == digest()
    # Repeated rows and null ids are leaves of their own.
    rows = [(1, "s", "en", 1, "a"), (1, "s", "en", 1, "a"), (None, "s", "en", 1, "b"), (None, None, "en", 1, "")]
    assert [row.verified for row in verified_documents(spark.createDataFrame(rows, SCHEMA)).collect()] == [True] * 4
