"""Removal of repeated strings against a table of all strings, on made-up texts."""

import random

from tablemill.llm import repeated_spans
from tablemill.llm.repeated_spans import LENGTH, remove_repeated_spans


def brute_force(docs):
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            string = data[start:start + LENGTH]
            if string in seen:
                covered[start:start + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        kept = bytes(x for x, gone in zip(data, covered) if not gone)
        result[doc_id] = (len(data), sum(covered), len([x for x in bytes(covered).split(b"\0") if x]), kept)
    return result


def test_removed_bytes_equal_those_of_a_direct_search(spark):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(rng.randrange(60, 400)) for _ in range(12)]
    docs = [(1, None), (2, ""), (3, "a" * 1000), (4, "ab" * 300), (5, "a" * 99), (6, "a" * 100)]
    for i in range(10, 250):
        docs.append((i, "".join(rng.choice([text(rng.randrange(150)), rng.choice(passages)]) for _ in range(5))))
    docs += [(300 + i, docs[20 + i][1]) for i in range(20)]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(*doc, 0) for doc in docs], "doc_id long, text string, start int").repartition(5)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_spans(frame).collect()}
    assert rows == brute_force(docs)
    assert remove_repeated_spans(frame.limit(0)).count() == 0


def test_a_passage_with_many_surroundings_never_fills_one_task(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, edges = text(150), [text(40) for _ in range(6)]
    docs = [(i, text(120) + rng.choice(edges) + passage + rng.choice(edges) + text(120)) for i in range(600)]
    compare = repeated_spans._later_windows

    def watched(table):
        assert sum(table.column("size").to_pylist()) < 40_000
        return compare(table)

    monkeypatch.setattr(repeated_spans, "_later_windows", watched)
    monkeypatch.setattr(repeated_spans, "PART_BYTES", 8_000)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_spans(frame).collect()}
    assert rows == brute_force(docs)
