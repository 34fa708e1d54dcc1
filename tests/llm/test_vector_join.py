"""The vector join against a comparison of all pairs."""

import numpy as np

from tablemill.llm import vector_join
from tablemill.llm.vector_join import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def brute_force(rows):
    good = {i: np.array(v, np.float64) for i, v in rows if v and None not in v
            and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _ in rows}
    for i, a in good.items():
        for j, b in good.items():
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                links[i].add(j)
    result = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        result[i] = (len(links[i]), min(seen), min(seen) == i)
    return result


def run(spark, rows):
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(4)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame).collect()}


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(250, 24)))
    for k in range(350):
        vectors.append(vectors[rng.integers(len(vectors))] + rng.normal(size=24) * rng.choice([0.0, 0.1, 0.2, 0.24]))
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [nan] * 24, [inf] * 24, [1.0], [2.0], [-0.0, 1.0], [0.0, 1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    assert run(spark, rows) == brute_force(rows)


def test_no_written_table_holds_copies_of_the_vectors(spark, monkeypatch):
    written, stored = [], vector_join.stored

    def counted(frame, job):
        written.append(stored(frame, job))
        return written[-1]

    monkeypatch.setattr(vector_join, "stored", counted)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).normal(size=(300, 24)))]
    assert {links for links, *_ in run(spark, rows).values()} == {0}
    assert max(table.count() for table in written) == len(rows)


def test_empty_table(spark):
    assert run(spark, []) == {}
