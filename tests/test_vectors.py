"""LIBSVM line parsing, dictionaries and the classifier jobs' laws."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tablemill.operators.features import category_slots, frequency_index
from tablemill.operators.model_tables import route_to_leaves
from tablemill.plans import vectors
from tablemill.sources.libsvm_lines import materialize_ml_examples, parse_vector_lines
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_parse_rules(spark):
    # Made-up LIBSVM lines covering a comment, blank, tabs, trailing space, a zero
    # value, index 0, descending and repeated indices, non-numeric parts and an
    # unknown file prefix.
    rows = [
        ("binary-001-0000.libsvm", 1, "# exported feature vectors"),
        ("binary-001-0000.libsvm", 2, ""),
        ("binary-001-0000.libsvm", 3, "1.0\t3:5\t7:2  "),
        ("binary-001-0000.libsvm", 4, "  0 1:4 2:0 10:1"),
        ("binary-001-0000.libsvm", 5, "1 0:3 4:1"),
        ("binary-001-0000.libsvm", 6, "1 4:3 2:1"),
        ("binary-001-0000.libsvm", 7, "1 4:3 4:1"),
        ("binary-001-0000.libsvm", 8, "0 3:nan?"),
        ("binary-001-0000.libsvm", 9, "x 3:1"),
        ("binary-001-0000.libsvm", 10, "1"),
        ("multiclass-001-0000.txt", 1, "2 1:-0.5 4:0.25"),
        ("other-001.txt", 1, "1 1:1"),
    ]
    parsed = parse_vector_lines(_lines(spark, rows))
    ex = {(r.file_name, r.line_no): r for r in parsed.examples.collect()}
    assert sorted(k[1] for k in ex if k[0].startswith("binary")) == [3, 4, 10]
    r3 = ex[("binary-001-0000.libsvm", 3)]
    assert (r3.label, r3.indices, r3.values) == (1.0, [2, 6], [5.0, 2.0])
    r4 = ex[("binary-001-0000.libsvm", 4)]
    assert (r4.label, r4.indices, r4.values, r4.width) == (0.0, [0, 9], [4.0, 1.0], 10)
    assert ex[("binary-001-0000.libsvm", 10)].indices == []
    m = ex[("multiclass-001-0000.txt", 1)]
    assert (m.dataset, m.indices, m.values, m.width) == ("multiclass", [0, 3], [-0.5, 0.25], 4)
    reasons = {r.line_no if r.file_name.startswith("binary") else r.file_name: r.reason
               for r in parsed.quarantine.collect()}
    assert reasons == {5: "index_zero", 6: "not_ascending", 7: "not_ascending",
                       8: "bad_entry", 9: "bad_label", "other-001.txt": "unknown_dataset"}


def test_frequency_index_matches_string_indexer(spark):
    df = spark.createDataFrame([("z",), ("z",), ("c",), ("b",), (None,)], "v string")
    table = {r["value"]: r["index"] for r in frequency_index(df, "v").collect()}
    assert table == {"z": 0.0, "b": 1.0, "c": 2.0}
    labels = StringIndexer(inputCol="v", outputCol="i", handleInvalid="skip").fit(df).labels
    assert [k for k, _ in sorted(table.items(), key=lambda kv: kv[1])] == list(labels)


def test_category_slots_match_vector_indexer(spark, scratch_dir):
    # Made-up sparse rows: slot 0 takes -1, 0, 3, 4; slot 1 takes five values;
    # slot 2 is always stored; slot 3 is never stored.
    rows = [
        (0.0, [0, 1, 2], [-1.0, 1.0, 7.0]),
        (1.0, [1, 2], [2.0, 7.0]),
        (0.0, [0, 1, 2], [3.0, 3.0, 8.0]),
        (1.0, [0, 1, 2], [4.0, 4.0, 7.0]),
        (1.0, [2], [8.0]),
    ]
    df = spark.createDataFrame(rows, "label double, indices array<int>, values array<double>") \
        .withColumn("width", F.lit(4)).withColumn("file_name", F.lit("f")) \
        .withColumn("line_no", F.monotonically_increasing_id())
    got = {(r.slot, r.value): (r.n_values, r.code) for r in category_slots(df, 4).collect()}
    assert got == {(0, 0.0): (4, 0), (0, -1.0): (4, 1), (0, 3.0): (4, 2), (0, 4.0): (4, 3),
                   (2, 7.0): (2, 0), (2, 8.0): (2, 1), (3, 0.0): (1, 0)}
    ml = materialize_ml_examples(spark, df, scratch_dir + "/ml")
    maps = VectorIndexer(inputCol="features", outputCol="x", maxCategories=4).fit(ml).categoryMaps
    expected = {(slot, value): (len(codes), code)
                for slot, codes in maps.items() for value, code in codes.items()}
    assert got == expected


@pytest.fixture(scope="module")
def binary_examples(spark):
    from tablemill.session import run_dir
    return vectors.prepare_examples(spark, SF, vectors.BINARY, run_dir(spark, "test_binary"))


def test_keyed_split_is_disjoint_and_stable(binary_examples):
    rows = binary_examples.select("file_name", "line_no", "bucket", "in_train").collect()
    assert len({(r.file_name, r.line_no) for r in rows}) == len(rows)
    assert all(r.in_train == (r.bucket < 70) for r in rows)
    assert 0 < sum(r.in_train for r in rows) < len(rows)


def test_tree_node_table_reproduces_predictions(spark, binary_examples, scratch_dir):
    job = vectors.run_tree_holdout(spark, binary_examples, scratch_dir)
    nodes = job.nodes.collect()
    by_id = {n.node_id: n for n in nodes}
    root = [n for n in nodes if n.parent_id is None]
    assert len(root) == 1 and root[0].depth == 0
    for n in nodes:
        assert n.depth <= 5
        if not n.is_leaf:
            assert by_id[n.left_id].raw_count + by_id[n.right_id].raw_count == n.raw_count
            counts = n.stats
            total = sum(counts)
            assert math.isclose(n.impurity, 1 - sum((c / total) ** 2 for c in counts),
                                abs_tol=1e-12)
    leaves = route_to_leaves(job.scored, job.nodes, "features", 5, ["file_name", "line_no"])
    routed = leaves.join(job.nodes.select("tree_id", "node_id", F.col("prediction").alias("leaf")),
                         ["tree_id", "node_id"])
    check = routed.join(job.scored.select("file_name", "line_no", "prediction"),
                        ["file_name", "line_no"])
    assert check.where(F.col("leaf") != F.col("prediction")).count() == 0
    assert check.count() == job.scored.count()
    summary = job.summary.first()
    assert summary.n_wrong == spark.read.parquet(f"{scratch_dir}/misclassified").count()
    assert len(nodes) == spark.read.parquet(f"{scratch_dir}/nodes").count()
    assert summary.test_error < 1 - summary.majority_share


def test_forest_chain_laws(spark, binary_examples, scratch_dir):
    from tablemill.operators.learners import random_forest
    job = vectors.run_indexed_chain(spark, binary_examples, scratch_dir, random_forest())
    assert len(job.chain.stages) == 4
    s = job.summary.first()
    assert s.accuracy > s.majority_share
    decoded = job.decoded.collect()
    labels = job.chain.stages[0].labels
    for r in decoded:
        assert labels[int(r.indexed_label)] == str(r.label)
        assert r.predicted_label == labels[int(r.prediction)]
        assert math.isclose(sum(r.probability), 1.0, abs_tol=1e-9)
    nodes = job.nodes.withColumn("leaf_probability", F.when(
        F.col("is_leaf"), F.transform("stats", lambda x: x / F.aggregate(
            "stats", F.lit(0.0), lambda a, b: a + b))))
    scored = job.chain.transform(binary_examples.where(~F.col("in_train")))
    leaves = route_to_leaves(scored, nodes, "indexed_features", 5, ["file_name", "line_no"],
                             n_trees=10)
    probs = leaves.join(nodes.select("tree_id", "node_id", "leaf_probability"),
                        ["tree_id", "node_id"]).groupBy("file_name", "line_no").agg(
        F.collect_list("leaf_probability").alias("p")).collect()
    prediction = {(r.file_name, r.line_no): r.prediction for r in decoded}
    for r in probs:
        avg = [sum(p[k] for p in r.p) / len(r.p) for k in range(len(r.p[0]))]
        assert float(max(range(len(avg)), key=lambda k: (avg[k], -k))) == \
            prediction[(r.file_name, r.line_no)]


def test_boosted_margin_law(spark, binary_examples, scratch_dir):
    job = vectors.run_boosted_holdout(spark, binary_examples, scratch_dir, rounds=3)
    leaves = route_to_leaves(job.scored, job.nodes, "features", 5, ["file_name", "line_no"],
                             n_trees=3)
    margins = (leaves.join(job.nodes.select("tree_id", "node_id", "tree_weight", "prediction"),
                           ["tree_id", "node_id"])
               .groupBy("file_name", "line_no")
               .agg(F.sum(F.col("tree_weight") * F.col("prediction")).alias("margin")))
    check = margins.join(job.scored.select("file_name", "line_no", "prediction",
                                           vector_to_array("probability")[1].alias("p1")),
                         ["file_name", "line_no"]).collect()
    assert len(check) == job.scored.count()
    for r in check:
        assert (1.0 if r.margin > 0 else 0.0) == r.prediction
        assert math.isclose(r.p1, 1 / (1 + math.exp(-2 * r.margin)), rel_tol=1e-9)
    s = job.summary.first()
    assert s.test_error < 1 - s.majority_share


def test_boosted_chain_follows_its_node_table(spark, binary_examples, scratch_dir):
    from tablemill.operators.learners import boosted_trees
    job = vectors.run_indexed_chain(spark, binary_examples, scratch_dir, boosted_trees(max_iter=10))
    scored = job.chain.transform(binary_examples.where("not in_train"))
    leaves = route_to_leaves(scored, job.nodes, "indexed_features", 5, ["file_name", "line_no"], n_trees=10)
    margins = leaves.join(job.nodes.select("tree_id", "node_id", "tree_weight", "prediction"),
                          ["tree_id", "node_id"]).groupBy("file_name", "line_no").agg(
        F.sum(F.col("tree_weight") * F.col("prediction")).alias("margin"))
    rows = margins.join(job.decoded, ["file_name", "line_no"]).collect()
    labels = job.chain.stages[0].labels
    assert len(rows) == job.summary.first().n_test > 0
    for r in rows:
        assert r.prediction == float(r.margin > 0)
        assert r.predicted_label == labels[int(r.prediction)]


def test_naive_bayes_rejects_labels_with_gaps(spark, scratch_dir):
    rows = [("f", k, float(1 + k % 2), Vectors.dense([k % 2, 1.0]), k < 8) for k in range(10)]
    examples = spark.createDataFrame(rows, ["file_name", "line_no", "label", "features", "in_train"])
    with pytest.raises(ValueError, match="index them first"):
        vectors.run_naive_bayes_holdout(spark, examples, scratch_dir)


def test_naive_bayes_matches_formula(spark, binary_examples, scratch_dir):
    job = vectors.run_naive_bayes_holdout(spark, binary_examples, scratch_dir)
    train = binary_examples.where("in_train").select(
        "label", vector_to_array("features").alias("x")).collect()
    width = len(train[0].x)
    n_total = len(train)
    by_label: dict[float, list] = {}
    for r in train:
        by_label.setdefault(r.label, []).append(r.x)
    k = len(by_label)
    model = {r.label: r for r in job.model_table.collect()}
    assert sorted(model) == sorted(by_label)
    for label, xs in by_label.items():
        sums = [sum(x[j] for x in xs) for j in range(width)]
        total = sum(sums)
        m = model[label]
        assert m.n == len(xs)
        assert math.isclose(m.log_prior, math.log((len(xs) + 1) / (n_total + k)), rel_tol=1e-12)
        for j in range(width):
            assert math.isclose(m.log_likelihood[j], math.log((sums[j] + 1) / (total + width)),
                                rel_tol=1e-9)
    test = binary_examples.where("not in_train").select(
        "file_name", "line_no", "label", vector_to_array("features").alias("x")).collect()
    scores = {(r.file_name, r.line_no): r for r in job.scores.collect()}
    labels = sorted(model)
    right = 0
    for r in test:
        raw = [model[c].log_prior + sum(v * w for v, w in zip(r.x, model[c].log_likelihood))
               for c in labels]
        best = max(range(len(raw)), key=lambda i: (raw[i], -i))
        got = scores[(r.file_name, r.line_no)]
        assert got.prediction == labels[best]
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got.raw_prediction, raw))
        assert math.isclose(sum(got.probability), 1.0, abs_tol=1e-9)
        right += labels[best] == r.label
    assert math.isclose(job.summary.first().accuracy, right / len(test), rel_tol=1e-12)


def test_svm_weights_predict_training_rows(spark):
    weights = vectors.binary_svm_weights(spark, SF).collect()
    w = {r.feature: r.weight for r in weights}
    assert -1 in w and sorted(k for k in w if k >= 0) == list(range(len(w) - 1))
    from tablemill.session import run_dir
    examples = vectors.prepare_examples(spark, SF, vectors.BINARY, run_dir(spark, "test_svm"))
    rows = examples.select("label", vector_to_array("features").alias("x")).collect()
    right = sum((1.0 if w[-1] + sum(w[j] * v for j, v in enumerate(r.x)) > 0 else 0.0) == r.label
                for r in rows)
    ones = sum(r.label == 1.0 for r in rows)
    assert right / len(rows) > max(ones, len(rows) - ones) / len(rows)


def test_perceptron_predictions(spark):
    job = vectors._perceptron_job(spark, SF)
    s = job.summary.first()
    assert s.accuracy > s.majority_share
    rows = job.predictions.collect()
    assert len(rows) == s.n_test
    for r in rows:
        assert math.isclose(sum(r.probability), 1.0, abs_tol=1e-9)
        best = max(range(3), key=lambda i: (r.probability[i], -i))
        assert float(best) == r.prediction


def test_learner_comparison(spark, binary_examples):
    rows = vectors.learner_comparison(spark, SF).collect()
    assert sorted(r.learner for r in rows) == sorted(
        ["decision_tree", "random_forest", "boosted_3", "boosted_10", "linear_svm", "naive_bayes"])
    assert len({r.n_test for r in rows}) == 1
    nb = vectors.binary_naive_bayes_holdout(spark, SF).first()
    by_name = {r.learner: r for r in rows}
    assert math.isclose(by_name["naive_bayes"].accuracy, nb.accuracy, rel_tol=1e-12)
    counts = [r["count"] for r in binary_examples.where("not in_train").groupBy("label").count().collect()]
    for r in rows:
        assert math.isclose(r.accuracy + r.test_error, 1.0, abs_tol=1e-12)
        assert r.accuracy > max(counts) / sum(counts)


def test_dense_and_sparse_vectors_agree(spark, scratch_dir):
    # One made-up example.
    df = spark.createDataFrame([(1.0, [1, 3], [2.0, 5.0], 5)],
                               "label double, indices array<int>, values array<double>, width int") \
        .withColumn("file_name", F.lit("f")).withColumn("line_no", F.lit(1))
    ml = materialize_ml_examples(spark, df, scratch_dir + "/v").first()
    assert ml.features == Vectors.sparse(5, [1, 3], [2.0, 5.0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (vectors.vector_line_ingest, vectors.VECTOR_LINE_INGEST_SQL),
    (vectors.vector_label_index, vectors.VECTOR_LABEL_INDEX_SQL),
    (vectors.binary_naive_bayes_holdout, vectors.BINARY_NAIVE_BAYES_HOLDOUT_SQL),
], ids=["vector_line_ingest", "vector_label_index", "binary_naive_bayes_holdout"])
def test_matches_result_sql(spark, folder, query, sql):
    from tests.compare import assert_same_rows, duckdb_result
    from tests.conftest import RAW_TABLES
    df = query(spark, data_dir(folder))
    cols, expected = duckdb_result(sql, data_dir(folder), RAW_TABLES)
    assert_same_rows(df.collect(), df.columns, expected, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_vector_quarantine_matches_sql(spark, folder):
    from tests.compare import assert_same_rows, duckdb_result
    from tests.conftest import RAW_TABLES
    df = vectors.vector_line_quarantine(spark, data_dir(folder))
    cols, expected = duckdb_result(vectors.VECTOR_LINE_QUARANTINE_SQL, data_dir(folder), RAW_TABLES)
    assert_same_rows(df.collect(), df.columns, expected, cols)


def test_category_slots_query_matches_sql(spark, scratch_dir):
    import os

    from tests.compare import assert_same_rows, duckdb_result
    # A made-up binary file with a few low-cardinality slots, a repeated line,
    # a comment and one invalid line.
    lines = ["# made up", "1 1:3 2:7 5:1", "0 2:7 3:2", "1 1:4 2:8 3:2 6:9", "1 1:4 2:8 3:2 6:9",
             "0 3:5", "1 0:1", "0 2:9 4:1 6:8", "1 6:7 7:1"]
    rows = [("binary-000-0000.libsvm", i + 1, t) for i, t in enumerate(lines)]
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(rows, "file_name string, line_no long, line string") \
        .coalesce(1).write.parquet(os.path.join(folder, "vector_lines.parquet"))
    df = vectors.vector_category_slots(spark, folder)
    cols, expected = duckdb_result(vectors.VECTOR_CATEGORY_SLOTS_SQL, folder, ["vector_lines"])
    assert len(expected) > 0
    assert_same_rows(df.collect(), df.columns, expected, cols)
