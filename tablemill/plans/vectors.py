"""Classifier jobs over labelled sparse vectors parsed from LIBSVM text lines.

``vector_lines`` holds LIBSVM files as text lines.  The jobs parse them (a
projection), materialise the examples of one dataset as Parquet with an ML
sparse vector column and a keyed train/test assignment, and train MLlib
classifiers on that table.  Every learner of a run reads the same written
examples, so parsing happens once and the training lineage is short.

Splits are keyed: ``bucket = MD5('1234:' || file_name || ':' || line_no)`` mod 100,
training when below the training share.  They do not depend on partitioning,
so every learner and every run sees the same rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemill.operators.evaluation import holdout_summary
from tablemill.operators.features import (
    category_indexer,
    category_slots,
    frequency_index,
    keyed_split,
    label_decoder,
    label_indexer,
)
from tablemill.operators.learners import (
    boosted_trees,
    decision_tree,
    linear_svm,
    multilayer_perceptron,
    naive_bayes,
    random_forest,
)
from tablemill.operators.model_tables import tree_nodes
from tablemill.operators.relational import misclassified_rows
from tablemill.session import run_dir
from tablemill.sources.libsvm_lines import (
    EXAMPLE_COLUMNS,
    classify_vector_lines,
    dataset_of,
    materialize_ml_examples,
    parse_vector_lines,
)
from tablemill.sources.tables import read_table, written

BINARY, MULTICLASS = "binary", "multiclass"
KEY = ["file_name", "line_no"]


# --- ingest ---------------------------------------------------------------------

@dataclass
class VectorIngest:
    """Tables written by :func:`run_vector_line_ingest`, read back."""

    examples: DataFrame    # dataset, file_name, line_no, label, indices, values, width
    quarantine: DataFrame  # file_name, line_no, line, reason
    widths: DataFrame      # dataset, width


def _parsed_lines(lines: DataFrame, path: str) -> DataFrame:
    """Lines parsed once and written partitioned by kind; only quarantined ones keep their text.

    Later filters on the kind are then partition filters, instead of predicates that
    Catalyst would push into the scan as copies of the whole parse.
    """
    text = F.when(F.col("kind") == "quarantined", F.col("line"))
    return written(classify_vector_lines(lines).withColumn("line", text), path, "kind")


def run_vector_line_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> VectorIngest:
    """Parse LIBSVM lines once, write the labelled vectors partitioned by
    dataset and the quarantined lines with their reason."""
    tagged = _parsed_lines(lines, f"{out_dir}/parsed_lines")
    good = tagged.where(F.col("kind") == "example")
    widths = written(good.groupBy("dataset").agg(F.max("max_index").cast("int").alias("width")), f"{out_dir}/widths")
    # One row per dataset: the file-name prefixes bound it, so broadcasting is safe.
    examples = written(good.join(F.broadcast(widths), "dataset").select(*EXAMPLE_COLUMNS, "width"),
                       f"{out_dir}/examples", "dataset")
    quarantine = tagged.where(F.col("kind") == "quarantined").select(
        "file_name", "line_no", "line", "reason")
    return VectorIngest(examples=examples, quarantine=quarantine, widths=widths)


def vector_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sparse vectors of every valid line, with their dataset width."""
    lines = read_table(spark, data_dir, "vector_lines")
    return run_vector_line_ingest(spark, lines, run_dir(spark, "vector_line_ingest")).examples


def vector_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid LIBSVM lines with the reason each was rejected."""
    return parse_vector_lines(read_table(spark, data_dir, "vector_lines")).quarantine


def vector_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, each label's count, dictionary index and share."""
    ingest = run_vector_line_ingest(spark, read_table(spark, data_dir, "vector_lines"),
                                    run_dir(spark, "vector_label_index"))
    index = frequency_index(ingest.examples, "label", by=["dataset"], value_name="label",
                            index_name="label_index")
    total = F.sum("n").over(Window.partitionBy("dataset"))
    return index.select("dataset", "label", "n", "label_index",
                        (F.col("n") / total).alias("share"))


def vector_category_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical slots (at most 4 distinct values) of the binary vectors and
    the code of each of their values."""
    ingest = run_vector_line_ingest(spark, read_table(spark, data_dir, "vector_lines"),
                                    run_dir(spark, "vector_category_slots"))
    binary = ingest.examples.where(F.col("dataset") == BINARY)
    width = binary.agg(F.max("width")).first()[0] or 0
    return category_slots(binary, width)


# --- prepared examples ----------------------------------------------------------

def prepare_examples(spark: SparkSession, data_dir: str, dataset: str, out_dir: str,
                     train_pct: int = 70, seed: int = 1234) -> DataFrame:
    """Examples of one dataset with ``features`` (ML sparse vector), ``bucket``
    and ``in_train``, written under ``out_dir`` and read back.

    Only the lines of that dataset are parsed.  The written table is also the
    lineage cut training restarts from.
    """
    lines = read_table(spark, data_dir, "vector_lines").where(dataset_of(F.col("file_name")) == dataset)
    examples = _parsed_lines(lines, f"{out_dir}/parsed_lines").where("kind = 'example'")
    width = examples.agg(F.max("max_index")).first()[0] or 0
    examples = examples.withColumn("width", F.lit(width))
    split = keyed_split(examples, F.concat_ws(":", "file_name", F.col("line_no").cast("string")),
                        train_pct, seed)
    return materialize_ml_examples(spark, split, f"{out_dir}/ml_examples",
                                   keep=KEY + ["label", "bucket", "in_train"])


def _parts(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return examples.where(F.col("in_train")), examples.where(~F.col("in_train"))


# --- decision tree ----------------------------------------------------------------

@dataclass
class TreeHoldout:
    summary: DataFrame        # n_train, n_test, n_wrong, accuracy, test_error, majority_share
    nodes: DataFrame          # node table
    misclassified: DataFrame  # file_name, line_no, label, prediction
    scored: DataFrame         # test rows with prediction
    model: object


def run_tree_holdout(spark: SparkSession, examples: DataFrame, out_dir: str) -> TreeHoldout:
    train, test = _parts(examples)
    model = decision_tree().fit(train)
    scored = model.transform(test)
    predictions = written(scored.select(*KEY, "label", "prediction"), f"{out_dir}/predictions")
    return TreeHoldout(
        summary=holdout_summary(predictions, train.count()),
        nodes=written(tree_nodes(spark, model, f"{out_dir}/decision_tree"), f"{out_dir}/nodes"),
        misclassified=written(misclassified_rows(predictions), f"{out_dir}/misclassified"),
        scored=scored,
        model=model,
    )


def _tree_job(spark: SparkSession, data_dir: str) -> TreeHoldout:
    out = run_dir(spark, "binary_tree")
    return run_tree_holdout(spark, prepare_examples(spark, data_dir, BINARY, out), out)


def binary_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out test error of a gini decision tree of depth 5 (70/30 keyed split)."""
    return _tree_job(spark, data_dir).summary.select(
        "n_train", "n_test", "n_wrong", "test_error", "majority_share")


def tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the depth-5 decision tree, with training counts."""
    nodes = _tree_job(spark, data_dir).nodes
    return nodes.select("node_id", "parent_id", "depth", "is_leaf", "feature", "threshold",
                        "left_id", "right_id", F.col("raw_count").alias("n_train"),
                        "impurity", "prediction")


def tree_misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out binary vectors the decision tree classifies wrongly."""
    return _tree_job(spark, data_dir).misclassified


# --- indexed chains: forest and 10-round boosting ----------------------------------

@dataclass
class ChainHoldout:
    summary: DataFrame   # n_train, n_test, n_wrong, accuracy, test_error, majority_share
    decoded: DataFrame   # test rows: key, label, indexed_label, probability, prediction, predicted_label
    nodes: DataFrame     # node table of the fitted ensemble
    chain: PipelineModel
    chain_path: str


def fit_indexed_chain(examples: DataFrame, train: DataFrame, learner) -> PipelineModel:
    """Label indexer and categorical-slot indexer fitted on all examples, then
    ``learner`` and a label decoder fitted on the training rows."""
    labels = label_indexer("label", "indexed_label").fit(examples)
    slots = category_indexer("features", "indexed_features").fit(examples)
    learner = learner.setLabelCol("indexed_label").setFeaturesCol("indexed_features")
    decoder = label_decoder("prediction", "predicted_label", labels.labels)
    return Pipeline(stages=[labels, slots, learner, decoder]).fit(train)


def run_indexed_chain(spark: SparkSession, examples: DataFrame, out_dir: str,
                      learner) -> ChainHoldout:
    """Fit the indexed chain with ``learner``, save it and score the test rows."""
    train, test = _parts(examples)
    chain = fit_indexed_chain(examples, train, learner)
    chain_path = f"{out_dir}/chain"
    chain.write().save(chain_path)
    decoded = written(chain.transform(test).select(
        *KEY, "label", "indexed_label", vector_to_array("probability").alias("probability"),
        "prediction", "predicted_label"), f"{out_dir}/predictions")
    nodes = written(tree_nodes(spark, chain.stages[2], f"{out_dir}/ensemble"), f"{out_dir}/nodes")
    return ChainHoldout(
        summary=holdout_summary(decoded, train.count(), label="indexed_label"),
        decoded=decoded, nodes=nodes, chain=chain, chain_path=chain_path)


def _forest_job(spark: SparkSession, data_dir: str) -> ChainHoldout:
    out = run_dir(spark, "binary_forest")
    return run_indexed_chain(spark, prepare_examples(spark, data_dir, BINARY, out), out,
                             random_forest())


def _boosted_chain_job(spark: SparkSession, data_dir: str) -> ChainHoldout:
    out = run_dir(spark, "binary_boosted_chain")
    return run_indexed_chain(spark, prepare_examples(spark, data_dir, BINARY, out), out,
                             boosted_trees(max_iter=10))


_CHAIN_SUMMARY = ["n_train", "n_test", "accuracy", "test_error", "majority_share"]


def binary_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error of the indexed 10-tree random forest chain."""
    return _forest_job(spark, data_dir).summary.select(*_CHAIN_SUMMARY)


def forest_decoded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with the forest's class probabilities and decoded label."""
    return _forest_job(spark, data_dir).decoded


def forest_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the 10-tree forest with per-leaf class shares."""
    nodes = _forest_job(spark, data_dir).nodes
    leaf_probability = F.when(
        F.col("is_leaf"),
        F.transform("stats", lambda x: x / F.aggregate("stats", F.lit(0.0), lambda a, b: a + b)))
    return nodes.select("tree_id", "node_id", "parent_id", "depth", "is_leaf", "feature",
                        "threshold", "left_categories", "left_id", "right_id", "n_train",
                        "impurity", "prediction", leaf_probability.alias("leaf_probability"))


def binary_boosted_10_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error of the indexed 10-round boosted-tree chain."""
    return _boosted_chain_job(spark, data_dir).summary.select(*_CHAIN_SUMMARY)


def boosted_decoded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with the boosted chain's prediction decoded to the label."""
    return _boosted_chain_job(spark, data_dir).decoded.drop("probability")


_BOOSTED_NODE_COLUMNS = ["tree_id", "tree_weight", "node_id", "parent_id", "depth", "is_leaf",
                         "feature", "threshold", "left_categories", "left_id", "right_id",
                         "prediction"]


def boosted_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the 10 boosted trees with their weights."""
    return _boosted_chain_job(spark, data_dir).nodes.select(*_BOOSTED_NODE_COLUMNS)


# --- three-round boosting on raw labels ----------------------------------------------

@dataclass
class BoostedHoldout:
    summary: DataFrame
    nodes: DataFrame
    scored: DataFrame


def run_boosted_holdout(spark: SparkSession, examples: DataFrame, out_dir: str,
                        rounds: int = 3) -> BoostedHoldout:
    train, test = _parts(examples)
    model = boosted_trees(max_iter=rounds).fit(train)
    scored = model.transform(test)
    return BoostedHoldout(
        summary=holdout_summary(scored, train.count()),
        nodes=written(tree_nodes(spark, model, f"{out_dir}/boosted"), f"{out_dir}/nodes"),
        scored=scored)


def binary_boosted_3_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out test error of 3 rounds of boosted depth-5 trees."""
    out = run_dir(spark, "binary_boosted_3")
    job = run_boosted_holdout(spark, prepare_examples(spark, data_dir, BINARY, out), out)
    return job.summary.select("n_train", "n_test", "n_wrong", "test_error", "majority_share")


# --- multiclass perceptron -------------------------------------------------------------

@dataclass
class PerceptronHoldout:
    summary: DataFrame
    predictions: DataFrame  # key, label, prediction, probability


def run_perceptron_holdout(examples: DataFrame, hidden: tuple[int, ...] = (5, 4),
                           max_iter: int = 100) -> PerceptronHoldout:
    """Network layers: input width, ``hidden``, number of classes (labels 0..k-1)."""
    train, test = _parts(examples)
    top = examples.agg(F.max("label")).first()[0]
    width = examples.select(F.size(vector_to_array("features"))).first()[0]
    layers = [int(width), *hidden, int(top) + 1]
    model = multilayer_perceptron(layers, max_iter=max_iter).fit(train)
    scored = model.transform(test)
    return PerceptronHoldout(
        summary=holdout_summary(scored, train.count()),
        predictions=scored.select(*KEY, "label", "prediction",
                                  vector_to_array("probability").alias("probability")))


def _perceptron_job(spark: SparkSession, data_dir: str) -> PerceptronHoldout:
    out = run_dir(spark, "multiclass_perceptron")
    return run_perceptron_holdout(
        prepare_examples(spark, data_dir, MULTICLASS, out, train_pct=60))


def multiclass_perceptron_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a 4-5-4-3 perceptron on the multiclass vectors (60/40)."""
    return _perceptron_job(spark, data_dir).summary.select(
        "n_train", "n_test", "accuracy", "majority_share")


def multiclass_perceptron_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out multiclass vectors with the perceptron's class and probabilities."""
    return _perceptron_job(spark, data_dir).predictions


# --- naive Bayes ---------------------------------------------------------------------------

@dataclass
class NaiveBayesHoldout:
    summary: DataFrame   # n_train, n_test, n_wrong, accuracy, ...
    model_table: DataFrame  # label, n, log_prior, log_likelihood
    scores: DataFrame    # key, label, raw_prediction, probability, prediction


def run_naive_bayes_holdout(spark: SparkSession, examples: DataFrame, out_dir: str) -> NaiveBayesHoldout:
    train, test = _parts(examples)
    model = naive_bayes().fit(train)
    # The fitted parameters are the model itself (classes x width), already on
    # the driver; they become a table with one row per class.
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray().tolist()
    params = spark.createDataFrame(
        [(float(c), float(pi[c]), [float(x) for x in theta[c]]) for c in range(len(pi))],
        T.StructType([T.StructField("label", T.DoubleType()),
                      T.StructField("log_prior", T.DoubleType()),
                      T.StructField("log_likelihood", T.ArrayType(T.DoubleType()))]))
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    unknown = counts.join(params, "label", "left_anti").first()
    if unknown:
        raise ValueError(f"labels must be 0 to {len(pi) - 1} without gaps, found {unknown.label}: index them first")
    model_table = written(params.join(counts, "label").select(
        "label", "n", "log_prior", "log_likelihood"), f"{out_dir}/model")
    scores = written(model.transform(test).select(
        *KEY, "label", vector_to_array("rawPrediction").alias("raw_prediction"),
        vector_to_array("probability").alias("probability"), "prediction"), f"{out_dir}/scores")
    return NaiveBayesHoldout(summary=holdout_summary(scores, train.count()),
                             model_table=model_table, scores=scores)


def _naive_bayes_job(spark: SparkSession, data_dir: str) -> NaiveBayesHoldout:
    out = run_dir(spark, "binary_naive_bayes")
    return run_naive_bayes_holdout(spark, prepare_examples(spark, data_dir, BINARY, out), out)


def binary_naive_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of multinomial naive Bayes on the binary vectors."""
    return _naive_bayes_job(spark, data_dir).summary.select("n_train", "n_test", "accuracy")


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted naive Bayes parameters, one row per training label."""
    return _naive_bayes_job(spark, data_dir).model_table


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with naive Bayes raw scores, probabilities and prediction."""
    return _naive_bayes_job(spark, data_dir).scores


# --- linear SVM ------------------------------------------------------------------------------

def svm_weights_table(spark: SparkSession, model) -> DataFrame:
    """``feature, weight`` rows: one per coefficient, and -1 for the intercept."""
    coefficients = model.coefficients.toArray().tolist()
    rows = [(i, float(w)) for i, w in enumerate(coefficients)] + [(-1, float(model.intercept))]
    return spark.createDataFrame(rows, "feature int, weight double")


def binary_svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercept of a linear SVM (10 iterations, penalty 0.1)
    trained on every binary vector."""
    out = run_dir(spark, "binary_svm")
    examples = prepare_examples(spark, data_dir, BINARY, out)
    model = linear_svm(max_iter=10, reg_param=0.1).fit(examples)
    return svm_weights_table(spark, model)


# --- all six learners on one split -------------------------------------------------------------

def learner_comparison(spark: SparkSession, data_dir: str, parallelism: int = 3) -> DataFrame:
    """Held-out accuracy of the six classifier configurations on one keyed split
    of the binary vectors; every learner reads the same prepared examples.

    The six fits are independent, so up to ``parallelism`` of them run at once
    (as ``CrossValidator(parallelism=...)`` does): on a cluster that one fit
    does not fill, their jobs overlap.  Seeds are fixed, so results do not
    depend on the order in which fits finish.
    """
    out = run_dir(spark, "learner_comparison")
    examples = prepare_examples(spark, data_dir, BINARY, out)
    train, test = _parts(examples)
    runs = {
        "decision_tree": lambda: run_tree_holdout(spark, examples, f"{out}/tree").summary,
        "random_forest": lambda: run_indexed_chain(spark, examples, f"{out}/forest",
                                                   random_forest()).summary,
        "boosted_3": lambda: run_boosted_holdout(spark, examples, f"{out}/boosted_3").summary,
        "boosted_10": lambda: run_indexed_chain(spark, examples, f"{out}/boosted_10",
                                                boosted_trees(max_iter=10)).summary,
        "linear_svm": lambda: holdout_summary(
            linear_svm(max_iter=10, reg_param=0.1).fit(train).transform(test), 0),
        "naive_bayes": lambda: run_naive_bayes_holdout(spark, examples, f"{out}/naive_bayes").summary,
    }
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(run) for name, run in runs.items()}
        summaries = {name: future.result() for name, future in futures.items()}
    out_df = None
    for name, summary in summaries.items():
        row = summary.select(F.lit(name).alias("learner"), "n_test", "accuracy", "test_error")
        out_df = row if out_df is None else out_df.unionByName(row)
    return out_df


# --- result SQL ----------------------------------------------------------------------

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ENTRY = r"^[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Valid LIBSVM lines parsed in SQL (DuckDB dialect), one row per example.
VECTOR_EXAMPLES_SQL = rf"""
vector_src AS (
  SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t,
         CASE WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'binary-') THEN 'binary'
              WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'multiclass-')
                THEN 'multiclass' END AS dataset
  FROM vector_lines),
vector_tokens AS (
  SELECT *, regexp_split_to_array(t, '[ \t]+') AS tok FROM vector_src
  WHERE t <> '' AND NOT starts_with(t, '#')),
vector_parts AS (
  SELECT dataset, file_name, line_no, tok[1] AS label_text,
         list_transform(tok[2:], lambda e: TRY_CAST(split_part(e, ':', 1) AS INTEGER)) AS idx,
         list_transform(tok[2:], lambda e: TRY_CAST(split_part(e, ':', 2) AS DOUBLE)) AS vals,
         coalesce(list_bool_and(list_transform(tok[2:], lambda e: regexp_matches(e, '{_ENTRY}'))),
                  true) AS entries_ok
  FROM vector_tokens),
vector_valid AS (
  SELECT * FROM vector_parts
  WHERE dataset IS NOT NULL AND regexp_matches(label_text, '{_NUMBER}') AND entries_ok
    AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1)), true)
    AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)),
vector_examples AS (
  SELECT dataset, file_name, line_no, CAST(label_text AS DOUBLE) AS label,
         list_transform(list_filter(idx, lambda x, i: vals[i] <> 0),
                        lambda x: CAST(x - 1 AS INTEGER)) AS indices,
         list_filter(vals, lambda v: v <> 0) AS "values",
         CAST(max(coalesce(list_max(idx), 0)) OVER (PARTITION BY dataset) AS INTEGER) AS width
  FROM vector_valid)
"""

VECTOR_LINE_INGEST_SQL = f"WITH {VECTOR_EXAMPLES_SQL} SELECT * FROM vector_examples"

#: Rejected LIBSVM lines and the first rule each breaks.
VECTOR_LINE_QUARANTINE_SQL = f"""WITH {VECTOR_EXAMPLES_SQL},
checked AS (
  SELECT p.*, v.line,
         coalesce(list_bool_and(list_transform(p.idx, lambda i: i IS NOT NULL)), true) AS idx_ok
  FROM vector_parts p JOIN vector_lines v USING (file_name, line_no))
SELECT file_name, line_no, line,
       CASE WHEN dataset IS NULL THEN 'unknown_dataset'
            WHEN NOT regexp_matches(label_text, '{_NUMBER}') THEN 'bad_label'
            WHEN NOT entries_ok OR NOT idx_ok THEN 'bad_entry'
            WHEN list_min(idx) < 1 THEN 'index_zero'
            ELSE 'not_ascending' END AS reason
FROM checked
WHERE NOT (dataset IS NOT NULL AND regexp_matches(label_text, '{_NUMBER}') AND entries_ok
           AND idx_ok AND coalesce(list_min(idx), 1) >= 1
           AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx))"""

#: Categorical slots of the binary vectors (at most 4 distinct values, absent = 0)
#: and the code of each value: 0 first, then ascending.
VECTOR_CATEGORY_SLOTS_SQL = f"""WITH {VECTOR_EXAMPLES_SQL},
bin AS (SELECT * FROM vector_examples WHERE dataset = 'binary'),
totals AS (SELECT count(*) AS n_examples, max(width) AS width FROM bin),
entries AS (SELECT unnest(indices) AS slot, unnest("values") AS value FROM bin),
per_value AS (SELECT slot, value, count(*) AS n FROM entries GROUP BY slot, value),
per_slot AS (SELECT slot, count(*) AS nz_values, sum(n) AS nz_rows FROM per_value GROUP BY slot),
all_slots AS (SELECT unnest(range(0, coalesce((SELECT width FROM totals), 0))) AS slot),
slots AS (
  SELECT a.slot,
         (SELECT n_examples FROM totals) - coalesce(p.nz_rows, 0) > 0 AS has_zero,
         coalesce(p.nz_values, 0)
           + CASE WHEN (SELECT n_examples FROM totals) - coalesce(p.nz_rows, 0) > 0
                  THEN 1 ELSE 0 END AS n_values
  FROM all_slots a LEFT JOIN per_slot p ON p.slot = a.slot),
vals AS (
  SELECT v.slot, v.value, s.n_values FROM per_value v JOIN slots s ON s.slot = v.slot
  WHERE s.n_values <= 4
  UNION ALL
  SELECT slot, 0.0 AS value, n_values FROM slots WHERE n_values <= 4 AND has_zero)
SELECT CAST(slot AS INTEGER) AS slot, value, CAST(n_values AS INTEGER) AS n_values,
       CAST(row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1 AS INTEGER)
         AS code
FROM vals"""

VECTOR_LINE_STREAM_INGEST_SQL = f"""WITH {VECTOR_EXAMPLES_SQL}
SELECT dataset, file_name, line_no, label, indices, "values" FROM vector_examples"""

VECTOR_LABEL_INDEX_SQL = f"""WITH {VECTOR_EXAMPLES_SQL},
counts AS (SELECT dataset, label, count(*) AS n FROM vector_examples GROUP BY 1, 2)
SELECT dataset, label, n,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY n DESC, CAST(label AS VARCHAR)) - 1
            AS DOUBLE) AS label_index,
       n / sum(n) OVER (PARTITION BY dataset) AS share
FROM counts"""

#: Multinomial naive Bayes with smoothing 1 on the keyed 70% of the binary
#: examples, scored on the rest: exact held-out accuracy.
BINARY_NAIVE_BAYES_HOLDOUT_SQL = f"""WITH {VECTOR_EXAMPLES_SQL},
bin_examples AS (
  SELECT *, CAST('0x' || substr(md5('1234:' || file_name || ':' || CAST(line_no AS VARCHAR)),
                                1, 8) AS BIGINT) % 100 AS bucket
  FROM vector_examples WHERE dataset = 'binary'),
nb_train AS (SELECT * FROM bin_examples WHERE bucket < 70),
nb_test AS (SELECT * FROM bin_examples WHERE bucket >= 70),
dims AS (SELECT (SELECT count(*) FROM nb_train) AS n_train,
                (SELECT count(DISTINCT label) FROM nb_train) AS k,
                (SELECT max(width) FROM bin_examples) AS d),
priors AS (SELECT label, count(*) AS n_c FROM nb_train GROUP BY label),
entries AS (SELECT label, unnest(indices) AS j, unnest("values") AS v FROM nb_train),
feature_sums AS (SELECT label, j, sum(v) AS s_cj FROM entries GROUP BY label, j),
label_sums AS (SELECT p.label, coalesce(sum(f.s_cj), 0) AS s_c
               FROM priors p LEFT JOIN feature_sums f USING (label) GROUP BY p.label),
model AS (SELECT p.label, ln((p.n_c + 1.0) / (dims.n_train + dims.k)) AS log_prior,
                 l.s_c + dims.d AS denom
          FROM priors p JOIN label_sums l USING (label) JOIN dims ON true),
test_entries AS (SELECT file_name, line_no, unnest(indices) AS j, unnest("values") AS v FROM nb_test),
scores AS (
  SELECT t.file_name, t.line_no, t.label AS truth, m.label,
         m.log_prior + coalesce(sum(e.v * ln((coalesce(f.s_cj, 0) + 1.0) / m.denom)), 0) AS raw
  FROM nb_test t JOIN model m ON true
  LEFT JOIN test_entries e ON e.file_name = t.file_name AND e.line_no = t.line_no
  LEFT JOIN feature_sums f ON f.label = m.label AND f.j = e.j
  GROUP BY t.file_name, t.line_no, t.label, m.label, m.log_prior),
predicted AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY raw DESC, label) AS rn
  FROM scores)
SELECT (SELECT n_train FROM dims) AS n_train,
       (SELECT count(*) FROM nb_test) AS n_test,
       avg(CASE WHEN label = truth THEN 1.0 ELSE 0.0 END) AS accuracy
FROM predicted WHERE rn = 1"""
