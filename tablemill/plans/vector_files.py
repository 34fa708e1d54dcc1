"""Train a random forest on a folder of LIBSVM files, and score other files with it later."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.learners import random_forest, scoring_chain
from tablemill.plans.vectors import fit_indexed_chain
from tablemill.sources.files import read_text_lines
from tablemill.sources.libsvm_lines import classify_vector_lines, materialize_ml_examples
from tablemill.sources.tables import written

PREDICTIONS = "file_name string, label double, predicted_label double"


@dataclass
class FileExamples:
    examples: DataFrame     # file_name, label, indices, values, max_index
    quarantine: DataFrame   # file_name, line, reason


def read_vector_files(spark: SparkSession, folder: str, out_dir: str) -> FileExamples:
    """Parse every LIBSVM file in ``folder``, whatever its name; invalid lines are written with their reason."""
    parsed = written(classify_vector_lines(read_text_lines(spark, folder), "files"), f"{out_dir}/parsed_lines", "kind")
    return FileExamples(
        examples=parsed.where("kind = 'example'").select("file_name", "label", "indices", "values", "max_index"),
        quarantine=written(parsed.where("kind = 'quarantined'").select("file_name", "line", "reason"),
                           f"{out_dir}/quarantine"))


def train_on_files(spark: SparkSession, folder: str, out_dir: str, learner=None) -> str | None:
    """Fit the indexed chain on all valid lines, save it and return its path; None without such lines.

    The vectors are as wide as the highest index in these files.
    """
    examples = read_vector_files(spark, folder, out_dir).examples
    width = examples.agg(F.max("max_index")).first()[0]
    if width is None:
        return None
    train = materialize_ml_examples(spark, examples.withColumn("width", F.lit(width)), f"{out_dir}/ml_examples",
                                    keep=["file_name", "label"])
    chain_path = f"{out_dir}/chain"
    fit_indexed_chain(train, train, learner or random_forest()).write().save(chain_path)
    return chain_path


def score_files(spark: SparkSession, folder: str, chain_path: str, out_dir: str) -> DataFrame:
    """Predicted label of every valid line: ``file_name, label, predicted_label``, written.

    Entries beyond the width that the chain was fitted with are ignored.  Labels and feature values that
    it has not seen do not matter: every line gets a prediction.
    """
    chain = scoring_chain(chain_path)
    width = chain.stages[0].numFeatures
    examples = read_vector_files(spark, folder, out_dir).examples.withColumn("width", F.lit(width))
    # Indices ascend, so those within the width come first.
    within = F.size(F.filter("indices", lambda index: index < width))
    for name in ("values", "indices"):
        examples = examples.withColumn(name, F.slice(name, F.lit(1), within))
    vectors = materialize_ml_examples(spark, examples, f"{out_dir}/ml_examples", keep=["file_name", "label"])
    return written(chain.transform(vectors).select(
        "file_name", "label", F.col("predicted_label").cast("double").alias("predicted_label")), f"{out_dir}/predictions")


def train_and_score(spark: SparkSession, training_folder: str, scoring_folder: str, out_dir: str) -> DataFrame:
    """Lines of the scoring files per label and predicted label, with a forest fitted on the training files."""
    chain_path = train_on_files(spark, training_folder, f"{out_dir}/training")
    if chain_path:
        scored = score_files(spark, scoring_folder, chain_path, f"{out_dir}/scoring")
    elif read_vector_files(spark, scoring_folder, f"{out_dir}/scoring").examples.isEmpty():
        scored = spark.createDataFrame([], PREDICTIONS)
    else:
        raise ValueError(f"no valid line to train on in {training_folder}")
    return scored.groupBy("label", "predicted_label").agg(F.count("*").alias("n_rows"))
