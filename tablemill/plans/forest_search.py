"""Choose the depth and size of a random forest by cross-validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.features import category_indexer, label_indexer
from tablemill.operators.learners import random_forest
from tablemill.plans.vectors import BINARY, prepare_examples, run_indexed_chain
from tablemill.session import run_dir
from tablemill.sources.tables import written

RESULT = "max_depth int, num_trees int, cv_accuracy double, chosen boolean, test_accuracy double"


def run_forest_search(spark: SparkSession, examples: DataFrame, out_dir: str, depths=(3, 5, 8), sizes=(10, 20),
                      folds: int = 3, parallelism: int = 3) -> DataFrame:
    """Mean accuracy over the folds for each depth and number of trees, and the test accuracy of the best.

    The training rows fall into folds by their bucket, so folds do not depend on the order of rows.  Labels and
    categorical slots are indexed once and written with the fold; each forest reads that table.  Of equally good
    forests the shallower one is chosen, then the smaller one.  Its chain, fitted on all training
    rows, is kept under ``out_dir``.  Test rows are scored once, after the choice.
    """
    pairings = list(product(depths, sizes))
    if examples.isEmpty():
        return spark.createDataFrame([(*each, None, each == pairings[0], None) for each in pairings], RESULT)
    indexed = category_indexer("features", "indexed_features").fit(examples).transform(
        label_indexer("label", "indexed_label").fit(examples).transform(examples.where("in_train")))
    rows = written(indexed.select("indexed_label", "indexed_features", (F.col("bucket") % folds).alias("fold")),
                   f"{out_dir}/folds")

    def fold_accuracy(depth: int, size: int, fold: int) -> float | None:
        forest = random_forest("indexed_label", "indexed_features", num_trees=size, max_depth=depth)
        scored = forest.fit(rows.where(F.col("fold") != fold)).transform(rows.where(F.col("fold") == fold))
        return scored.agg(F.avg((F.col("prediction") == F.col("indexed_label")).cast("double"))).first()[0]

    tasks = [(*pairing, fold) for pairing in pairings for fold in range(folds)]
    with ThreadPoolExecutor(max(1, parallelism)) as pool:
        accuracy = dict(zip(tasks, pool.map(lambda task: fold_accuracy(*task), tasks)))
    mean = {pairing: fmean(value for fold in range(folds) if (value := accuracy[*pairing, fold]) is not None)
            for pairing in pairings}
    best = min(pairings, key=lambda pairing: (-mean[pairing], pairing))
    chosen = run_indexed_chain(spark, examples, f"{out_dir}/chosen", random_forest(max_depth=best[0], num_trees=best[1]))
    test_accuracy = chosen.summary.first()["accuracy"]
    return spark.createDataFrame([(*each, mean[each], each == best, test_accuracy if each == best else None)
                                  for each in pairings], RESULT)


def forest_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of six forests on the binary vectors, and the test accuracy of the chosen one."""
    out = run_dir(spark, "forest_parameter_search")
    return run_forest_search(spark, prepare_examples(spark, data_dir, BINARY, out), out)
