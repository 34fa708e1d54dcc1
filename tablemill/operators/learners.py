"""The classifier configurations the jobs train, as ``pyspark.ml`` estimators.

Defaults are the settings the analyses use; every one can be overridden.
All of them train with MLlib's distributed algorithms: tree learners bin the
features once and aggregate split statistics per node group, the perceptron
and the SVM aggregate gradients per iteration, and naive Bayes is one
aggregation per label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

DEFAULT_SEED = 1234
#: Most rows in one partition of a table that a learner passes over many times, give or take chance.
FITTED_ROWS = 250_000


def dealt_for_fitting(rows: DataFrame, n_rows: int, key: str) -> DataFrame:
    """``rows`` in even partitions of :data:`FITTED_ROWS` or less, dealt by a hash of ``key``.

    Files compress well, so a task that reads some megabytes of them may have to keep a gigabyte of vectors, and
    few tasks share the work of every pass.  The partitions fill whole rounds of the cluster's cores.  A table that
    fits one partition stays as it is.
    """
    if n_rows <= FITTED_ROWS:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * -(-n_rows // (FITTED_ROWS * cores)), key).sortWithinPartitions(key)


def scoring_chain(chain_path: str) -> PipelineModel:
    """A saved chain without its label indexer, which comes first: scoring needs no label."""
    return PipelineModel(stages=PipelineModel.load(chain_path).stages[1:])


def decision_tree(label_col: str = "label", features_col: str = "features",
                  max_depth: int = 5, max_bins: int = 32, impurity: str = "gini",
                  seed: int = DEFAULT_SEED, checkpoint_interval: int = 10) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol=label_col, featuresCol=features_col,
                                  maxDepth=max_depth, maxBins=max_bins, impurity=impurity,
                                  seed=seed, checkpointInterval=checkpoint_interval)


def random_forest(label_col: str = "label", features_col: str = "features",
                  num_trees: int = 10, max_depth: int = 5, max_bins: int = 32,
                  impurity: str = "gini", feature_subset: str = "auto",
                  seed: int = DEFAULT_SEED, checkpoint_interval: int = 10) -> RandomForestClassifier:
    """Bootstrapped trees; ``auto`` considers sqrt(#features) per split."""
    return RandomForestClassifier(labelCol=label_col, featuresCol=features_col,
                                  numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                                  impurity=impurity, featureSubsetStrategy=feature_subset,
                                  bootstrap=True, seed=seed,
                                  checkpointInterval=checkpoint_interval)


def boosted_trees(label_col: str = "label", features_col: str = "features",
                  max_iter: int = 10, max_depth: int = 5, step_size: float = 0.1,
                  max_bins: int = 32, feature_subset: str = "auto",
                  seed: int = DEFAULT_SEED, checkpoint_interval: int = 10) -> GBTClassifier:
    """Gradient-boosted trees with log loss; binary labels 0/1 only."""
    return GBTClassifier(labelCol=label_col, featuresCol=features_col, lossType="logistic",
                         maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
                         maxBins=max_bins, featureSubsetStrategy=feature_subset, seed=seed,
                         checkpointInterval=checkpoint_interval)


def multilayer_perceptron(layers: Sequence[int], label_col: str = "label",
                          features_col: str = "features", block_size: int = 128,
                          max_iter: int = 100, tol: float = 1e-6,
                          seed: int = DEFAULT_SEED) -> MultilayerPerceptronClassifier:
    """Feed-forward network: sigmoid hidden layers, softmax output, L-BFGS."""
    return MultilayerPerceptronClassifier(labelCol=label_col, featuresCol=features_col,
                                          layers=list(layers), blockSize=block_size,
                                          maxIter=max_iter, tol=tol, seed=seed)


def linear_svm(label_col: str = "label", features_col: str = "features",
               max_iter: int = 100, reg_param: float = 0.0, standardization: bool = True,
               fit_intercept: bool = True) -> LinearSVC:
    """Hinge-loss linear classifier with L2 penalty; binary labels 0/1 only.
    Coefficients are reported on the original feature scale."""
    return LinearSVC(labelCol=label_col, featuresCol=features_col, maxIter=max_iter,
                     regParam=reg_param, standardization=standardization,
                     fitIntercept=fit_intercept)


def naive_bayes(label_col: str = "label", features_col: str = "features",
                smoothing: float = 1.0, model_type: str = "multinomial") -> NaiveBayes:
    """Multinomial naive Bayes; features must be non-negative."""
    return NaiveBayes(labelCol=label_col, featuresCol=features_col, smoothing=smoothing,
                      modelType=model_type)
