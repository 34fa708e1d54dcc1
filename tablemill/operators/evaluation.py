"""Held-out evaluation in one pass over the scored rows.

Accuracy, error and the majority-class share come from a single grouped
aggregation by label (one small record per label and task is shuffled),
followed by a one-row rollup of that tiny result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holdout_summary(scored: DataFrame, n_train: int, label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """``n_train, n_test, n_wrong, accuracy, test_error, majority_share``.

    ``accuracy`` and ``test_error`` are shares of test rows predicted right and
    wrong (null without test rows); ``majority_share`` is the share of the most
    frequent test label.
    """
    per_label = scored.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) != F.col(prediction)).alias("wrong"))
    totals = per_label.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(F.sum("wrong"), F.lit(0)).cast("bigint").alias("n_wrong"),
        F.max("n").alias("_largest"))
    return totals.select(
        F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "n_wrong",
        (F.lit(1.0) - F.try_divide(F.col("n_wrong").cast("double"), F.col("n_test")))
        .alias("accuracy"),
        F.try_divide(F.col("n_wrong").cast("double"), F.col("n_test")).alias("test_error"),
        F.try_divide(F.col("_largest").cast("double"), F.col("n_test")).alias("majority_share"))
