"""Logistic regression by maximum likelihood, with the standard errors of its coefficients."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 50
#: Below this smallest eigenvalue (of the information scaled to a unit diagonal) no estimate is unique.
SINGULAR_BELOW = 1e-10


def fit_logistic(rows: DataFrame, outcome: str, inputs: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients (intercept first, then ``inputs``) and their covariance, without any penalty.

    ``outcome`` is 0 or 1, and no column holds nulls.  None is returned where no unique finite estimate
    exists: without rows, with inputs that determine each other, or where inputs separate the outcomes.
    Each of Newton's steps is one aggregation of ``rows``, so pass a stored table.
    """
    ranges = rows.agg(*[function(F.col(name).cast("double")).alias(f"{kind}_{name}") for name in inputs
                        for kind, function in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    means, spreads = (np.array([ranges[f"{kind}_{name}"] for name in inputs], float) for kind in ("mean", "spread"))
    if not np.all(np.isfinite(means) & (spreads > 0)):
        return None
    # Inputs of like size keep the equations well conditioned; the result is scaled back.
    columns = [F.lit(1.0)] + [(F.col(name) - float(mean)) / float(spread)
                              for name, mean, spread in zip(inputs, means, spreads)]
    size = len(columns)
    scaled = rows.select(F.col(outcome).cast("double").alias("y"), *[x.alias(f"x{k}") for k, x in enumerate(columns)])
    upper = np.triu_indices(size)

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        level = sum(F.col(f"x{k}") * float(weight) for k, weight in enumerate(weights))
        chance = 1 / (1 + F.exp(-F.col("level")))
        total = scaled.withColumn("level", level).withColumn("chance", chance).agg(
            F.sum(F.col("y") * F.col("level") - F.greatest("level", F.lit(0.0)) - F.log1p(F.exp(-F.abs("level")))),
            *[F.sum((F.col("y") - F.col("chance")) * F.col(f"x{k}")) for k in range(size)],
            *[F.sum(F.col("chance") * (1 - F.col("chance")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in zip(*upper)])
        values = np.array(total.first(), float)
        information = np.zeros((size, size))
        information[upper] = values[1 + size:]
        return values[0], values[1:1 + size], information + np.triu(information, 1).T

    weights, step, best = np.zeros(size), np.zeros(size), -np.inf
    for _ in range(MOST_STEPS):
        likelihood, slope, information = sums(weights + step)
        if likelihood < best - 1e-9 * abs(best):
            step = step / 2
            continue
        weights, best = weights + step, likelihood
        diagonal = np.sqrt(np.diag(information))
        if not diagonal.min() > 0 or np.linalg.eigvalsh(information / np.outer(diagonal, diagonal))[0] < SINGULAR_BELOW:
            return None
        step = np.linalg.solve(information, slope)
        if np.abs(step).max() < 1e-9:
            back = np.diag(np.append(1.0, 1 / spreads))
            back[0, 1:] = -means / spreads
            return back @ weights, back @ np.linalg.inv(information) @ back.T
    return None
