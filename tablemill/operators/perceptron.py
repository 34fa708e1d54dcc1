"""Fitting a perceptron on many rows.

The network, its starting weights, the loss and the L-BFGS steps are those of ``pyspark.ml``'s
``MultilayerPerceptronClassifier``.  Its passes over the rows spend most of their time on overhead for each
small block, so here each task computes its part of a pass with numpy, on thousands of rows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.learners import FITTED_ROWS

#: Rows whose layers are computed together; they stay in a core's cache.
ROWS_TOGETHER = 4096
#: Earlier steps that L-BFGS learns the curvature from, and values among which it looks for progress.
STEPS_KEPT, VALUES_KEPT = 10, 20
LEAST_DROP, MOST_SLOPE = 1e-4, 0.9


class SearchFailed(Exception):
    """No step along a direction makes enough progress."""


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows, one input after the other and the label last."""
    for batch in batches:
        if batch.num_rows:
            inputs = batch.column("inputs").flatten().to_numpy().reshape(batch.num_rows, -1)
            block = np.vstack([inputs.T, batch.column("label").to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], names=["block"])


def _layers(sizes: list[int], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and offsets of each layer."""
    found, at = [], 0
    for n_in, n_out in zip(sizes[:-1], sizes[1:]):
        matrix, at = weights[at:at + n_in * n_out].reshape(n_in, n_out).T, at + n_in * n_out
        found.append((np.ascontiguousarray(matrix), weights[at:at + n_out, None]))
        at += n_out
    return found


def loss_and_slope(sizes: list[int], weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Sums over the rows: the slope by each weight, then the cross entropy."""
    layers, outputs = _layers(sizes, weights), [inputs]
    with np.errstate(over="ignore"):
        for matrix, offsets in layers[:-1]:
            # In place: new arrays for every step would take longer than the sums.
            out = matrix @ outputs[-1]
            out += offsets
            np.exp(np.negative(out, out=out), out=out)
            out += 1
            outputs.append(np.divide(1, out, out=out))
    matrix, offsets = layers[-1]
    last = matrix @ outputs[-1]
    last += offsets
    last -= last.max(0)
    delta = np.exp(last)
    total = delta.sum(0)
    rows = np.arange(len(labels))
    loss = np.log(total).sum() - last[labels, rows].sum()
    delta /= total
    delta[labels, rows] -= 1
    slopes = []
    for k in range(len(layers) - 1, -1, -1):
        slopes.append(np.concatenate([(outputs[k] @ delta.T).ravel(), delta.sum(1)]))
        if k:
            delta = layers[k][0].T @ delta
            delta *= outputs[k]
            delta *= np.subtract(1, outputs[k], out=outputs[k])
    return np.concatenate([*slopes[::-1], [loss]])


def _pass(sizes: list[int], weights: np.ndarray) -> Callable[[Iterator[bytes]], Iterator[np.ndarray]]:
    """A task's sums of one pass, and its number of rows."""
    def run(blocks: Iterator[bytes]) -> Iterator[np.ndarray]:
        total = np.zeros(len(weights) + 2)
        for block in blocks:
            rows = np.frombuffer(block).reshape(sizes[0] + 1, -1)
            for at in range(0, rows.shape[1], ROWS_TOGETHER):
                some = rows[:, at:at + ROWS_TOGETHER]
                total[:-1] += loss_and_slope(sizes, weights, some[:-1], some[-1].astype(int))
            total[-1] += rows.shape[1]
        yield total
    return run


def _direction(slope: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill, by the curvature that the latest steps and their changes of slope show."""
    found, shares = slope.copy(), []
    for step, change in reversed(steps):
        shares.append(step @ found / (step @ change))
        found -= shares[-1] * change
    if steps:
        step, change = steps[-1]
        if not step @ change >= 0:
            raise SearchFailed
        found *= step @ change / (change @ change)
    for (step, change), share in zip(steps, reversed(shares)):
        found += (share - change @ found / (step @ change)) * step
    return -found


def _between(a: tuple, b: tuple) -> float:
    """Where a cubic through two places (length, value, slope) is least, not too near to either."""
    (t, value, slope), (other, other_value, other_slope) = sorted((a, b), key=lambda place: place[0])
    d1 = slope + other_slope - 3 * (value - other_value) / (t - other)
    d2 = np.sqrt(max(d1 * d1 - slope * other_slope, 0))
    least = other - (other - t) * (other_slope + d2 - d1) / (other_slope - slope + 2 * d2)
    return float(np.clip(least, t + 0.1 * (other - t), t + 0.9 * (other - t)))


def _step_length(along: Callable[[float], tuple], start: tuple, length: float) -> float:
    """A length that meets the strong Wolfe conditions; places are (length, value, slope)."""
    _, value, slope = low = start
    if not slope <= 0:
        raise SearchFailed
    high = None
    for k in range(10):
        place = along(length)
        if not np.isfinite(place[1]):
            length /= 2
            continue
        if place[1] > value + LEAST_DROP * length * slope or (k and place[1] >= low[1]):
            high = place
            break
        if abs(place[2]) <= MOST_SLOPE * abs(slope):
            return length
        if place[2] >= 0:
            low, high = place, low
            break
        low, length = place, length * 1.5
    for _ in range(10 if high else 0):
        place = along(_between(low, high))
        if place[1] > value + LEAST_DROP * place[0] * slope or place[1] >= low[1]:
            high = place
            continue
        if abs(place[2]) <= MOST_SLOPE * abs(slope):
            return place[0]
        if place[2] * (high[0] - low[0]) >= 0:
            high = low
        low = place
    raise SearchFailed


def minimise(function: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int,
             tol: float) -> np.ndarray:
    """L-BFGS from ``x``; ``function`` returns a value and its slope."""
    value, slope = function(x)
    first, values, steps, failed, done = value, [np.inf], [], False, 0
    while done < max_iter and np.linalg.norm(slope) > max(tol * value, 1e-8):
        try:
            way, seen = _direction(slope, steps), {}

            def along(length: float) -> tuple:
                seen[length] = function(x + length * way)
                return length, seen[length][0], seen[length][1] @ way

            length = _step_length(along, (0.0, value, slope @ way), 1.0 if done else 1 / np.linalg.norm(way))
            if length * np.linalg.norm(slope) < 1e-10:
                raise SearchFailed
        except SearchFailed:
            # Once more without what earlier steps showed.
            if failed:
                break
            failed, steps = True, []
            continue
        value, new_slope = seen[length]
        steps = [*steps, (length * way, new_slope - slope)][-STEPS_KEPT:]
        x, slope, failed, done = x + length * way, new_slope, False, done + 1
        values = [*values, value][-VALUES_KEPT:]
        if abs(value - max(values)) <= tol * first:
            break
    return x


def fit_perceptron(network: MultilayerPerceptronClassifier, rows: DataFrame,
                   n_rows: int) -> MultilayerPerceptronClassificationModel:
    """The model that ``network`` stands for, fitted on all ``rows``.

    The classifier's own passes over few rows start faster, so such tables are left to it.
    """
    if n_rows <= FITTED_ROWS:
        return network.fit(rows)
    sizes, spark = list(network.getLayers()), rows.sparkSession
    # Without any iteration the classifier returns the weights that it starts from.
    wrapper = network.copy({network.maxIter: 0})
    one = spark.createDataFrame([(Vectors.dense([0.0] * sizes[0]), 0.0)],
                                [network.getFeaturesCol(), network.getLabelCol()])
    start = wrapper.fit(one).weights.toArray()
    blocks = rows.select(vector_to_array(network.getFeaturesCol()).alias("inputs"),
                         F.col(network.getLabelCol()).cast("double").alias("label")).mapInArrow(
        _packed, "block binary").coalesce(spark.sparkContext.defaultParallelism)
    # Every pass reads all blocks again.  Kept as bytes, they reach the tasks without a conversion from columns.
    blocks = blocks.rdd.map(lambda row: bytes(row.block)).persist(StorageLevel.MEMORY_AND_DISK)

    def mean(weights: np.ndarray) -> tuple[float, np.ndarray]:
        total = sum(blocks.mapPartitions(_pass(sizes, weights)).collect())
        return total[-2] / total[-1], total[:-2] / total[-1]

    try:
        weights = minimise(mean, start, network.getMaxIter(), network.getTol())
    finally:
        blocks.unpersist()
    model = wrapper.setInitialWeights(Vectors.dense(weights)).fit(one)
    return model._set(maxIter=network.getMaxIter())
