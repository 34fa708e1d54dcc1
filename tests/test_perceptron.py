"""Fitting a perceptron with numpy passes follows the classifier of ``pyspark.ml``."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.ml.linalg import Vectors

from tablemill.operators import perceptron
from tablemill.operators.learners import multilayer_perceptron


def test_many_rows_are_fitted_like_few(spark, monkeypatch):
    draw = np.random.default_rng(3)
    labels = draw.integers(0, 3, 1280)
    inputs = draw.normal(size=(1280, 4)) + labels[:, None] * [1.5, 0, -1, 2]
    rows = spark.createDataFrame([(Vectors.dense(x), float(y)) for x, y in zip(inputs.tolist(), labels)],
                                 ["features", "label"]).coalesce(1).cache()
    network = multilayer_perceptron([4, 5, 4, 3], max_iter=8)
    expected = network.fit(rows)
    monkeypatch.setattr(perceptron, "FITTED_ROWS", 0)
    monkeypatch.setattr(type(network), "fit", _only_single_rows(type(network).fit))
    found = perceptron.fit_perceptron(network, rows, 1280)
    assert np.allclose(found.weights.toArray(), expected.weights.toArray(), atol=1e-6)
    assert found.getMaxIter() == 8


def _only_single_rows(fit):
    """The classifier itself makes no pass over the table."""
    def run(self, rows):
        assert rows.count() == 1
        return fit(self, rows)
    return run


def test_rows_are_packed_once_for_all_passes(spark, monkeypatch):
    rows = spark.createDataFrame([(Vectors.dense([k % 3, 1.0]), float(k % 2)) for k in range(60)], ["features", "label"])
    monkeypatch.setattr(perceptron, "FITTED_ROWS", 0)
    packed, convert = [], type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, *rest: packed.append(1) or convert(self, *rest))
    perceptron.fit_perceptron(multilayer_perceptron([2, 3, 2], max_iter=3), rows, 60)
    assert len(packed) == 1


def test_a_pass_reuses_its_arrays():
    draw = np.random.default_rng(4)
    inputs, labels, weights = draw.normal(size=(4, 4096)), draw.integers(0, 3, 4096), draw.normal(size=64)
    tracemalloc.start()
    try:
        perceptron.loss_and_slope([4, 5, 4, 3], weights, inputs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 7 * inputs.nbytes
