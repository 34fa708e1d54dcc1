"""The recurrent labeller: its gradients, and labels that depend on items far before and behind."""

from __future__ import annotations

import numpy as np

from tablemill.llm.sequence_labeller import SequenceLabeller


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 1, 5, 3])
    items, weight = rng.normal(size=(12, 4)), rng.normal(size=12)
    model = SequenceLabeller(4, units=3)
    model.weights = {name: value.astype(float) for name, value in model.weights.items()}
    for way in ("ahead", "back"):
        loss = lambda: weight @ (model._read(items, lengths, way) @ model.weights[f"{way}_out"])
        memory = []
        model._read(items, lengths, way, memory)
        for name, slopes in model._learn(items, lengths, way, memory, weight).items():
            place = tuple(rng.integers(0, size) for size in slopes.shape)
            found = []
            for change in (1e-2, -2e-2):
                model.weights[name][place] += change
                found.append(loss())
            model.weights[name][place] += 1e-2
            assert abs((found[0] - found[1]) / 2e-2 - slopes[place]) < 1e-3 * max(1, abs(slopes[place]))


def test_learns_labels_that_need_both_directions():
    # An item counts only between an opening item (first feature) and a closing one (second feature).
    rng = np.random.default_rng(4)

    def examples(count):
        for _ in range(count):
            size = rng.integers(4, 20)
            opening, closing = np.sort(rng.choice(size, 2, replace=False))
            items = np.zeros((size, 2), np.float32)
            items[opening, 0] = items[closing, 1] = 1
            yield items, ((np.arange(size) > opening) & (np.arange(size) < closing)).astype(np.float32)

    model = SequenceLabeller(2, units=8).fit(*zip(*examples(600)), rounds=30)
    items, labels = zip(*examples(200))
    found = model.probabilities(np.concatenate(items), np.array([len(each) for each in items])) >= 0.5
    assert (found == np.concatenate(labels)).mean() > 0.97
    assert len(model.probabilities(np.zeros((0, 2), np.float32), np.zeros(0, np.int64))) == 0
