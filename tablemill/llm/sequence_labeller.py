"""A small bidirectional LSTM in numpy that labels every item of a sequence with yes or no.

Sequences of different lengths run together without padding: they are ordered by length, and each
step works on those that are long enough.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class SequenceLabeller:
    """``fit`` on labelled sequences, then ``probabilities`` of new ones.

    A set of sequences is one array of item vectors with the ``lengths`` of the sequences in it.
    """

    def __init__(self, features: int, units: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.units = units
        self.weights = {"bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": draw(features, 4 * units) * 0.5, f"{way}_state": draw(units, 4 * units),
                             f"{way}_bias": np.repeat(np.float32([0, 1, 0, 0]), units), f"{way}_out": draw(units)}

    @staticmethod
    def _steps(lengths: np.ndarray, way: str) -> list[np.ndarray]:
        """Items to read at each step, the longest sequences first."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        if way == "ahead":
            return [starts[:count] + step for step, count in enumerate(alive)]
        return [(starts + lengths)[:count] - 1 - step for step, count in enumerate(alive)]

    def _read(self, items: np.ndarray, lengths: np.ndarray, way: str, memory: list | None = None) -> np.ndarray:
        """State of the network after each item, reading in one direction."""
        units, recurrent = self.units, self.weights[f"{way}_state"]
        inputs = items @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        states = np.zeros((len(items), units), np.float32)
        state = cell = np.zeros((len(lengths), units), np.float32)
        for rows in self._steps(lengths, way):
            before, kept = state[:len(rows)], cell[:len(rows)]
            gates = inputs[rows] + before @ recurrent
            opened, new = _sigmoid(gates[:, :3 * units]), np.tanh(gates[:, 3 * units:])
            add, keep, show = opened[:, :units], opened[:, units:2 * units], opened[:, 2 * units:]
            cell = keep * kept + add * new
            shown = np.tanh(cell)
            state = show * shown
            states[rows] = state
            if memory is not None:
                memory.append((rows, before, kept, add, keep, show, new, shown))
        return states

    def _learn(self, items: np.ndarray, lengths: np.ndarray, way: str, memory: list, error: np.ndarray) -> dict:
        """Gradients of one direction's weights, going back through its steps."""
        units, recurrent = self.units, self.weights[f"{way}_state"]
        gates_error = np.zeros((len(items), 4 * units), np.float32)
        recurrent_error = np.zeros_like(recurrent)
        next_state = next_cell = np.zeros((0, units), np.float32)
        for rows, before, kept, add, keep, show, new, shown in reversed(memory):
            state_error = np.outer(error[rows], self.weights[f"{way}_out"])
            state_error[:len(next_state)] += next_state
            cell_error = state_error * show * (1 - shown * shown)
            cell_error[:len(next_cell)] += next_cell
            gates = np.concatenate([cell_error * new * add * (1 - add), cell_error * kept * keep * (1 - keep),
                                    state_error * shown * show * (1 - show), cell_error * add * (1 - new * new)], 1)
            gates_error[rows] = gates
            recurrent_error += before.T @ gates
            next_state, next_cell = gates @ recurrent.T, cell_error * keep
        return {f"{way}_in": items.T @ gates_error, f"{way}_state": recurrent_error, f"{way}_bias": gates_error.sum(0)}

    def probabilities(self, items: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        score = self.weights["bias"] + sum(
            self._read(items, lengths, way) @ self.weights[f"{way}_out"] for way in ("ahead", "back"))
        return _sigmoid(score)

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 10, batch: int = 32,
            rate: float = 0.01, seed: int = 0) -> SequenceLabeller:
        """Learn by Adam steps over shuffled batches of sequences."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        batches = -(-len(sequences) // batch)
        for step in range(rounds * batches):
            if step % batches == 0:
                order = rng.permutation(len(sequences))
            chosen = order[step % batches * batch:][:batch]
            items = np.concatenate([sequences[k] for k in chosen])
            lengths = np.array([len(sequences[k]) for k in chosen])
            memory = {"ahead": [], "back": []}
            states = {way: self._read(items, lengths, way, memory[way]) for way in memory}
            score = self.weights["bias"] + sum(states[way] @ self.weights[f"{way}_out"] for way in memory)
            error = (_sigmoid(score) - np.concatenate([labels[k] for k in chosen])) / len(items)
            slopes = {"bias": error.sum(keepdims=True)}
            for way in memory:
                slopes |= self._learn(items, lengths, way, memory[way], error)
                slopes[f"{way}_out"] = error @ states[way]
            pace = rate * (1 - step / (rounds * batches)) * (1 - 0.999 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope * slope - square[name])
                self.weights[name] -= (pace * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
        return self
