"""Merged Burrows-Wheeler transforms against a table of all strings, on made-up texts."""

import random

import pytest

from tablemill.llm import interleave


def brute_force(texts, length):
    places, base = {}, 0
    for text in texts:
        for start in range(len(text) - length + 1):
            places.setdefault(text[start:start + length], []).append(base + start)
        base += len(text) + 1
    return sorted(found for found in places.values() if len(found) > 1)


@pytest.mark.parametrize("shard_bytes", [1, 50, 1 << 18])
def test_classes_of_equal_strings_for_any_shard_size(monkeypatch, shard_bytes):
    monkeypatch.setattr(interleave, "SHARD_BYTES", shard_bytes)
    rng = random.Random(3)
    for _ in range(100):
        length = rng.choice([2, 4, 10])
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(50))) for _ in range(rng.randrange(1, 8))]
        classes = {}
        for place, group in zip(*map(list, interleave.repeated_strings(texts, length))):
            classes.setdefault(group, []).append(place)
        assert sorted(map(sorted, classes.values())) == brute_force(texts, length)
