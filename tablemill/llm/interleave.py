"""Strings of a fixed length that occur more than once, by merging Burrows-Wheeler transforms.

The texts are cut into shards, and the suffixes of each shard are sorted once, by their first ``CONTEXT`` bytes:
longer equal ones are rare within a shard, and the merge tells them apart anyway.  It never sorts
suffixes again.  It starts from any interleaving of the shards and refines it: one pass reads the
two bytes before every suffix from its shard's transform and deals the suffixes out by them, which puts
strings two bytes longer in order.  Suffixes that still share an interval after ``length`` bytes
begin with the same string.  An interval with one suffix left can't lead to a repetition, so it leaves the merge.
"""

from __future__ import annotations

import numpy as np

SHARD_BYTES = 1 << 15
CONTEXT = 16
STEP = 2


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix, in the order of at least the first ``depth`` bytes."""
    padded = np.append(text, np.zeros(7, np.uint8))
    keys = np.zeros(len(text), np.uint64)
    for place in range(8):
        keys = keys << np.uint64(8) | padded[place:place + len(text)]
    width = 8
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.zeros(len(text), np.uint64)
        ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        if width >= depth or int(ranks[order[-1]]) == len(text) - 1:
            return order
        behind = np.zeros(len(text), np.uint64)
        behind[:-width] = ranks[width:] + np.uint64(1)
        keys = ranks << np.uint64(32) | behind
        width *= 2


def _transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the two bytes before each, and the rank of the suffix that starts with these."""
    suffixes = sort_suffixes(text, CONTEXT)
    ranks = np.empty(len(text), np.int64)
    ranks[suffixes] = np.arange(len(text))
    pairs = np.roll(text, 2).astype(np.uint16) << 8 | np.roll(text, 1)
    return suffixes, pairs[suffixes], ranks[(suffixes - STEP) % len(text)]


def repeated_strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all strings of ``length`` bytes that occur more than once, and the class of equal ones of each.

    ``length`` is even.  A place counts bytes through all texts, with one between each two.  Strings never cross texts.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    shard = bounds[:-1] // SHARD_BYTES
    cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(texts))
    columns: tuple[list, ...] = ([], [], [], [])
    for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        base = bounds[first]
        text = np.frombuffer(b"\xff".join(texts[first:last]) + b"\xff", np.uint8)
        suffixes, pairs, before = _transform(text)
        left = np.arange(len(text)) - np.repeat(bounds[first:last] - base, sizes[first:last])
        ends = np.flatnonzero(left[suffixes] >= length)
        for column, values in zip(columns, (suffixes + base, before + base, ends + base)):
            column.append(values)
        columns[3].append(pairs)
    suffixes, before, at, pairs = map(np.concatenate, columns)
    interval = np.zeros(len(at), np.int64)
    for _ in range(length // STEP):
        symbols = pairs.take(at)
        order = np.argsort(symbols, kind="stable")
        symbols, interval = symbols.take(order), interval.take(order)
        opens = np.ones(len(at) + 1, bool)
        opens[1:-1] = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(opens[:-1] & opens[1:])
        interval = np.cumsum(opens[:-1])[shared]
        at = before.take(at.take(order[shared]))
    return suffixes[at], interval
