"""Words and word n-grams of whole Arrow text columns as 64-bit hashes.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0D``, with
A-Z in lower case.  All words of a block of texts are hashed at once with numpy,
so a task spends nanoseconds per byte and holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_CODES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
INSIDE = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _random_odd(count: int, seed: int) -> np.ndarray:
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


#: What each byte adds to its word's hash: upper-case letters as lower-case, white space nothing.
BYTE_VALUES = np.where(INSIDE, _random_odd(256, 11)[LOWER], 0).astype(np.uint64)
CASED_VALUES = np.where(INSIDE, _random_odd(256, 11), 0).astype(np.uint64)
ORDER_VALUES = _random_odd(64, 23)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each row starts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text"
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``BLOCK_BYTES`` of text each, and their bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end
        # Arrow keeps freed memory; beside the JVM and the workers of other tasks it is better given back.
        del batch, data
        pa.default_memory_pool().release_unused()


class Words:
    """The words of a block: ``hashes``, and ``bounds`` of each text's words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = True):
        inside = INSIDE.take(data, mode="clip")
        opens = np.empty(len(data), bool)
        opens[:1] = True
        np.logical_not(inside[:-1], out=opens[1:])
        opens[offsets[:-1][offsets[:-1] < len(data)]] = True
        opens &= inside
        self._starts = np.flatnonzero(opens)
        self.bounds = np.searchsorted(self._starts, offsets)
        # White space adds nothing to a sum, so a word may reach to the next one's start.
        self._stops = np.append(self._starts[1:], len(data))[:len(self._starts)]
        first = int(self._starts[0]) if len(self._starts) else len(data)
        place = np.arange(first, len(data)) - np.repeat(self._starts, self._stops - self._starts)
        weights = _random_odd(int(place.max(initial=0)) + 1, 37)
        terms = (BYTE_VALUES if fold_case else CASED_VALUES).take(data[first:], mode="clip")
        terms *= weights.take(place, mode="clip")
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[first + 1:])
        self.hashes = mix(self._sums[self._stops] - self._sums[self._starts])

    def spans(self, chosen: np.ndarray) -> list[tuple[int, int]]:
        """Byte ranges of the chosen words, each with the white space behind it."""
        return list(zip(self._starts[chosen].tolist(), self._stops[chosen].tolist()))

    def prefixes(self, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes (the whole of shorter words)."""
        stops = np.minimum(self._starts + length, self._stops)
        return mix(self._sums[stops] - self._sums[self._starts])

    def shingle_sets(self, size: int) -> Iterator[np.ndarray]:
        """Sorted distinct n-grams of ``size`` words for each text.

        A text with fewer words has its whole sequence as the one n-gram; a text
        without words has none.
        """
        total = len(self.hashes) - size + 1
        grams = np.zeros(max(total, 0), np.uint64)
        for k in range(size if total > 0 else 0):
            grams += self.hashes[k:k + total] * ORDER_VALUES[k]
        grams = mix(grams)
        for low, high in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            if high - low >= size:
                found = np.sort(grams[low:high - size + 1])
                distinct = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=distinct[1:])
                yield found[distinct]
            elif high > low:
                words = self.hashes[low:high] * ORDER_VALUES[:high - low]
                yield mix(words.sum(dtype=np.uint64, keepdims=True) + np.uint64(high - low))
            else:
                yield np.zeros(0, np.uint64)
