"""Finds and collapses passages that repeat the same words over and over.

A run is a stretch of words that repeats with a period: words one period apart are the same,
and neither neighbour continues the pattern.  Generated and scraped texts hold runs such as a
menu or a phrase repeated to the end; one repetition carries all that they say.

Runs of four periods or more are found in three steps:

1. **Grid.**  Such a run holds four consecutive multiples of its period ``q``, so only positions
   ``i = 0, q, 2q, ...`` whose words at ``i, i+q, i+2q`` and ``i+3q`` agree are candidates.  Over
   all periods the grid has about ``n log n`` positions.
2. **Grammar.**  Recompression shortens the words level by level: equal neighbours become one
   symbol with their count, then chosen pairs become one symbol each.  What a symbol merges with
   depends on its neighbours only, so equal passages become equal symbols, but for their ends.
3. **Extension.**  How far a candidate reaches on either side is the longest common extension of
   ``i`` and ``i + q``.  The grammar answers it by comparing a few symbols on each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.wordhash import mix

#: A run has at least this many words, and at least this many periods.
SHORTEST_RUN, FEWEST_PERIODS = 6, 4

#: Texts are searched together until they have this many words; a longer text is searched alone.
BLOCK_WORDS = 1 << 17
GRID_CELLS = 1 << 20

RUN_TYPE = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


# --- grammar -----------------------------------------------------------------------------

class Level:
    """Symbols of one level and how they group into symbols of the next.

    ``starts`` holds the first symbol of each group.  ``equal`` tells whether the groups are equal
    symbols (a block) or pairs.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, equal: bool):
        self.symbols, self.starts, self.equal = symbols, starts, equal
        self.ends = np.append(starts[1:], len(symbols))
        self.opens = np.zeros(len(symbols), bool)
        self.opens[starts] = True
        self.parent = np.cumsum(self.opens) - 1

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], len(self.symbols) - self.ends[::-1], self.equal)

    def matched(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols to move on where ``x`` and ``y`` hold the same symbol, else 0."""
        same = self.symbols[x] == self.symbols[y]
        if not self.equal:
            return same.astype(np.int64)
        left = np.minimum(self.ends[self.parent[x]] - x, self.ends[self.parent[y]] - y)
        return np.where(same, left, 0)

    def next_symbols(self) -> np.ndarray:
        """Symbols of the next level: equal groups get equal numbers."""
        first = self.symbols[self.starts]
        if self.equal:
            second = self.ends - self.starts
        else:
            second = np.where(self.ends - self.starts == 2, self.symbols[self.ends - 1] + 1, 0)
        return np.unique(first * (len(self.symbols) + 2) + second, return_inverse=True)[1]


class Grammar:
    """Run-length grammar of a sequence of symbols ``0, 1, ...``, built by recompression.

    The first and the last symbol must occur nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels, equal, salt = [], True, 0
        symbols = np.unique(symbols, return_inverse=True)[1]
        # Above a level without repeated symbols nothing can match any more.
        while symbols.max() + 1 < len(symbols):
            if equal:
                joins = symbols[1:] == symbols[:-1]
            else:
                salt += 1
                left = (mix(symbols.astype(np.uint64) + np.uint64(salt << 40)) & np.uint64(1)).astype(bool)
                joins = max(left[:-1] & ~left[1:], ~left[:-1] & left[1:], key=np.count_nonzero)
            if joins.any():
                self.levels.append(Level(symbols, np.flatnonzero(np.append(True, ~joins)), equal))
                symbols = self.levels[-1].next_symbols()
            equal = not equal
        self.levels.append(Level(symbols, np.arange(len(symbols)), False))

    @cached_property
    def mirror(self) -> Grammar:
        """The grammar of the reversed sequence."""
        mirror = object.__new__(Grammar)
        mirror.levels = [level.mirrored() for level in self.levels]
        return mirror

    def common_extensions(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols from ``x`` on equal those from ``y`` on, for each pair of places."""
        begin, x, y = x, x.copy(), y.copy()
        stopped = np.full(len(x), -1)
        going = np.arange(len(x))
        for depth, level in enumerate(self.levels):
            ready = []
            while len(going):
                up = level.opens[x[going]] & level.opens[y[going]]
                if depth + 1 < len(self.levels):
                    ready.append(going[up])
                    going = going[~up]
                steps = level.matched(x[going], y[going])
                stopped[going[steps == 0]] = depth
                going, steps = going[steps > 0], steps[steps > 0]
                x[going] += steps
                y[going] += steps
            if ready:
                going = np.concatenate(ready)
                x[going], y[going] = level.parent[x[going]], level.parent[y[going]]
        for depth in range(len(self.levels) - 2, -1, -1):
            level = self.levels[depth]
            going = np.flatnonzero(stopped > depth)
            x[going], y[going] = level.starts[x[going]], level.starts[y[going]]
            while len(going):
                steps = level.matched(x[going], y[going])
                going, steps = going[steps > 0], steps[steps > 0]
                x[going] += steps
                y[going] += steps
        return x - begin


# --- runs --------------------------------------------------------------------------------

def _grid(words: np.ndarray, lows: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidates ``(place, period)`` of texts that start at ``lows`` in ``words``, in portions."""
    most = np.maximum(counts // FEWEST_PERIODS, counts >= SHORTEST_RUN)
    text = np.repeat(np.arange(len(counts)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    reach = period * (FEWEST_PERIODS - 1)
    cells = (counts[text] - 1 - reach) // period + 1
    total = np.cumsum(cells)
    at = 0
    while at < len(text):
        end = max(int(np.searchsorted(total, total[at] - cells[at] + GRID_CELLS, "right")), at + 1)
        part = slice(at, end)
        before = np.repeat(total[part] - cells[part], cells[part])
        number = np.arange(total[at] - cells[at], total[end - 1]) - before
        step = np.repeat(period[part], cells[part])
        place = np.repeat(lows[text[part]], cells[part]) + number * step
        for ahead in range(1, FEWEST_PERIODS):
            same = words[place] == words[place + ahead * step]
            place, step = place[same], step[same]
        if len(place):
            yield place, step
        at = end


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of rows ``start, end, period`` with the same stretch, the one with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[first]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """All runs of each text, given as arrays of word numbers: rows of start, length and period.

    Runs are ordered by start, then period.
    """
    counts = np.array([len(text) for text in texts], np.int64)
    lows = np.cumsum(counts + 1) - counts
    # A number of its own stands before, between and behind the texts, so nothing matches across them.
    fresh = max((int(text.max()) for text in texts if len(text)), default=0) + 1
    words = np.arange(fresh, fresh + lows[-1] + counts[-1] + 1)
    for text, low in zip(texts, lows.tolist()):
        words[low:low + len(text)] = text
    found, grammar = [np.zeros((0, 3), np.int64)], None
    run_end, run_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    for place, period in _grid(words, lows, counts):
        # Inside a known run, a multiple of its period leads to the same run again.
        known = (run_end[place] >= place + FEWEST_PERIODS * period) & (period % run_period[place] == 0)
        place, period = place[~known], period[~known]
        grammar = grammar or Grammar(words)
        end = place + period + grammar.common_extensions(place, place + period)
        start = place - grammar.mirror.common_extensions(len(words) - place - period, len(words) - place)
        long_enough = end - start >= np.maximum(SHORTEST_RUN, FEWEST_PERIODS * period)
        # Multiples of a run's period fit the same stretch.
        found.append(_smallest_periods(np.stack([start, end, period], 1)[long_enough]))
        for start, end, period in found[-1].tolist():
            if period % run_period[start] or run_end[start] < end:
                run_end[start:end], run_period[start:end] = end, period
    runs = _smallest_periods(np.concatenate(found))
    text = np.searchsorted(lows, runs[:, 0], "right") - 1
    runs = np.stack([runs[:, 0] - lows[text], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    order = np.lexsort((runs[:, 2], runs[:, 0], text))
    return np.split(runs[order], np.searchsorted(text[order], np.arange(1, len(texts))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those of each run after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return b" ".join([words[place] for place in kept.tolist()])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def searched(rows: list, words: list, numbers: list) -> pa.RecordBatch:
        runs = find_runs(numbers)
        collapsed = [_collapsed(*each) for each in zip(words, runs)]
        ends = np.cumsum([0] + [len(each) for each in runs])
        columns = [pa.array(column) for column in np.concatenate(runs).T]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            columns, fields=list(_ARROW_RUNS.value_type)))
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), lists,
                                           pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          names=["doc_id", "runs", "collapsed"])

    for batch in batches:
        rows, words, numbers, known, size = [], [], [], {}, 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            found = (text.as_py() or "").encode().split()
            if rows and size + len(found) > BLOCK_WORDS:
                yield searched(rows, words, numbers)
                rows, words, numbers, known, size = [], [], [], {}, 0
            rows.append(doc_id)
            words.append(found)
            numbers.append(np.fromiter((known.setdefault(word, len(known)) for word in found), np.int64, len(found)))
            size += len(found)
        if rows:
            yield searched(rows, words, numbers)


def document_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs and its text without their repetitions: ``doc_id, runs, collapsed``.

    Words are what stands between white space (space, ``\\x09``-``\\x0D``) and are numbered from 0.
    A run has at least 6 words and 4 periods; ``period`` is its smallest.  ``collapsed`` keeps the
    first period of each run and joins the kept words by one space.  A null or empty text has no runs and
    is empty when collapsed.  Repeated rows each give a row, an empty table none; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _search, f"doc_id long, runs {RUN_TYPE}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the run with the most periods, and digests of all runs and the collapsed text.

    Of runs with equally many periods, the one that starts first counts, then the one with the
    smaller period.  The comparison is exact, without rounding.
    """
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
                       lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n")))
    return document_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start"), F.col("best.length"), F.col("best.period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
