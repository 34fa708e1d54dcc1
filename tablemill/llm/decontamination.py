"""Benchmark passages in a corpus, found by latent semantic retrieval.

The words of the benchmark are weighted by how rare they are in the corpus (TF-IDF) and projected into
a small latent space by a randomised singular value decomposition, scaled so that no topic or language
dominates.  Passages of every document, at several lengths, are compared there with the benchmark items by
cosine.  Candidates are then checked word by word: the longest common subsequence must cover most of the
item, and the item's rarest words, which carry its answer, must be there.  Rephrased passages keep both.

A passage that covers most of an item consists mostly of the benchmark's words, so other words need no
vector.  The tables that tasks and the driver hold then grow with the benchmark and not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.storage import read_table, stored
from tablemill.llm.wordhash import Words, text_blocks

RANK = 64
#: Words in one row of the table that the latent space is fitted on, a multiple of a passage.
ROW_WORDS = 2048
#: Parts that the tasks' sums are added up in.
SUMMED_PARTS = 16
STRIDE = 8
PASSAGE_WORDS = (16, 32, 64, 128)
LEAST_COSINE = 0.5
LEAST_COVER = 0.7
ANSWER_WORDS, LEAST_ANSWER = 5, 0.4

MATCH_SCHEMA = "doc_id long, item_id long, cosine double, cover double"


def _places(hashes: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted ``asked``; other words get the place behind them all."""
    place = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
    return np.where(asked[place] == hashes, place, len(asked))


def _count(asked: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(asked) + 1, np.int64)
        for _, data, offsets in text_blocks(batches):
            counts += np.bincount(_places(Words(data, offsets).hashes, asked), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["place", "words"])
    return run


def word_counts(docs: DataFrame, asked: np.ndarray) -> np.ndarray:
    """Occurrences in ``docs`` of each word of the sorted ``asked``, and at the end of all other words."""
    found = docs.select("text").mapInArrow(_count(asked), "place long, words long").groupBy("place").agg(
        F.sum("words").alias("words")).toArrow()
    counts = np.zeros(len(asked) + 1, np.int64)
    counts[found.column("place").to_numpy()] = found.column("words").to_numpy()
    return counts


def answer_words(words: np.ndarray, asked: np.ndarray, counts: np.ndarray) -> set[int]:
    """The rarest different words of an item, by how often each occurs in the corpus."""
    words = words[np.sort(np.unique(words, return_index=True)[1])]
    return set(words[np.argsort(counts[np.searchsorted(asked, words)], kind="stable")][:ANSWER_WORDS].tolist())


def _placed(asked: np.ndarray):
    """The places of all words in order, in rows of whole passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            places = _places(Words(data, offsets).hashes, asked).astype(np.int32)
            places = np.append(places, np.full(-len(places) % PASSAGE_WORDS[1], len(asked), np.int32))
            rows = [places[at:at + ROW_WORDS].tobytes() for at in range(0, len(places), ROW_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["places"])
    return run


def _project(weights: np.ndarray, basis: np.ndarray):
    """A task's term of ``A' A basis``, where the rows of ``A`` are weighted passages."""
    weighted = basis * weights[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for some in range(0, len(batch), 32):
                places = np.frombuffer(b"".join(batch.column("places")[some:some + 32].to_pylist()), np.int32)
                hits = np.flatnonzero(places < len(weights) - 1)
                if not len(hits):
                    continue
                places, opened = places[hits], np.diff(hits // PASSAGE_WORDS[1], prepend=-1) > 0
                latent = np.add.reduceat(weighted[places], np.flatnonzero(opened), axis=0)
                order = np.argsort(places, kind="stable")
                found, starts = np.unique(places[order], return_index=True)
                total[found] += np.add.reduceat(latent[(np.cumsum(opened) - 1)[order]], starts, axis=0)
        parts = [part.tobytes() for part in np.array_split(total * weights[:, None], SUMMED_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SUMMED_PARTS), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["part", "term"])
    return run


def _summed(terms: pa.Table) -> pa.Table:
    """One part's sum over all tasks."""
    part, total = terms.column("part")[0], 0.0
    for term in terms.column("term"):
        total = total + np.frombuffer(term.as_buffer())
    return pa.table({"part": pa.array([part.as_py()], pa.int32()), "term": pa.array([total.tobytes()], pa.binary())})


def latent_space(docs: DataFrame, asked: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the passages of all ``docs`` over their singular values.

    They come from a randomised subspace iteration.  The tasks' terms of each product have a fixed
    size and are added up before the driver gets them.
    """
    words = stored(docs.select("text").mapInArrow(_placed(asked), "places binary"), "decontamination")

    def product(basis: np.ndarray) -> np.ndarray:
        terms = words.mapInArrow(_project(weights, basis), "part int, term binary").groupBy("part").applyInArrow(
            _summed, "part int, term binary").collect()
        summed = b"".join(row.term for row in sorted(terms, key=lambda row: row.part))
        return np.frombuffer(summed).reshape(basis.shape) if summed else np.zeros(basis.shape)

    basis = np.random.default_rng(5).normal(size=(len(weights), RANK)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(product(basis) + 1e-6 * basis)[0].astype(np.float32)
    values, turn = np.linalg.eigh(basis.T.astype(np.float64) @ product(basis))
    return (basis @ (turn / np.sqrt(np.maximum(values, 1e-6 * max(1.0, values.max()))))).astype(np.float32)


def common_subsequence(words: list[int], item: list[int]) -> int:
    """Length of the longest common subsequence, one bit of a number for each word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    free = full
    for word in words:
        met = free & places.get(word, 0)
        free = ((free + met) | (free - met)) & full
    return len(item) - free.bit_count()


def _search(asked_words: np.ndarray, terms: np.ndarray, answers: list[set[int]], items: list[tuple[int, np.ndarray]]):
    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    latent = unit(np.stack([terms[_places(words, asked_words)].sum(0) for _, words in items]))
    sizes = np.array([len(words) for _, words in items])
    # Each item is compared with passages of the length nearest to its own.
    nearest = np.abs(np.log(sizes[:, None] / np.array(PASSAGE_WORDS))).argmin(1)
    lists = [words.tolist() for _, words in items]

    pairs = np.array([(word, item) for item, group in enumerate(answers) for word in group], np.uint64)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    asked, first_pair, pair_count = np.unique(pairs[:, 0], return_index=True, return_counts=True)

    def answered(words: Words, texts: int) -> np.ndarray:
        """Which texts hold enough of the answer words of which items."""
        place = np.minimum(np.searchsorted(asked, words.hashes), len(asked) - 1)
        hits = np.flatnonzero(asked[place] == words.hashes)
        held = np.unique((np.searchsorted(words.bounds, hits, "right") - 1) * len(asked) + place[hits])
        text, word = held // len(asked), held % len(asked)
        counts = np.zeros((texts, len(items)), np.int32)
        for step in range(int(pair_count.max())):
            more = pair_count[word] > step
            np.add.at(counts, (text[more], pairs[first_pair[word[more]] + step, 1].astype(int)), 1)
        return counts >= LEAST_ANSWER * np.array([len(group) for group in answers])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            words = Words(data, offsets)
            fitting = answered(words, len(block)) if len(words.hashes) else np.zeros((0, 1), bool)
            # Texts without the answer words of any item need no search: they could not pass the checks.
            chosen = np.flatnonzero(fitting.any(1))
            if not len(chosen):
                continue
            fitting = fitting[chosen]
            parts = [words.hashes[words.bounds[k]:words.bounds[k + 1]] for k in chosen]
            hashes, bounds = np.concatenate(parts), np.cumsum([0] + [len(part) for part in parts])
            steps = np.add.reduceat(terms[_places(hashes, asked_words)], np.arange(0, len(hashes), STRIDE), axis=0)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for k, length in enumerate(PASSAGE_WORDS):
                group = np.flatnonzero(nearest == k)
                if not len(group):
                    continue
                width = length // STRIDE
                sums = np.concatenate([np.zeros((1, RANK), np.float32), np.cumsum(
                    np.concatenate([steps, np.zeros((width, RANK), np.float32)]), axis=0, dtype=np.float64)])
                passages = unit((sums[width:] - sums[:-width])[:len(steps)].astype(np.float32))
                cosines = passages @ latent[group].T
                ats, whiches = np.nonzero(cosines >= LEAST_COSINE)
                ends = np.minimum(ats * STRIDE + length, len(hashes)) - 1
                text_at = lambda place: np.searchsorted(bounds, place, "right") - 1
                hopeful = fitting[text_at(ats * STRIDE), group[whiches]] | fitting[text_at(ends), group[whiches]]
                for at, which in zip(ats[hopeful].tolist(), whiches[hopeful].tolist()):
                    item, size = int(group[which]), int(sizes[group[which]])
                    around = max(STRIDE, size - length)
                    low, high = max(0, at * STRIDE - around), at * STRIDE + length + around
                    # A passage may span two texts; each is compared on its own.
                    first = int(np.searchsorted(bounds, at * STRIDE, "right")) - 1
                    last = int(np.searchsorted(bounds, min(at * STRIDE + length, len(hashes)) - 1, "right"))
                    for text in range(first, last):
                        a, b = max(low, int(bounds[text])), min(high, int(bounds[text + 1]))
                        part = hashes[a:b].tolist()
                        if len(answers[item].intersection(part)) < LEAST_ANSWER * len(answers[item]):
                            continue
                        cover = common_subsequence(part, lists[item]) / size
                        if cover >= LEAST_COVER and cover > best.get((text, item), (0, 0))[1]:
                            best[text, item] = (float(cosines[at, which]), cover)
            ids = block.column("doc_id").take(pa.array(chosen)).to_pylist()
            rows = [(ids[text], items[item][0], *values) for (text, item), values in best.items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    names=[field.split()[0] for field in MATCH_SCHEMA.split(", ")])
    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` of every benchmark item found in a document.

    ``cosine`` is the latent similarity of the best passage, ``cover`` the share of the item's words in its
    longest common subsequence with the text.  Items and texts that are null or have no words match
    nothing.  Repeated documents are each reported; other columns are ignored.  The
    benchmark is the stated set of queries and has to fit in memory; the documents do not.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = benchmark.select("item_id", "text").distinct().toArrow().combine_chunks().to_batches()
    items = [(item_id, words.hashes[low:high]) for block, data, offsets in text_blocks(iter(asked))
             for words in [Words(data, offsets)]
             for item_id, low, high in zip(block.column("item_id").to_pylist(), words.bounds[:-1], words.bounds[1:])
             if high > low]
    if not items:
        return docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    asked = np.unique(np.concatenate([words for _, words in items]))
    counts = word_counts(docs, asked)
    answers = [answer_words(words, asked, counts) for _, words in items]
    weights = np.log((counts.sum() + 1) / (counts + 1)).astype(np.float32)
    weights[-1] = 0
    space = latent_space(docs, asked, weights)
    return docs.mapInArrow(_search(asked, space * weights[:, None], answers, items), MATCH_SCHEMA)


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
