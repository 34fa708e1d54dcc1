"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest.  A grouping
genetic algorithm then fills the sequences.  Its genes are whole sequences: crossover
copies the well-filled sequences of one packing into another, removes the sequences that would
hold a piece twice, and puts the displaced pieces back by best fit.

Pieces are dealt at random into pools of bounded size.  Several islands evolve packings of the
same pool independently and pass their best packing on to the next island after every epoch.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.storage import read_table, stored
from tablemill.llm.tokens import WordEncoder
from tablemill.llm.wordhash import text_blocks

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1

POOL_PIECES = 8192
ISLANDS, EPOCHS = 2, 2
POPULATION, GENERATIONS = 4, 6
#: Sequences at least this full are worth passing on whole.
WELL_FILLED = 0.995

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKING_SCHEMA = "pool int, island int, packing binary, sequences int"


def _cut(vocabulary: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.load(vocabulary)
        for block, data, offsets in text_blocks(batches):
            rows = []
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.texts(data, offsets)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
    return run


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
               end_id: int = END_OF_TEXT) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, with a CRC-32 of their ids."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(vocabulary, capacity, end_id), PIECE_SCHEMA)


class Sequences:
    """Open sequences, found by the room they have left."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0  # bit r is set when a sequence has exactly r tokens left

    def add(self, members: list[int], room: int) -> None:
        self.bins.append(members)
        self._open(len(self.bins) - 1, room)

    def _open(self, place: int, room: int) -> None:
        self._with_room[room].append(place)
        self._rooms |= 1 << room

    def best_fit(self, items: list[int]) -> None:
        """Put each item where it leaves the least room; open a sequence where none has room."""
        for item in items:
            size = self.sizes[item]
            fitting = self._rooms >> size
            if not fitting:
                self.add([item], self.capacity - size)
                continue
            room = size + (fitting & -fitting).bit_length() - 1
            place = self._with_room[room].pop()
            if not self._with_room[room]:
                self._rooms ^= 1 << room
            self.bins[place].append(item)
            self._open(place, room - size)


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then packings whose fullest sequences are fuller."""
    return -len(bins), sum((sum(sizes[x] for x in members) / capacity) ** 2 for members in bins)


def crossover(receiver: list[list[int]], giver: list[list[int]], sizes: list[int], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """A child of ``receiver`` with well-filled sequences of ``giver``."""
    full = [members for members in giver
            if sum(sizes[x] for x in members) >= WELL_FILLED * capacity and rng.random() < 0.5]
    taken = {x for members in full for x in members}
    child, displaced = Sequences(sizes, capacity), []
    for members in full:
        child.add(list(members), capacity - sum(sizes[x] for x in members))
    for members in receiver:
        if taken.isdisjoint(members):
            child.add(list(members), capacity - sum(sizes[x] for x in members))
        else:
            displaced += [x for x in members if x not in taken]
    child.best_fit(sorted(displaced, key=sizes.__getitem__, reverse=True))
    return child.bins


def evolve(sizes: list[int], capacity: int, seed: int, elites: list[list[list[int]]]) -> list[list[int]]:
    """Best packing of one island after an epoch; stops early at the least possible count."""
    rng, least = random.Random(seed), -(-sum(sizes) // capacity)
    population = list(elites)
    while len(population) < POPULATION:
        items = sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)
        if population or seed % ISLANDS:
            # Swap near neighbours, so that packings differ but large pieces still go first.
            items.sort(key=lambda x: sizes[x] * rng.uniform(0.8, 1.2), reverse=True)
        packing = Sequences(sizes, capacity)
        packing.best_fit(items)
        population.append(packing.bins)
        if len(packing.bins) == least:
            return packing.bins
    rank = lambda bins: fitness(bins, sizes, capacity)
    for _ in range(GENERATIONS):
        receiver, giver = rng.sample(population, 2)
        population.append(crossover(receiver, giver, sizes, capacity, rng))
        population = sorted(population, key=rank, reverse=True)[:POPULATION]
        if len(population[0]) == least:
            break
    return max(population, key=rank)


def _evolve_pool(capacity: int, epoch: int):
    def run(key: tuple, pieces: pd.DataFrame, elites: pd.DataFrame) -> pd.DataFrame:
        pool, island = map(int, key)
        sizes = pieces.sort_values(["doc_id", "piece", "row"])["length"].tolist()
        known = []
        for packing in elites["packing"]:
            places = np.frombuffer(packing, np.int32)
            order = np.argsort(places, kind="stable")
            known.append([x.tolist() for x in np.split(order, np.flatnonzero(np.diff(places[order])) + 1)])
        best = evolve(sizes, capacity, pool * 1009 + epoch * ISLANDS + island, known)
        places = np.empty(len(sizes), np.int32)
        for place, members in enumerate(best):
            places[members] = place
        return pd.DataFrame({"pool": [pool], "island": [island], "packing": [places.tobytes()],
                             "sequences": [len(best)]})
    return run


def _place_pool(capacity: int):
    def run(key: tuple, pieces: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece", "row"])
        places = np.frombuffer(best["packing"].iloc[0], np.int32)
        pieces["sequence_id"] = (int(key[0]) << 32) + places.astype(np.int64)
        pieces["offset"] = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        return pieces[[field.split()[0] for field in PACKED_SCHEMA.split(", ")]]
    return run


PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """Where each piece of each row of ``docs`` lies: sequence and offset within it.

    A null or empty text is one piece with the end token alone.  Repeated rows are packed
    as often as they occur, rows with a null ``doc_id`` too.  Other columns are ignored.
    """
    pieces = stored(cut_pieces(docs, vocabulary, capacity, end_id).withColumn(
        "row", F.monotonically_increasing_id()), "packing")
    whole = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity)
    pools = max(1, -(-rest.count() // POOL_PIECES))
    rest = rest.withColumn("pool", F.pmod(F.xxhash64("row"), F.lit(pools)).cast("int"))

    packings = docs.sparkSession.createDataFrame([], PACKING_SCHEMA)
    islands = rest.select("pool", "doc_id", "piece", "row", "length",
                          F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"))
    for epoch in range(EPOCHS):
        arrived = packings.withColumn("island", (F.col("island") + 1) % ISLANDS).union(
            packings) if epoch else packings
        packings = stored(islands.groupBy("pool", "island").cogroup(
            arrived.groupBy("pool", "island")).applyInPandas(
            _evolve_pool(capacity, epoch), PACKING_SCHEMA), "packing")
    best = packings.groupBy("pool").agg(
        F.min_by("packing", F.struct("sequences", "island")).alias("packing"))
    packed = rest.groupBy("pool").cogroup(best.groupBy("pool")).applyInPandas(
        _place_pool(capacity), PACKED_SCHEMA)
    return packed.union(whole.select(
        *[field.split()[0] for field in PIECE_SCHEMA.split(", ")],
        (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def packed_documents(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All ``documents`` packed into training sequences.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
