"""Removal of long byte strings that occurred before, within and across documents.

Repeated strings are the shared intervals of merged Burrows-Wheeler transforms (``interleave``).  A merge
of all documents would pass every byte between executors once for each step, so the texts are first
parted such that equal strings meet in one part, and each part is merged by itself.

Every window of ``LENGTH`` bytes has an anchor: the part of it with the smallest hash.  Equal windows
have equal anchors, so a part holds all windows of some anchors.  Neighbouring windows
share their anchor and travel together as one fragment of text.

1. Count anchors.  Those of a single place lead to no repetition; a fixed-size bit table of
   the others keeps their fragments out of the shuffle.
2. Part the remaining fragments by anchor, merge the transforms of each part's shards and keep the
   first place of each repeated window.  Equal fragments of one task are settled there, so a passage found in a third of all
   documents sends one fragment per task.
   An anchor with too much different text for one part, as at the edges of a passage that stands in many
   documents, is dealt out by the hash of each whole window instead.
3. Cut the covered bytes from each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.interleave import repeated_strings
from tablemill.llm.storage import read_table, stored
from tablemill.llm.wordhash import ORDER_VALUES, _random_odd, mix, text_blocks

LENGTH, ANCHOR = 100, 32
TABLE_BITS = 26
PART_BYTES = 1 << 21
PLACE_BITS = np.uint64(24)

FRAGMENT_SCHEMA = "anchor long, doc_id long, start long, text binary, windows int, size int"
RANGE_SCHEMA = "doc_id long, start long, end long"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
WINDOW_SCHEMA = "high long, low long, doc_id long, start long"
BYTE_HASHES, OTHER_BYTE_HASHES = _random_odd(256, 51), _random_odd(256, 77)


def _spans_hash(data: np.ndarray, size: int, byte_hashes: np.ndarray = BYTE_HASHES) -> np.ndarray:
    """Hash of the ``size`` bytes from each position, built from spans of doubling width."""
    hashes, width = byte_hashes.take(data), 1
    while width * 2 <= size:
        hashes = hashes[:-width] * ORDER_VALUES[width.bit_length()] + hashes[width:]
        width *= 2
    if width < size and len(hashes):
        hashes = hashes[:width - size] * ORDER_VALUES[40] + hashes[size - width:]
    return mix(hashes)


def _fragments(data: np.ndarray, offsets: np.ndarray):
    """Document, first window, number of windows and anchor hash of every fragment."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = _spans_hash(data, ANCHOR)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    ranked = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    least, width, span = ranked, 1, LENGTH - ANCHOR + 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:width - span], least[span - width:])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    fits = np.arange(len(least)) + LENGTH <= offsets[1:][doc]
    starts = np.flatnonzero(fits)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    new = np.ones(len(starts), bool)
    new[1:] = (least[starts[1:]] != least[starts[:-1]]) | (doc[starts[1:]] != doc[starts[:-1]])
    first = np.flatnonzero(new)
    # Two anchors that differ only in the bits given to the place count as one, which is harmless.
    return doc[starts[first]], starts[first], np.diff(np.append(first, len(starts))), mix(least[starts[first]] & ~low)


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_blocks(batches):
        anchors, places = np.unique(_fragments(data, offsets)[3], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(places.astype(np.int64))],
                                         names=["anchor", "places"])


def _bit_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(1 << TABLE_BITS, bool)
    for batch in batches:
        table[batch.column("anchor").to_numpy().view(np.uint64) >> np.uint64(64 - TABLE_BITS)] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(table).tobytes()], pa.binary())], names=["bits"])


def _repeated_fragments(packed: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[int, int]] = {}
        for block, data, offsets in text_blocks(batches):
            ids, rows = block.column("doc_id").to_pylist(), []
            doc, first, windows, anchors = _fragments(data, offsets)
            slot = (anchors >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            kept = np.flatnonzero(packed[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
            raw = data.tobytes()
            for d, at, count, anchor in zip(doc[kept].tolist(), first[kept].tolist(), windows[kept].tolist(),
                                            anchors[kept].view(np.int64).tolist()):
                text, place = raw[at:at + count + LENGTH - 1], (ids[d], at - int(offsets[d]))
                key = hashlib.blake2b(text, digest_size=16).digest()
                if key in seen and seen[key] < place:
                    if rows and rows[-1][1:4] == (place[0], place[1] - rows[-1][4], None):
                        place, count = rows[-1][1:3], count + rows.pop()[4]
                    rows.append((0, *place, None, count, 0))
                else:
                    seen[key] = place
                    rows.append((anchor, *place, text, count, len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32()))],
                    names=[field.split()[0] for field in FRAGMENT_SCHEMA.split(", ")])
    return run


def _later_windows(table: pa.Table) -> pa.Table:
    """Byte ranges covered by windows that also start earlier."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = table.column("text").to_pylist()
    places, classes = repeated_strings(texts, LENGTH)
    # Rows are in the order of their places, so the least place of a class is its first occurrence.
    opens = np.flatnonzero(np.diff(classes, prepend=-1))
    earliest = np.minimum.reduceat(places, opens) if len(opens) else places
    found = np.sort(places[places != np.repeat(earliest, np.diff(np.append(opens, len(places))))])
    new = np.diff(found, prepend=-2) > 1
    first, last = found[new], found[np.append(new[1:], True)] if len(found) else found
    bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
    row = np.searchsorted(bounds, first, "right") - 1
    start = table.column("start").to_numpy()[row] + first - bounds[row]
    return pa.table({"doc_id": table.column("doc_id").to_numpy()[row], "start": start,
                     "end": start + last - first + LENGTH})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of 128 bits and the place of every window of the fragments."""
    for batch in batches:
        if not batch.num_rows:
            continue
        doc_id, start, windows = (batch.column(name).to_numpy() for name in ("doc_id", "start", "windows"))
        data = np.frombuffer(b"".join(batch.column("text").to_pylist()), np.uint8)
        row = np.repeat(np.arange(len(windows)), windows)
        within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        # A fragment has LENGTH - 1 bytes more than windows.
        at = np.arange(len(row)) + row * (LENGTH - 1)
        yield pa.RecordBatch.from_arrays([
            *[pa.array(_spans_hash(data, LENGTH, values)[at].view(np.int64)) for values in (BYTE_HASHES, OTHER_BYTE_HASHES)],
            pa.array(doc_id[row]), pa.array(start[row] + within)],
            names=[field.split()[0] for field in WINDOW_SCHEMA.split(", ")])


def _later_windows_by_hash(fragments: DataFrame) -> DataFrame:
    """What ``_later_windows`` finds, for fragments that no single task could hold."""
    windows = fragments.select("doc_id", "start", "text", "windows").mapInArrow(_windows, WINDOW_SCHEMA)
    first = windows.groupBy("high", "low").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("places")).where("places > 1")
    return windows.join(first, ["high", "low"]).where(F.struct("doc_id", "start") != F.col("first")).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(*(column.to_pylist() for column in batch.columns)):
            data, kept, end, removed, spans = (text or "").encode(), [], 0, 0, 0
            last = -1
            for found in sorted(ranges or [], key=lambda found: found["start"]):
                start, stop = max(found["start"], end), found["end"]
                if found["start"] > last:
                    spans += 1
                    kept.append(data[end:start])
                removed += max(0, stop - start)
                end = last = max(end, stop)
            rows.append((doc_id, len(data), removed, spans, b"".join(kept) + data[end:]))
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (
            *[pa.int64()] * 4, pa.binary()))], names=[field.split()[0] for field in RESULT_SCHEMA.split(", ")])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    A byte is removed when a string of ``LENGTH`` bytes that covers it also starts earlier: in a document with a
    smaller ``doc_id``, or before it in the same one.  Strings never cross documents and are judged on
    the input.  A null text is empty.  Rows with a null ``doc_id`` are left out; ids have to be
    unique.  Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    repeated = texts.mapInArrow(_count_anchors, "anchor long, places long").groupBy("anchor").agg(
        F.sum("places").alias("places")).where("places > 1").select("anchor")
    bits = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for row in repeated.coalesce(4).mapInArrow(_bit_table, "bits binary").toLocalIterator():
        bits |= np.frombuffer(row.bits, np.uint8)
    fragments = stored(texts.mapInArrow(_repeated_fragments(bits), FRAGMENT_SCHEMA), "repeated_spans")
    open_ = fragments.where("size > 0")
    large = stored(open_.groupBy("anchor").agg(F.sum("size").alias("bytes")).where(
        F.col("bytes") > PART_BYTES).select("anchor"), "repeated_spans")
    small = open_.join(large, "anchor", "left_anti").select(*fragments.columns)
    parts = (small.agg(F.sum("size")).first()[0] or 0) // PART_BYTES + 1
    compared = small.groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInArrow(
        _later_windows, RANGE_SCHEMA).union(_later_windows_by_hash(open_.join(large, "anchor", "left_semi")))
    settled = fragments.where("size = 0").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    ranges = compared.union(settled).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(_cut, RESULT_SCHEMA)


def document_repeated_spans(spark, data_dir: str) -> DataFrame:
    """What repeated strings take from all ``documents``, with a digest of the remaining bytes."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).withColumn(
        "kept_sha256", F.sha2("kept", 256)).drop("kept")
