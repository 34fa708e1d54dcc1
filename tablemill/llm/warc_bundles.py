"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding whole WARC records,
followed by a seek table in a skippable frame.  Any Zstandard tool can unpack it from the
start; a reader with the seek table can unpack one frame alone.  Every bundle comes with
an index from record identifier to frame and offset within the frame.

Bundles are rows of a table, so Spark writes them to whatever store the
cluster uses.  :func:`export_bundles` puts them as ``.warc.zst`` files in a mounted folder.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.storage import read_table, stored

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 16 << 20

SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "array<struct<page_id: long, frame: int, offset: long, bytes: long>>"
BUNDLE_SCHEMA = f"bundle string, content binary, records {INDEX}"
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, url string, payload binary")
_INDEX_TYPE = pa.list_(pa.struct([("page_id", pa.int64()), ("frame", pa.int32()),
                                  ("offset", pa.int64()), ("bytes", pa.int64())]))


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        escaped = re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url)
        head.append(f"WARC-Target-URI: {escaped}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes, offset: int) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """Headers, HTTP headers, payload and end of the record that starts at ``offset``."""
    def headers(start: int) -> tuple[dict[str, str], int]:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + 4

    warc, start = headers(offset)
    end = start + int(warc["Content-Length"])
    http, body = headers(start)
    return warc, http, data[body:end], end + 4


class BundleWriter:
    """Collects records into frames and closes them into one bundle."""

    def __init__(self):
        self._packer = zstandard.ZstdCompressor(level=3)
        self._open, self._frames, self.size, self.records = bytearray(), [], 0, []

    def add(self, page_id: int, record: bytes) -> None:
        self.records.append({"page_id": page_id, "frame": len(self._frames),
                             "offset": len(self._open), "bytes": len(record)})
        self._open += record
        if len(self._open) >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        self._frames.append((self._packer.compress(bytes(self._open)), len(self._open)))
        self.size += len(self._frames[-1][0])
        self._open = bytearray()

    def content(self) -> bytes:
        if self._open:
            self._end_frame()
        entries = b"".join(struct.pack("<II", len(frame), size) for frame, size in self._frames)
        table = entries + struct.pack("<IBI", len(self._frames), 0, SEEK_TABLE_MAGIC)
        return b"".join(frame for frame, _ in self._frames) + struct.pack(
            "<II", SKIPPABLE_MAGIC, len(table)) + table


def seek_table(content: bytes) -> list[tuple[int, int, int]]:
    """Start, packed size and unpacked size of every frame of a bundle."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    frames, start = [], 0
    for packed, size in struct.iter_unpack("<II", content[-9 - 8 * count:-9]):
        frames.append((start, packed, size))
        start += packed
    return frames


def read_frame(content: bytes, frame: tuple[int, int, int]) -> bytes:
    start, packed, size = frame
    return zstandard.ZstdDecompressor().decompress(content[start:start + packed], max_output_size=size)


def _write(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count, writer = TaskContext.get().partitionId(), 0, BundleWriter()

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f"pages-{part:06d}-{count:04d}"]), pa.array([writer.content()], pa.binary()),
                 pa.array([writer.records], _INDEX_TYPE)], names=["bundle", "content", "records"])

        for batch in batches:
            for page_id, url, html, sha1, first in zip(*(column.to_pylist() for column in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                writer.add(page_id, warc_record(page_id, url, html or b"", digest,
                                                None if first == page_id else first, date))
                if writer.size >= BUNDLE_BYTES:
                    yield closed()
                    count, writer = count + 1, BundleWriter()
        if writer.records:
            yield closed()
    return run


def write_bundles(pages: DataFrame, smallest_revisit: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record; returns the stored table of bundles.

    Of pages with equal payloads of ``smallest_revisit`` bytes or more, the one with the smallest
    ``page_id`` becomes the response and the others revisit it.  A null ``html`` is an empty
    payload.  A null ``url`` leaves out the target header.  Rows with a null ``page_id`` are left out.
    Repeated rows each get a record.  ``date`` stands in every record's header.
    """
    pages = pages.where("page_id is not null").select(
        "page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    hashed = pages.withColumn("sha1", F.sha1("html"))
    repeats = stored(
        hashed.where(F.length("html") >= smallest_revisit).groupBy("sha1").agg(
            F.min("page_id").alias("first"), F.count("*").alias("copies")
        ).where("copies > 1").select("sha1", "first"), "warc_bundles")
    marked = hashed.join(repeats, "sha1", "left").select(
        "page_id", "url", "html", "sha1", F.coalesce("first", "page_id").alias("first"))
    return stored(marked.mapInArrow(_write(date), BUNDLE_SCHEMA), "warc_bundles")


def record_index(bundles: DataFrame) -> DataFrame:
    """Where each record lies: bundle, frame, offset in the unpacked frame, and size."""
    return bundles.select("bundle", F.inline("records"))


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda value: int(value.strip("<>").rpartition(":")[2])
        for batch in batches:
            for content in batch.column("content"):
                content = content.as_py()
                for frame in seek_table(content):
                    data, at, rows = read_frame(content, frame), 0, []
                    while at < len(data):
                        warc, http, payload, at = parse_record(data, at)
                        refers_to = warc.get("WARC-Refers-To")
                        rows.append({
                            "page_id": number(warc["WARC-Record-ID"]),
                            "payload_bytes": int(http["Content-Length"]),
                            "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "record_type": warc["WARC-Type"],
                            "refers_to": number(refers_to) if refers_to else None,
                            "url": warc.get("WARC-Target-URI"),
                            "payload": payload if with_payload else None})
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                        ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]))
    return run


def read_bundles(bundles: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the bundles; revisits have no payload of their own."""
    return bundles.select("content").mapInArrow(_read(with_payload), RECORD_SCHEMA)


def export_bundles(bundles: DataFrame, folder: str) -> None:
    """Put the bundles as files in a folder that every executor has mounted."""
    def save(rows) -> None:
        for row in rows:
            Path(folder, f"{row.bundle}.warc.zst").write_bytes(row.content)

    bundles.select("bundle", "content").foreachPartition(save)


def page_archive(spark, data_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and list their records."""
    bundles = write_bundles(read_table(spark, data_dir, "pages"))
    return read_bundles(bundles, with_payload=False).drop("url", "payload")
