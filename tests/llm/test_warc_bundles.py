"""WARC bundles: round trips through the archives, on made-up pages."""

import base64
import hashlib
import io

import zstandard

from tablemill.llm import warc_bundles
from tablemill.llm.warc_bundles import parse_record, read_bundles, read_frame, record_index, seek_table, write_bundles

SCHEMA = "page_id long, url string, html string, bundle int"
PAGES = [(1, "http://a.example/x y\r\nz", "<p>é</p>", 0), (2, None, "<p>é</p>", 0), (3, "u", None, 0), (4, "u", "", 0),
         (5, "u", "x\r\n\r\nWARC/1.1\r\n" * 40_000, 0), (6, "u", "<p>é</p>", 0), (7, "u", "own", 0)]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_and_revisits(spark):
    bundles = write_bundles(spark.createDataFrame(PAGES, SCHEMA).repartition(3))
    rows = {r.page_id: r for r in read_bundles(bundles).collect()}
    first = {2: 1, 6: 1, 4: 3}
    for page_id, _, html, _ in PAGES:
        row, payload = rows[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), digest(html))
        assert (row.record_type, row.refers_to) == (
            ("revisit", first[page_id]) if page_id in first else ("response", None))
        assert bytes(row.payload) == (b"" if page_id in first else payload)


def test_seek_table_and_index_find_each_record(spark):
    bundles = write_bundles(spark.createDataFrame(PAGES, SCHEMA).coalesce(1))
    content = bytes(bundles.first().content)
    frames = seek_table(content)
    for entry in record_index(bundles).collect():
        warc, _, _, end = parse_record(read_frame(content, frames[entry.frame]), entry.offset)
        assert warc["WARC-Record-ID"] == f"<urn:page:{entry.page_id}>" and end == entry.offset + entry.bytes
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
    assert whole == b"".join(read_frame(content, frame) for frame in frames)


def test_small_payloads_are_never_revisits(spark):
    bundles = write_bundles(spark.createDataFrame(PAGES, SCHEMA), smallest_revisit=100)
    assert {r.record_type for r in read_bundles(bundles).collect()} == {"response"}


def test_files_and_empty_table(spark, scratch_dir):
    frame = spark.createDataFrame(PAGES, SCHEMA)
    warc_bundles.export_bundles(write_bundles(frame.coalesce(1)), scratch_dir)
    assert write_bundles(frame.limit(0)).count() == 0
