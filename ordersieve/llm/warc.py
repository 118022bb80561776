"""Web archives as seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames, each holding several WARC
records, followed by a seek table in a skippable frame, so that any
Zstandard reader can unpack the whole bundle and an index can unpack one frame
alone. Bundles are rows of a table with their index, which maps every record
to its frame and its offset within it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.hashing import byte_texts
from ordersieve.session import materialize

#: Values of the seekable Zstandard format and of the WARC revisit profile.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

BUNDLE_SCHEMA = ("bundle_id string, content binary, "
                 "index array<struct<record_id:string,frame:int,offset:bigint,length:bigint>>")
_INDEX_TYPE = pa.list_(pa.struct([("record_id", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()),
                                  ("length", pa.int64())]))


def write_bundle(frames: list[bytes]) -> bytes:
    """The frames compressed one by one, with a footer that lists their sizes."""
    packer = zstandard.ZstdCompressor()
    packed = [packer.compress(f) for f in frames]
    table = b"".join(struct.pack("<II", len(p), len(f)) for p, f in zip(packed, frames))
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return b"".join([*packed, struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)), table, footer])


def frame_places(bundle: bytes) -> list[tuple[int, int, int]]:
    """(offset, packed size, full size) of each frame, from the footer alone."""
    n, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    places, offset = [], 0
    for packed, full in struct.iter_unpack("<II", bundle[-9 - 8 * n:-9]):
        places.append((offset, packed, full))
        offset += packed
    return places


def read_frame(bundle: bytes, place: tuple[int, int, int]) -> bytes:
    """One frame unpacked, without touching the others."""
    offset, packed, full = place
    return zstandard.ZstdDecompressor().decompress(bundle[offset:offset + packed], max_output_size=full)


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        # White space and control characters cannot stand in a header field.
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _bundles(date: str, frame_bytes: int, bundle_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames, frame, index, size = [], [], [], 0

        def bundle() -> pa.RecordBatch:
            content = write_bundle([*frames, b"".join(frame)] if frame else frames)
            name = hashlib.sha1(content).hexdigest()
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([content]), pa.array([index], _INDEX_TYPE)],
                                              ["bundle_id", "content", "index"])

        offset = 0
        for batch in batches:
            page_ids, urls, refers = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for page_id, url, payload, refers_to in zip(page_ids, urls, byte_texts(batch.column(2)), refers):
                payload = payload or b""
                record = _record(page_id, url, payload, _base32_sha1(payload), refers_to, date)
                index.append({"record_id": f"urn:page:{'' if page_id is None else page_id}", "frame": len(frames),
                              "offset": offset, "length": len(record)})
                frame.append(record)
                offset += len(record)
                size += len(record)
                if offset >= frame_bytes:
                    frames.append(b"".join(frame))
                    frame, offset = [], 0
                if size >= bundle_bytes:
                    yield bundle()
                    frames, frame, index, size, offset = [], [], [], 0, 0
        if index:
            yield bundle()
    return run


def write_archives(pages: DataFrame, *, min_payload: int = 0, frame_bytes: int = 1 << 18,
                   bundle_bytes: int = 1 << 24) -> DataFrame:
    """Archive bundles (bundle_id, content, index) with one WARC record per row of pages.

    Of records with equal payloads of at least ``min_payload`` bytes, the one
    with the smallest page_id is a response and the others are revisits that
    refer to it; smaller payloads are all responses. The bundles are written
    to the shared folder once.

    Only page_id, url and html are read. A null html is an empty payload, a
    null url leaves out the target, and a row with a null page_id is a
    response whose record has an empty name.
    """
    pages = pages.select("page_id", "url", "html").withColumn("digest", F.sha1(F.coalesce("html", F.lit(""))))
    firsts = materialize(
        pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_payload).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"),
        "first-pages")
    records = pages.join(firsts, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(records.mapInArrow(_bundles(date, frame_bytes, bundle_bytes), BUNDLE_SCHEMA), "archives")


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each WARC record in an unpacked frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        start = end + 4
        at = start + int(fields["Content-Length"])
        yield fields, frame[start:at]
        at += 4


def _page_id(name: str | None) -> int | None:
    number = name[len("<urn:page:"):-1] if name else ""
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    for batch in batches:
        for bundle in batch.column(0).to_pylist():
            for place in frame_places(bundle):
                rows = []
                for fields, block in parse_records(read_frame(bundle, place)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and _base32_sha1(payload) != digest:
                        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                    rows.append((_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"),
                                 int(http.rpartition(b"Content-Length: ")[2]), digest, kind,
                                 _page_id(fields.get("WARC-Refers-To")), payload if kind == "response" else None))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*columns[:6], columns[6].cast(pa.string())], names)


def read_archives(bundles: DataFrame) -> DataFrame:
    """One row per record: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Responses are checked against their digest; a damaged one is an error.
    The payload of a revisit is null; its size and digest are the full
    payload's.
    """
    return bundles.select("content").mapInArrow(
        _read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
               "refers_to bigint, payload string")
