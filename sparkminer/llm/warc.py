"""WARC archives of web pages, each record compressed on its own with a Zstandard dictionary that the archive carries.

An archive starts with a skippable frame that holds the dictionary, built from the archive's first records (empty where
these are too few or too alike); then comes one frame for each record, so a reader can start at any of them.  Spark's text sink writes the files, which
makes them safe against lost tasks on every file system: a line is a frame, and the line separator is an empty
skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkminer.llm.tables import stored

#: Skippable frames: magic number and length, both little-endian; the first magic marks a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
#: The dictionary's size, and the bytes of records that it is built from.
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20
LEVEL = 3
#: A full archive: its frames, the dictionary's included, and the bytes of its records before compression.
ARCHIVE_FRAMES, ARCHIVE_BYTES = 20_000, 256 << 20
#: Rows and bytes that go to Spark at once.
BATCH_ROWS, BATCH_BYTES = 500, 4 << 20
PAGE = "urn:page:"


def record_bytes(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response or revisit record; a revisit has the HTTP headers but no payload, and a page without id a random name."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = uuid.uuid4().urn if page_id is None else f"{PAGE}{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", "WARC-Target-URI: " + "".join(url.split()), f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on records, or none where they are too few or too alike to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8, level=LEVEL)
    except zstandard.ZstdError:
        return None


def compressed(records: Iterator[bytes], most_frames: int, most_bytes: int) -> Iterator[bytes]:
    """The frames of one archive, taken from ``records`` until it is full."""
    samples, size = [], 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES or len(samples) == most_frames - 1 or size >= most_bytes:
            break
    found = build_dictionary(samples)
    content = found.as_bytes() if found else b""
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=found)
    frames = 1 + len(samples)
    while samples:
        yield compressor.compress(samples.pop(0))
    while frames < most_frames and size < most_bytes and (record := next(records, None)) is not None:
        yield compressor.compress(record)
        frames, size = frames + 1, size + len(record)


def archives(records: Iterator[bytes], most_frames: int, most_bytes: int) -> Iterator[bytes]:
    """The frames of all archives, each filled up with empty ones so that the next starts after ``most_frames``."""
    filled = 0
    while (record := next(records, None)) is not None:
        yield from (b"" for _ in range(-filled % most_frames))
        filled = 0
        for frame in compressed(chain([record], records), most_frames, most_bytes):
            filled += 1
            yield frame


def in_batches(rows: Iterator[tuple], schema: pa.Schema, sized: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches; the column number ``sized`` holds most of their bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[sized] or b"")
        if len(held) == BATCH_ROWS or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0,
                   archive_frames: int = ARCHIVE_FRAMES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write pages (page_id, url, html) as archives into a new folder.

    Of pages with equal payloads of ``min_bytes`` or more the one with the smallest id is a response, and the
    others are revisits of it; smaller payloads are all responses.  A null html is an empty payload, a null url an
    empty address.  Repeated rows give a record each.  A page without id has a record too, a revisit where a page with an
    id has the same payload.  An archive ends with the record that
    fills it to ``archive_bytes`` or ``archive_frames``, whatever the size of Spark's partitions.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keys = stored(rows.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes")), "page_digests")
    firsts = keys.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (keys.join(firsts, "digest").where("refers_to is not null and not page_id <=> refers_to")
                .select(F.col("page_id").alias("id"), F.col("digest").alias("same"), "refers_to").distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record_bytes(page.as_py(), url.as_py(), payload.as_py(), first.as_py(), date)
                   for batch in batches for page, url, payload, first in zip(*(batch.column(c) for c in range(4)), strict=True))
        return in_batches(((frame,) for frame in archives(records, archive_frames, archive_bytes)), pa.schema({"frame": pa.binary()}), 0)

    same_page = F.col("page_id").eqNullSafe(F.col("id")) & (F.sha2("payload", 256) == F.col("same"))
    dealt = rows.join(revisits, same_page, "left").select("page_id", "url", "payload", "refers_to")
    (dealt.mapInArrow(write, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", archive_frames).text(folder))


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one record in memory at a time."""
    magic, size = struct.unpack_from("<II", content) if len(content) >= 8 else (0, 0)
    found = zstandard.ZstdCompressionDict(content[8: 8 + size]) if magic == DICTIONARY_MAGIC and size else None
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=found).stream_reader(io.BytesIO(content), read_across_frames=True))
    while stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, url, payload_bytes, payload_digest, record_type, refers_to and the payload (null for revisits).

    The length and digest of a response are those of the payload as read, not as its headers claim.
    """
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                        "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()})

    def page_of(name: str | None) -> int | None:
        """The page that a record's name stands for, if it has an id."""
        return int(name.strip("<>").removeprefix(PAGE)) if name and name.startswith("<" + PAGE) else None

    def rows_of(content: bytes) -> Iterator[tuple]:
        for headers, block in read_records(content):
            http, _, payload = block.partition(b"\r\n\r\n")
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            first = headers.get("WARC-Refers-To")
            if first:
                size, digest, payload = int(http.rpartition(b" ")[2]), headers["WARC-Payload-Digest"].partition(":")[2], None
            yield page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, digest, headers["WARC-Type"], page_of(first), payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((row for batch in batches for content in batch.column(0) for row in rows_of(content.as_py())), schema, 6)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
