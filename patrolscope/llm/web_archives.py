"""WARC archives compressed with Zstandard: one frame per record, a dictionary in front.

Each archive of 640 KiB or more begins with a skippable frame that holds the dictionary
of its records; for a smaller one a dictionary would cost more than it saves.
Spark's text writer commits the archives, so a lost executor leaves no half file. It
puts a separator behind every record; that separator is an empty skippable frame, which
every Zstandard reader passes over.

The reader takes archives of any origin. It decodes frame by frame and checks headers,
lengths and digests; what is wrong with a record is told in its ``problem`` column.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.storage import looked_up, work_folder

#: Payloads from this many bytes on are stored once.
REVISIT_BYTES = 1000
FRAME, SKIPPABLE, DICTIONARY = b"\x28\xb5\x2f\xfd", range(0x184D2A50, 0x184D2A60), 0x184D2A5D
SEPARATOR = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 2 << 20
#: Long records are cut into samples of this size, as training needs many samples.
PIECE_BYTES = 8 << 10
READ_BYTES = 16 << 10
VERSION = b"WARC/1.1"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = "record_id string, url string, payload binary, refers_to string"
READ_SCHEMA = (
    "archive string, record_id string, record_type string, url string, refers_to string, payload_bytes long, "
    "payload_digest string, payload binary, problem string"
)
_READ_NAMES = [field.split()[0] for field in READ_SCHEMA.split(", ")]


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of an equal one, which has the HTTP header alone."""
    block = _HTTP.format(len(payload)).encode() + (b"" if refers_to else payload)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": _REVISIT_PROFILE if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in headers.items() if value is not None)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archive(date: str):
    """One task's records as frames; a dictionary is trained on its first records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    record_id, url, payload, refers_to = (value.as_py() for value in row)
                    yield warc_record(record_id or "", url, payload or b"", refers_to, date)

        source = records()
        first, size = [], 0
        for record in source:
            first.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        dictionary = None
        if size >= 10 * DICTIONARY_BYTES:
            samples = [record[at : at + PIECE_BYTES] for record in first for at in range(0, min(len(record), SAMPLE_BYTES), PIECE_BYTES)]
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1000, d=8)
            content = dictionary.as_bytes()
            yield _frames([struct.pack("<II", DICTIONARY, len(content)) + content])
        compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
        frames, held = [], 0
        for part in (first, source):
            for record in part:
                frames.append(compress(record))
                held += len(frames[-1])
                if held >= SAMPLE_BYTES:
                    yield _frames(frames)
                    frames, held = [], 0
        yield _frames(frames)

    return write


def _frames(frames: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])


def write_archives(records: DataFrame, folder: str) -> None:
    """Writes ``records`` (see ``RECORD_SCHEMA``) into the new ``folder``, an archive per partition.

    A record with ``refers_to`` becomes a revisit of that record. Null payloads are empty.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    frames = records.select("record_id", "url", "payload", "refers_to").mapInArrow(_archive(date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(folder)


@dataclass
class Record:
    """A record that was read; ``problem`` is null if all checks held."""

    record_id: str | None = None
    record_type: str | None = None
    url: str | None = None
    refers_to: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    problem: str | None = None


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> Record:
    """Reads one record and checks its version, headers, lengths and digest."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not version.startswith(b"WARC/1.") or not gap:
        return Record(problem="no WARC header")
    headers = _headers(lines)
    name = lambda field: headers[field].strip("<>") if field in headers else None
    record = Record(name("warc-record-id"), headers.get("warc-type"), headers.get("warc-target-uri"), name("warc-refers-to"))
    length = headers.get("content-length", "")
    if not record.record_id or not record.record_type or not length.isdigit():
        record.problem = "a required header is missing"
        return record
    block = rest[: int(length)]
    if len(block) < int(length) or rest[int(length) :] != b"\r\n\r\n":
        record.problem = "Content-Length doesn't fit the record"
        return record
    payload, told = block, None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = _headers(http.split(b"\r\n")[1:]).get("content-length")
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() == "sha1":
        digest = digest if len(digest) == 40 else base64.b32decode(digest).hex()
    record.payload_digest = digest.lower() or None
    if record.record_type == "revisit":
        record.payload_bytes = int(told) if told and told.isdigit() else None
        return record
    record.payload, record.payload_bytes = payload, len(payload)
    if told is not None and told != str(len(payload)):
        record.problem = "the payload's length isn't the one in its HTTP header"
    actual = hashlib.sha1(payload).hexdigest()
    if algorithm.lower() == "sha1" and record.payload_digest != actual:
        record.problem = "the payload doesn't match its digest"
    record.payload_digest = record.payload_digest or actual
    return record


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of each compressed frame; ValueError where a frame is broken."""
    view, at = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8 and view[at : at + 4] != FRAME:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends within a frame")
            if magic == DICTIONARY and at == 0:
                content = bytes(view[8 : 8 + size])
                content = decompressor.decompress(content) if content.startswith(FRAME) else content
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a frame")
            try:
                parts.append(frame.decompress(view[at : at + READ_BYTES]))
            except zstandard.ZstdError as error:
                raise ValueError(f"broken frame: {error}") from error
            at = min(at + READ_BYTES, len(view))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _read(with_payload: bool):
    def rows(name: str, archive: bytes) -> Iterator[tuple]:
        try:
            for data in read_frames(archive):
                record = parse_record(data)
                yield (name, record.record_id, record.record_type, record.url, record.refers_to, record.payload_bytes,
                       record.payload_digest, record.payload if with_payload else None, record.problem)
        except ValueError as error:
            yield (name, *[None] * 7, str(error))

    schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in _READ_NAMES])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                held, size = [], 0
                for row in rows(name.as_py(), content.as_py()):
                    held.append(row)
                    size += 1000 + len(row[7] or b"")
                    if size >= 8 * SAMPLE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return read


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives under ``path`` (see ``READ_SCHEMA``).

    Spark hands a task each archive whole, so an archive must fit into its memory.
    Where a frame is broken, the rest of that archive is one row with a problem.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(with_payload), READ_SCHEMA)


def with_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Adds ``refers_to``: the greatest key with an equal payload, or null for the row that keeps it.

    Payloads under ``REVISIT_BYTES`` are all kept. Rows that share the greatest key all
    keep theirs, and so do rows of which no equal has a key.
    """
    long = F.octet_length(payload) >= REVISIT_BYTES
    rows = pages.withColumn("_digest", F.when(long, F.sha2(F.col(payload), 256)))
    groups = rows.where(F.col("_digest").isNotNull()).groupBy("_digest").agg(F.max(key).alias("_keeper"), F.count("*").alias("_rows"))
    shared = groups.where((F.col("_rows") > 1) & F.col("_keeper").isNotNull()).drop("_rows")
    refers = F.when(~F.col("_keeper").eqNullSafe(F.col(key)), F.col("_keeper"))
    return looked_up(rows, shared, "_digest").withColumn("refers_to", refers).drop("_digest", "_keeper")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages into archives, reads those back and returns what each page's record says."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    name = lambda column: F.concat(F.lit("urn:page:"), column.cast("string"))
    folder = work_folder(spark, "archives")
    records = with_revisits(rows, "page_id", "payload").select(
        F.coalesce(name(F.col("page_id")), F.lit("urn:page:")).alias("record_id"), "url", "payload",
        name(F.col("refers_to")).alias("refers_to"),
    )
    write_archives(records, folder)
    number = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    found = read_archives(spark, folder, with_payload=False)
    return found.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "problem",
    )
