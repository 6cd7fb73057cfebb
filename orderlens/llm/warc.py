"""WARC archives of web pages: writing them from a table and reading them back.

Each record is a gzip member of its own. A page whose payload an earlier page
has, too, becomes a revisit record, which names that page and holds no payload.

Spark's text files carry the archives, so they lie on any file system Spark can
write to, and a lost task's file is written anew. A gzip member ends in the
highest byte of its length, which is 0 below 16 MiB. That byte is left to the
line separator; after a longer member it is padding, which gzip readers skip.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize
from orderlens.operators.skew import salted_left_join

# So many of the most frequent payloads are joined in several tasks each.
COMMON_PAYLOADS = 100
_KEY = "_payload_sha1"
_PIECE = 1 << 14
# Payload bytes that are returned together.
_BATCH_BYTES = 16 << 20
_RECORD_ID = "urn:page:"
_NAMES = ["page_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"]
_TYPES = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string()]


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` of an equal payload of at least ``min_bytes``, if it is another.

    ``pages`` has the columns ``page_id`` and ``payload`` (binary; null is empty). Rows that
    repeat both are originals alike. A null id is never referred to.
    """
    payload = F.coalesce("payload", F.encode(F.lit(""), "utf-8"))
    keyed = pages.withColumn("payload", payload).withColumn(_KEY, F.sha1("payload"))
    first = keyed.where(F.octet_length("payload") >= min_bytes).groupBy(_KEY)
    first = first.agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_pages")).where("_pages > 1")
    first = materialize(first, "originals")
    # The pages of very common payloads, such as empty ones, are spread over several tasks.
    common = [row[_KEY] for row in first.orderBy(F.desc("_pages")).limit(COMMON_PAYLOADS).collect()]
    joined = salted_left_join(keyed, first, _KEY, common, salt_columns=["page_id"])
    original = F.col("page_id").eqNullSafe(F.col("_first"))
    return joined.withColumn("refers_to", F.when(~original, F.col("_first"))).drop(_KEY, "_first", "_pages")


def write_archive(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Write one WARC record per page to the folder ``path``, as gzip files whose names end in ``.txt``.

    ``pages`` has the columns ``page_id``, ``url``, ``payload`` (binary; null is
    empty) and ``refers_to``. Others are ignored. Where ``refers_to`` isn't
    null, the record is a revisit. Spaces and control characters of a url are
    percent-encoded; a page without a url gets a record without one.
    """
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, size = [], 0
            for row in zip(*batch.columns):
                member = _member(*(value.as_py() for value in row), date)
                records.append(member.removesuffix(b"\0"))
                size += len(member)
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
                    records, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    rows = pages.select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    rows.mapInArrow(members, "record binary").select(F.col("record").cast("string")).write.text(path, lineSep="\0")


def _digest(sha1: hashlib._Hash) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _member(page_id: str | None, url: str | None, payload: bytes | None, refers_to: str | None, date: str) -> bytes:
    payload = payload or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD_ID}{page_id or ''}>",
        "WARC-Date": date,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
        "WARC-Block-Digest": f"sha1:{_digest(hashlib.sha1(block))}",
        "WARC-Payload-Digest": f"sha1:{_digest(hashlib.sha1(payload))}",
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{_RECORD_ID}{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    compress = zlib.compressobj(wbits=31)
    return compress.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + compress.flush()


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``, with their digests verified.

    Returns ``page_id`` and ``refers_to`` as text, ``record_type``,
    ``target_uri``, ``payload_digest`` (SHA-1 in base32) and ``payload_bytes``,
    both of the full payload also where the record refers to another, ``payload``
    (null for those, and without ``payloads``), and ``problem``: null, or what is
    wrong with the record. After a damaged record, reading goes on at the next one.

    A task holds one archive as stored, and inflates one record at a time.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in _read_members(memoryview(content.as_buffer()), payloads):
                    rows.append(row)
                    size += len(row[-2] or b"") + 500
                    if size > _BATCH_BYTES:
                        yield _as_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _as_batch(rows)

    schema = "page_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, schema)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)


class _Member(io.RawIOBase):
    """The inflated bytes of the gzip member that begins at ``at``, taken in piece by piece."""

    def __init__(self, data: memoryview, at: int):
        self._data, self._inflate, self.at = data, zlib.decompressobj(wbits=31), at

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflate.eof:
            left = self._inflate.unconsumed_tail
            piece = left or self._data[self.at : self.at + _PIECE]
            if not piece:
                raise ValueError("archive ends within a record")
            self.at += 0 if left else len(piece)
            inflated = self._inflate.decompress(piece, len(buffer))
            if self._inflate.eof:
                self.at -= len(self._inflate.unused_data)
            if inflated:
                buffer[: len(inflated)] = inflated
                return len(inflated)
        return 0


def _read_members(data: memoryview, payloads: bool) -> Iterator[tuple]:
    at = 0
    while at < len(data):
        if data[at] == 0:
            at += 1
            continue
        member = _Member(data, at)
        try:
            stream = io.BufferedReader(member, _PIECE)
            record = _read_record(stream, payloads)
            if stream.read(1):
                raise ValueError("record is longer than its length")
            yield record
            at = member.at
        except (ValueError, KeyError, zlib.error) as error:
            yield *[None] * 7, str(error)
            following = re.compile(rb"\x1f\x8b\x08").search(data, at + 1)
            at = following.start() if following else len(data)


def _read_headers(stream: io.BufferedReader) -> tuple[dict[str, str], bytes]:
    """The header fields up to an empty line, and their bytes."""
    lines = [stream.readline()]
    while lines[-1].strip():
        lines.append(stream.readline())
    fields = (line.decode().partition(":") for line in lines[1:-1])
    return {name.lower(): value.strip() for name, _, value in fields}, b"".join(lines)


def _read_record(stream: io.BufferedReader, payloads: bool) -> tuple:
    headers, _ = _read_headers(stream)
    http, head = _read_headers(stream)
    block, payload, kept = hashlib.sha1(head), hashlib.sha1(), io.BytesIO()
    left = size = int(headers["content-length"]) - len(head)
    while left > 0:
        piece = stream.read(min(left, _PIECE))
        if not piece:
            raise ValueError("record is shorter than its length")
        left -= len(piece)
        block.update(piece)
        payload.update(piece)
        if payloads:
            kept.write(piece)
    if left or stream.read(4) != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    revisit = headers["warc-type"] == "revisit"
    stated, problem = headers["warc-payload-digest"].removeprefix("sha1:"), None
    if headers["warc-block-digest"] != f"sha1:{_digest(block)}":
        problem = "block digest differs"
    elif not revisit and stated != _digest(payload):
        problem = "payload digest differs"
    page_id, refers_to = (headers.get(n, "").strip("<>").removeprefix(_RECORD_ID) or None for n in ("warc-record-id", "warc-refers-to"))
    content = kept.getvalue() if payloads and not revisit else None
    size = int(http["content-length"]) if revisit else size
    return page_id, headers["warc-type"], headers.get("warc-target-uri"), refers_to, stated, size, content, problem
