"""Web archives in the WARC 1.1 format: writing pages, and reading records.

An archive is a row of gzip members, one per record, so that a reader can start
at any record and holds one at a time. Spark's own writer and reader move the
bytes, so archives may lie in any store that Spark reaches. Payloads that an
earlier page already has are stored as revisit records without their bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_dir, read_table

# Shorter payloads are stored in full each time: a revisit would save nothing.
LEAST_REVISIT_BYTES = 100
# With pages of some 10 KB, archives of about 30 MB; a reader holds one of them.
RECORDS_PER_ARCHIVE = 10_000
CHUNK = 1 << 16
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


class Record(NamedTuple):
    headers: dict[str, str]
    """WARC headers, names in lower case."""
    http: dict[str, str]
    payload: bytes
    verified: bool
    """The payload has the stated digest; revisits carry none to verify."""


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def write_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                 refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. With ``refers_to`` it is a revisit: it keeps the
    HTTP headers and the digest of the payload, not its bytes."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        headers.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_members(archive: bytes) -> Iterator[bytes]:
    """Every gzip member's content in turn, inflated in small steps."""
    view, at = memoryview(archive), 0
    while at < len(view):
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            chunk = view[at:at + CHUNK]
            parts.append(inflate.decompress(chunk))
            at += len(chunk) - len(inflate.unused_data)
        yield b"".join(parts)


def read_records(archive: bytes) -> Iterator[Record]:
    """The records of an archive in order. Each is framed by its Content-Length, and
    a response's payload is checked against its digest."""
    for member in read_members(archive):
        at = 0
        while at < len(member):
            end = member.find(b"\r\n\r\n", at)
            if not member.startswith(b"WARC/", at) or end < 0:
                raise ValueError(f"no WARC record at byte {at} of its member")
            headers = _headers(member[at:end])
            start, length = end + 4, int(headers["content-length"])
            block = member[start:start + length]
            if len(block) < length:
                raise ValueError("a record is shorter than its Content-Length")
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
            verified = headers.get("warc-type") != "revisit" and hashlib.sha256(payload).hexdigest() == digest
            yield Record(headers, _headers(http), payload, verified)
            at = start + length + 4


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    Of the pages whose equal payloads have 100 bytes or more, the one with the
    smallest page_id is stored as a response, the others as revisits of it;
    repeated rows of that page are all responses. A missing html is an empty
    payload, a missing url leaves its header out.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    first = (full.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    refers = F.when(F.col("first_id") != F.coalesce("page_id", F.col("first_id") - 1), F.col("first_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                member = write_record(**row, date=date)
                # Spark's text writer ends each row with the zero byte that a member
                # under 16 MB ends with; a longer one gets an empty member after it.
                out.append((member if member.endswith(b"\0") else member + EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    (full.join(first, "digest", "left")
     .select("page_id", "url", F.when(refers.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
             "size", "digest", refers.alias("refers_to"))
     .mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives under ``path``, a row per record: page, payload
    size and digest, record type, and the page that a revisit refers to. A
    response whose payload doesn't have the stated digest stops the job.

    Each archive is read whole by one task, so it must fit its memory.
    """
    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for record in read_records(archive.as_buffer()):
                    headers, kind = record.headers, record.headers["warc-type"]
                    if kind == "response" and not record.verified:
                        raise ValueError(f"{headers['warc-record-id']} doesn't have its stated digest")
                    rows.append({
                        "page_id": page(headers["warc-record-id"]),
                        "payload_bytes": int(record.http["content-length"]),
                        "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:"),
                        "record_type": kind, "refers_to": page(headers.get("warc-refers-to")),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        index, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``pages`` table as archives in a new folder of the shared storage,
    and return the index as read back from them."""
    path = new_work_dir(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path)
