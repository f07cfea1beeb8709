"""Web archives: pages written as WARC records and read back as a table of payload chunks.

Writing: a page whose payload (HTML as UTF-8) equals that of a page with a smaller
id becomes a ``revisit`` of it, without its payload; payloads below
``MIN_REVISIT`` bytes are always stored.  Each task writes gzip-compressed
archives of about ``ARCHIVE_BYTES`` under unique names and moves them into place
when complete.  The returned manifest lists only archives of successful tasks,
so a retried task does no harm.

Reading: a payload is streamed as rows of at most ``chunk_bytes``, numbered in
their record.  Each row carries the size and SHA-256 digest of the payload up to
its end, so the last chunk has those of the whole payload and no task ever holds
a whole record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.session import materialize
from flowcut.sinks.files import ensure_folder, open_filesystem

MIN_REVISIT = 100
ARCHIVE_BYTES = 256 << 20
PAGE_URN = "urn:x-page:"
CHUNK_SCHEMA = (
    "archive string, record_no long, page_id long, url string, record_type string, refers_to long, "
    "chunk_no long, data binary, bytes_so_far long, digest_so_far string, is_last boolean"
)
ARROW_CHUNKS = pa.schema([
    ("archive", pa.string()), ("record_no", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_no", pa.int64()), ("data", pa.binary()),
    ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("is_last", pa.bool_()),
])


def _write(folder: str, written_at: str, piece: int = 1 << 20):
    def record(out, page_id: int, url: str | None, payload: memoryview, digest: str, refers_to: int | None) -> int:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        stored = len(payload) if refers_to is None else 0
        lines = [
            "WARC/1.1",
            f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{PAGE_URN}{page_id}>",
            f"WARC-Date: {written_at}",
            "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha256:{digest}",
            f"Content-Length: {len(http) + stored}",
        ]
        if url is not None:
            lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
        if refers_to is not None:
            lines.append(f"WARC-Refers-To: <{PAGE_URN}{refers_to}>")
            lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        out.write("\r\n".join(lines).encode() + b"\r\n\r\n" + http)
        for start in range(0, stored, piece):
            out.write(payload[start:start + piece])
        out.write(b"\r\n\r\n")
        return len(http) + stored

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(folder)
        sink = name = None
        records = size = 0

        def closed() -> pa.RecordBatch:
            sink.close()
            filesystem.move(f"{root}/.{name}.tmp", f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

        for batch in batches:
            ids, urls, digests, owners = (batch.column(k).to_pylist() for k in (0, 1, 3, 4))
            for k, (page_id, url, digest, refers_to) in enumerate(zip(ids, urls, digests, owners)):
                if sink is None:
                    name, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = filesystem.open_output_stream(f"{root}/.{name}.tmp", compression=None)
                payload = memoryview(batch.column(2)[k].as_buffer())
                with gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=3, mtime=0) as member:
                    size += record(member, page_id, url, payload, digest, refers_to)
                records += 1
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    sink = None
        if sink is not None:
            yield closed()

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` into archives in ``folder``; returns ``archive`` and ``records``.

    ``pages`` needs ``page_id`` (long, not NULL), ``url`` and ``html``; other
    columns are ignored.  A NULL page is an empty payload, a NULL ``url`` leaves
    the address out.  Rows that repeat the ``page_id`` of a response are
    responses too.  An empty table writes no archive.
    """
    ensure_folder(folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    stored = rows.where(F.octet_length("payload") >= MIN_REVISIT).select("page_id", "digest")
    owners = stored.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = (
        stored.join(owners.where("last > refers_to"), "digest")
        .where("page_id > refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    records = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(records.mapInArrow(_write(folder, written_at), "archive string, records long"), "archives")


def _read(folder: str, chunk_bytes: int):
    def headers(source) -> dict[str, str]:
        found = {}
        while (line := source.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    def page(urn: str | None) -> int | None:
        return int(urn.strip("<>").removeprefix(PAGE_URN)) if urn else None

    def chunks(archive: str, source) -> Iterator[tuple]:
        number = 0
        while source.readline():
            warc = headers(source)
            own = (archive, number, page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
                   page(warc.get("warc-refers-to")))
            source.readline()
            left = size = int(headers(source)["content-length"])
            if warc["warc-type"] == "revisit":
                yield (*own, 0, b"", size, warc["warc-payload-digest"].removeprefix("sha256:"), True)
            else:
                digest, part = hashlib.sha256(), 0
                while left or part == 0:
                    data = source.read(min(chunk_bytes, left))
                    if len(data) < min(chunk_bytes, left):
                        raise ValueError(f"{archive} ends inside record {number}")
                    digest.update(data)
                    left -= len(data)
                    yield (*own, part, data, size - left, digest.hexdigest(), left == 0)
                    part += 1
            source.read(4)
            number += 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(folder)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                held, size = [], 0
                with filesystem.open_input_stream(f"{root}/{archive}", compression=None) as stream, gzip.GzipFile(fileobj=stream) as source:
                    for row in chunks(archive, source):
                        held.append(row)
                        size += len(row[7]) + 200
                        if size >= 4 * chunk_bytes:
                            yield _as_batch(held)
                            held, size = [], 0
                if held:
                    yield _as_batch(held)

    return read


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_CHUNKS)], schema=ARROW_CHUNKS)


def read_chunks(archives: DataFrame, folder: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """The payload chunks of all records in ``archives`` (column ``archive``: file names in ``folder``).

    One row per chunk; an empty payload and a revisit have one chunk without data.
    For a revisit, size and digest are those its record states for the payload.
    """
    count = max(1, archives.count())
    return archives.select("archive").repartition(count, "archive").mapInArrow(_read(folder, chunk_bytes), CHUNK_SCHEMA)


def archived_records(chunks: DataFrame) -> DataFrame:
    """One row per record: size and digest of the full payload, and what a revisit refers to."""
    return chunks.where("is_last").select(
        "page_id",
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
