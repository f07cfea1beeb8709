"""Classic capture files (the pcap format) held as binary values: checks, and decoding into frame headers.

Files are decoded in parallel where the scan put them.  A file arrives as one binary
value and is decoded a few megabytes at a time.  Files on shared storage can be read by
path instead, in parts and whatever their size (``capture_paths``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcut.functions.scalars import capture_name
from flowcut.sources.frames import FILE_HEADER, MAGIC, bytes_reader, decode_frames, next_start, parse_file_header, pieces

FRAME_SCHEMA = (
    "file_id bigint, capture string, pkt_no bigint, ts_us bigint, src_ip string, dest_ip string, "
    "src_port int, dst_port int, proto string, wire_len int, payload_len int, tcp_flags int, tcp_win int"
)
CHECK_SCHEMA = (
    "file_id bigint, path string, format string, byte_order string, stamp_unit string, link_type int, "
    "records bigint, truncated boolean"
)


def named_frames(frames: pa.RecordBatch, file_id: int | None, capture: str | None) -> pa.RecordBatch:
    """Frames with the columns of their file in front."""
    rows = frames.num_rows
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(file_id, pa.int64()), rows), pa.repeat(pa.scalar(capture, pa.string()), rows), *frames.columns],
        ["file_id", "capture", *frames.schema.names],
    )


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, capture, content in zip(*batch.columns):
            data = memoryview(content.as_buffer() or b"")
            header = parse_file_header(bytes(data[:FILE_HEADER]))
            if header is None or not header.readable:
                continue
            for piece in pieces(bytes_reader(data), len(data), header.order):
                frames = decode_frames(piece.data, piece.starts, header, piece.first_no)
                yield named_frames(frames, file_id.as_py(), capture.as_py())


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in CHECK_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.bool_()]
    for batch in batches:
        rows = []
        for file_id, path, content in zip(*batch.columns):
            data = memoryview(content.as_buffer() or b"")
            header = parse_file_header(bytes(data[:FILE_HEADER]))
            found = ("other", None, None, None, None, None)
            if header is not None:
                count, after = next_start(bytes_reader(data), len(data), header.order, FILE_HEADER, len(data))
                found = ("classic", header.order, header.unit, header.link, count, after != len(data))
            rows.append((file_id.as_py(), path.as_py(), *found))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def decode_files(files: DataFrame) -> DataFrame:
    """Frame headers of capture files (``file_id``, ``path``, ``content``), one task per file batch.

    Files in another format or with another link type give no rows (see ``check_files``).
    """
    named = files.select("file_id", capture_name(F.col("path")).alias("capture"), "content")
    return named.mapInArrow(_decode, FRAME_SCHEMA)


def is_classic(content: Column) -> Column:
    """Whether binary ``content`` starts with a classic-format magic number (JVM-side, no decoding)."""
    stored = [f"{magic:08X}" for magic in (int.from_bytes(m.to_bytes(4, "little"), "big") for m in MAGIC)]
    return F.coalesce((F.length(content) >= 4) & F.hex(F.substring(content, 1, 4)).isin(stored), F.lit(False))


def skip_reason(content: Column) -> Column:
    """Why a file gives no frames by rule; NULL for a classic Ethernet capture (JVM-side, no decoding)."""
    little = F.hex(F.substring(content, 1, 4)).isin("D4C3B2A1", "4D3CB2A1")
    ethernet = F.when(little, "01000000").otherwise("00000001")
    return (
        F.when(~is_classic(content), "other format")
        .when(F.length(content) < FILE_HEADER, "short header")
        .when(F.hex(F.substring(content, 21, 4)) != ethernet, "other link type")
    )


def check_files(files: DataFrame) -> DataFrame:
    """Format, byte order, stamp unit, link type, complete records and truncation per file."""
    return files.select("file_id", "path", "content").mapInArrow(_check, CHECK_SCHEMA)
