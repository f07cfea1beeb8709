"""Capture files on shared storage, read by path, whatever their size.

A file is cut into parts that are read and decoded in parallel.  A part's bytes don't
say where its first record begins, so each part looks for a start from which all records
up to some way on look right, and follows them to the next part.  The answers are then
checked in file order: a part must begin where the part before it ended.  Parts that
guessed wrong, which takes frames that look like capture files themselves, are done
again from the right place.  Only headers are held: memory does not grow with a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcut.functions.scalars import capture_name
from flowcut.session import materialize
from flowcut.sinks.files import open_filesystem
from flowcut.sources.frames import (
    FILE_HEADER, LINK_ETHERNET, RECORD_HEADER, FileHeader, Reader, decode_frames, likely_start, next_start, parse_file_header, pieces,
)
from flowcut.sources.listing import spread
from flowcut.sources.pcap import FRAME_SCHEMA, named_frames

#: Bytes of a file that one task handles at a time.
PART_BYTES = 64 << 20
#: A part looks this far for its first record, several times the largest record.
LOOK_BYTES = 1 << 20

FILE_SCHEMA = "file_id long, path string, size long, byte_order string, stamp_unit string, reason string"
PART_SCHEMA = (
    "file_id long, path string, size long, byte_order string, stamp_unit string, part long, start long, end long, entry long, "
    "after long, records long"
)
RECORD_SCHEMA = "file_id long, pkt_no long, ts_us long, wire_len long, stored binary"


def file_reader(path: str) -> Reader:
    """Read from a file on storage that ``pyarrow`` opens."""
    filesystem, root = open_filesystem(path)
    source = filesystem.open_input_file(root)

    def read(start: int, length: int) -> np.ndarray:
        data = np.frombuffer(source.read_at(length, start), np.uint8)
        return data if len(data) == length else np.concatenate([data, np.zeros(length - len(data), np.uint8)])

    return read


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        filesystem, root = open_filesystem(row["path"])
        with filesystem.open_input_file(root) as source:
            size, header = source.size(), parse_file_header(source.read_at(FILE_HEADER, 0))
        reason = (
            "other format" if header is None else "short header" if header.link is None
            else None if header.readable else "other link type"
        )
        found = {"size": size, "byte_order": header and header.order, "stamp_unit": header and header.unit, "reason": reason}
        yield pa.RecordBatch.from_pylist([row | found], pa.schema(
            [("file_id", pa.int64()), ("path", pa.string()), ("size", pa.int64()), ("byte_order", pa.string()), ("stamp_unit", pa.string()),
             ("reason", pa.string())]
        ))


def inspect_files(files: DataFrame) -> DataFrame:
    """Size, byte order and stamp unit of the files at ``path`` (with their ``file_id``).

    ``reason`` tells why a file gives no frames: ``other format``, ``short header`` or
    ``other link type``; NULL if it can be decoded.
    """
    return materialize(spread(files.select("file_id", "path"), "path").mapInArrow(_inspect, FILE_SCHEMA), "capture-headers")


def _header(row: dict) -> FileHeader:
    return FileHeader(row["byte_order"], row["stamp_unit"], LINK_ETHERNET)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the first record of each part, unless it is given, and count the records up to the next part."""
    for row in _rows(batches):
        read, start, end = file_reader(row["path"]), row["start"], row["end"]
        entry = row["entry"]
        if entry is None:
            look = min(LOOK_BYTES, end - start)
            entry = start + likely_start(read(start, look + RECORD_HEADER), look, _header(row))
        records, after = next_start(read, row["size"], row["byte_order"], entry, end)
        yield pa.RecordBatch.from_pylist([row | {"entry": entry, "after": after, "records": records}])


def locate_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The parts of inspected files: where each one's first record begins (``entry``) and its number (``first_no``)."""
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / F.lit(part_bytes))))
    start = F.col("part") * part_bytes
    parts = (
        files.where("reason is null")
        .select("file_id", "path", "size", "byte_order", "stamp_unit", part.alias("part"))
        .withColumn("start", start)
        .withColumn("end", F.least("size", start + part_bytes))
        .withColumn("entry", F.when(F.col("part") == 0, F.lit(FILE_HEADER).cast("long")))
    )
    found = materialize(spread(parts, "path", "part").mapInArrow(_follow, PART_SCHEMA), "capture-parts")
    in_file = Window.partitionBy("path").orderBy("part")
    while True:
        checked = found.withColumn("expected", F.coalesce(F.lag("after").over(in_file), F.lit(FILE_HEADER).cast("long")))
        wrong = checked.where("entry <> expected").drop("entry", "after", "records").withColumnRenamed("expected", "entry")
        if wrong.isEmpty():
            break
        again = spread(wrong, "path", "part").mapInArrow(_follow, PART_SCHEMA)
        found = materialize(checked.where("entry = expected").drop("expected").unionByName(again), "capture-parts")
    earlier = F.sum("records").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return found.where("entry < end").withColumn("first_no", F.coalesce(earlier, F.lit(0)))


def _pieces(row: dict, whole: bool = False):
    return pieces(file_reader(row["path"]), row["size"], row["byte_order"], row["entry"], row["end"], row["first_no"], whole)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        for piece in _pieces(row):
            yield named_frames(decode_frames(piece.data, piece.starts, _header(row), piece.first_no), row["file_id"], row["capture"])


def decode_parts(parts: DataFrame) -> DataFrame:
    """Frame headers of located parts, with ``file_id`` and ``capture``; the same rows as ``decode_files`` gives."""
    named = parts.withColumn("capture", capture_name(F.col("path")))
    return spread(named, "path", "part").mapInArrow(_decode, FRAME_SCHEMA)


def _stored_bytes(piece) -> pa.Array:
    """The captured bytes of a piece's frames.

    Headers and stored bytes take turns, so they are one binary column as they lie there.
    """
    turns = np.append(np.stack([piece.starts, piece.starts + RECORD_HEADER], axis=1).ravel(), piece.end).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(turns) - 1, [None, pa.py_buffer(turns), pa.py_buffer(piece.data)])
    return parts.take(pa.array(np.arange(1, len(turns), 2)))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        for piece in _pieces(row, whole=True):
            frames = decode_frames(piece.data, piece.starts, _header(row), piece.first_no)
            columns = [pa.repeat(pa.scalar(row["file_id"], pa.int64()), frames.num_rows), frames.column("pkt_no"), frames.column("ts_us")]
            columns += [frames.column("wire_len").cast(pa.int64()), _stored_bytes(piece)]
            yield pa.RecordBatch.from_arrays(columns, ["file_id", "pkt_no", "ts_us", "wire_len", "stored"])


def read_records(parts: DataFrame) -> DataFrame:
    """The records of located parts with their stored bytes: ``file_id``, ``pkt_no``, ``ts_us``, ``wire_len``, ``stored``."""
    return spread(parts, "path", "part").mapInArrow(_records, RECORD_SCHEMA)


def _decoded_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        for piece in _pieces(row, whole=True):
            frames = named_frames(decode_frames(piece.data, piece.starts, _header(row), piece.first_no), row["file_id"], row["capture"])
            yield pa.RecordBatch.from_arrays([*frames.columns, _stored_bytes(piece)], [*frames.schema.names, "stored"])


def decode_records(parts: DataFrame) -> DataFrame:
    """Frame headers as ``decode_parts`` gives them, with the ``stored`` bytes of each frame."""
    named = parts.withColumn("capture", capture_name(F.col("path")))
    return spread(named, "path", "part").mapInArrow(_decoded_records, FRAME_SCHEMA + ", stored binary")
