"""Extractor flow files: JSON lines, one flow per line, in file order.

Lines come either from text files (one file per capture) or from a table of
``(file_path, line_no, line)``.  Either way each file is one capture, named
as the catalog names files, and two files may not give the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcut.functions.scalars import capture_name
from flowcut.session import materialize
from flowcut.sinks.files import open_filesystem
from flowcut.sources.listing import list_files, spread

LINE_COLUMNS = ("file_path", "line_no", "line")
NEWLINE = 10
#: Bytes of a file that one task reads, and that it holds at a time.
RANGE_BYTES, PIECE_BYTES = 64 << 20, 8 << 20


def _text(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lines from ``starts`` to ``ends`` of ``data``; bytes that are no UTF-8 become replacement characters."""
    turns = np.append(np.stack([starts, ends], axis=1).ravel(), len(data)).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_binary(), len(turns) - 1, [None, pa.py_buffer(turns), pa.py_buffer(data)])
    lines = parts.take(pa.array(np.arange(0, len(turns) - 1, 2)))
    try:
        return lines.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([line.as_py().decode("utf-8", "replace") for line in lines], pa.string())


def range_lines(source, start: int, end: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """The lines that begin from byte ``start`` to ``end`` of an open file: data, and where in it they start and end.

    A line ends before a newline, or with the file.  Holds one piece of the file, or the longest line.
    """
    # The line at ``start`` begins there only if a newline comes before it.
    at, inside = max(start - 1, 0), start > 0
    source.seek(at)
    held = b""
    while at < end:
        piece = source.read(PIECE_BYTES)
        data = held + piece
        stops = np.flatnonzero(np.frombuffer(data, np.uint8) == NEWLINE)
        if not piece and data:
            stops = np.append(stops, len(data))
        starts = np.append(0, stops[:-1] + 1) if len(stops) else stops
        rest = int(stops[-1]) + 1 if len(stops) else 0
        if inside and len(stops):
            starts, stops, inside = starts[1:], stops[1:], False
        own = at + starts < end
        if own.any():
            yield data, starts[own], stops[own]
        held, at = data[rest:], at + rest
        if not piece:
            break


def _ranges(batches: Iterator[pa.RecordBatch], handle) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, root = open_filesystem(row["path"])
            with filesystem.open_input_file(root) as source:
                yield from handle(row, range_lines(source, row["start"], row["end"]))


def _count_lines(row: dict, parts) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pylist([row | {"lines": sum(len(starts) for _, starts, _ in parts)}])


def _read_lines(row: dict, parts) -> Iterator[pa.RecordBatch]:
    number = row["first_no"]
    for data, starts, ends in parts:
        columns = [pa.repeat(row["path"], len(starts)), pa.array(np.arange(number, number + len(starts))), _text(data, starts, ends)]
        yield pa.RecordBatch.from_arrays(columns, list(LINE_COLUMNS))
        number += len(starts)


def read_flow_files(spark: SparkSession, paths: list[str] | str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read JSON-lines flow files as ``(file_path, line_no, line)``.

    ``paths`` are files or folders, taken literally: no character is a wildcard, and files
    whose names start with "_" or "." are read like any other.  Lines end with a newline.
    Compressed files are not unpacked.

    A large file is read as ranges of bytes in parallel.  Each range counts the lines that
    begin in it, which numbers the lines of the ranges after it.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = list_files(spark, paths).where("size > 0").select("path", "size", start.alias("start"))
    ranges = ranges.select("path", "start", F.least("size", F.col("start") + range_bytes).alias("end"))
    counted = materialize(
        spread(ranges, "path", "start").mapInArrow(
            lambda batches: _ranges(batches, _count_lines), "path string, start long, end long, lines long"
        ),
        "line-ranges",
    )
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("first_no", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return spread(numbered, "path", "start").mapInArrow(
        lambda batches: _ranges(batches, _read_lines), "file_path string, line_no long, line string"
    )


def with_capture(lines: DataFrame) -> DataFrame:
    """Add the capture name of each line's file."""
    return lines.withColumn("capture", capture_name(F.col("file_path")))


def name_clashes(files: DataFrame) -> DataFrame:
    """Capture names given by more than one distinct file path (``file_path`` column)."""
    named = files.select("file_path").distinct().withColumn("capture", capture_name(F.col("file_path")))
    return (
        named.groupBy("capture")
        .agg(F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("file_path")).alias("paths"))
        .filter(F.col("files") > 1)
    )


def require_unique_captures(lines: DataFrame) -> None:
    """Fail when two flow files give the same capture name; their blocks would mix."""
    clash = name_clashes(lines).limit(1).collect()
    if clash:
        row = clash[0]
        raise ValueError(f"capture name {row['capture']!r} is given by several files: {row['paths']}")
