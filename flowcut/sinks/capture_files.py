"""Writing classic capture files of any size, frames in time order.

Frames are sorted by Spark.  Every task writes its range as parts, one per capture, and
the parts of a capture are then joined in order, so no task holds more than a batch of
frames.  Files are little-endian with microsecond stamps.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcut.session import materialize, scratch_path
from flowcut.sinks.files import concat_writer, ensure_folder, open_filesystem
from flowcut.sources.frames import RECORD_HEADER, file_header_bytes

ORDER = ("capture", "ts_us", "file_id", "pkt_no")


def record_bytes(ts_us: np.ndarray, wire_len: np.ndarray, stored: pa.Array) -> pa.Buffer:
    """Records as they lie in a file: their headers and stored bytes, one after the other."""
    heads = np.stack([ts_us // 1_000_000, ts_us % 1_000_000, pc.binary_length(stored).to_numpy(), wire_len], axis=1).astype("<u4")
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(RECORD_HEADER), len(heads), [None, pa.py_buffer(np.ascontiguousarray(heads))])
    joined = pc.binary_join_element_wise(fixed.cast(pa.binary()), stored, b"")
    return joined.buffers()[2].slice(0, pc.sum(pc.binary_length(joined)).as_py())


def _write_parts(staging: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(staging)
        part, capture, stream, path, frames, size = TaskContext.get().partitionId(), None, None, "", 0, 0

        def finished() -> Iterator[pa.RecordBatch]:
            if stream is not None:
                stream.close()
                yield pa.RecordBatch.from_pydict({"capture": [capture], "part": [part], "path": [path], "frames": [frames], "bytes": [size]})

        for batch in batches:
            names = pc.run_end_encode(batch.column("capture"))
            start = 0
            for name, end in zip(names.values.to_pylist(), names.run_ends.to_pylist()):
                if name != capture or stream is None:
                    yield from finished()
                    capture, path, frames, size = name, f"{root}/{uuid.uuid4().hex}.part", 0, 0
                    stream = filesystem.open_output_stream(path)
                rows = batch.slice(start, end - start)
                data = record_bytes(rows.column("ts_us").to_numpy(), rows.column("wire_len").to_numpy(), rows.column("stored"))
                stream.write(data)
                frames, size, start = frames + rows.num_rows, size + data.size, end
        yield from finished()

    return write


def capture_file_name(capture: Column) -> Column:
    """``<capture>.pcap``; "/" can't be in a file name and is written as "%2F", and so "%" as "%25"."""
    return F.concat(F.replace(F.replace(capture, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")), F.lit(".pcap"))


def write_capture_files(records: DataFrame, folder: str) -> DataFrame:
    """Write one classic capture file per ``capture`` into ``folder``, replacing earlier copies.

    ``records`` has ``capture``, ``ts_us``, ``file_id``, ``pkt_no``, ``wire_len`` and
    ``stored`` (the captured bytes); frames are written in order of the stamp, then file
    and number.  Returns ``capture``, ``file_name``, ``frames`` and ``file_bytes`` per file.
    """
    staging = scratch_path(records.sparkSession, "capture-parts")
    ensure_folder(folder)
    ensure_folder(staging)
    filesystem, root = open_filesystem(staging)
    with filesystem.open_output_stream(f"{root}/header") as out:
        header = file_header_bytes()
        out.write(header)
    rows = records.select(*ORDER, F.col("wire_len").cast("long"), "stored")
    parts = materialize(
        rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(
            _write_parts(staging), "capture string, part long, path string, frames long, bytes long"
        ),
        "capture-part-list",
    )
    files = parts.groupBy("capture").agg(
        F.array_sort(F.collect_list(F.struct("part", "path"))).alias("ordered"),
        F.sum("frames").alias("frames"),
        (F.sum("bytes") + len(header)).alias("file_bytes"),
    )
    to_join = files.select(
        "capture", capture_file_name(F.col("capture")).alias("file_name"),
        F.concat(F.array(F.lit(f"{root}/header")), F.col("ordered.path")).alias("parts"),
    )
    written = materialize(to_join.mapInPandas(concat_writer(folder), "capture string, file_name string"), "capture-files")
    filesystem.delete_dir(root)
    return written.join(files.select("capture", "frames", "file_bytes"), "capture")
