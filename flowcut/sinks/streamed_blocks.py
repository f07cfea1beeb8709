"""Block files written straight from flow records, for blocks of any size.

A block's records arrive sorted and go to its two files one by one, so no task
ever holds a block.  Sorting spills to disk where memory is short.  A block of
more than ``PART_ROWS`` records is written in parts, by many tasks, and one task
then joins the parts as bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.operators.dataset import with_blocks
from flowcut.operators.features import feature_json, truth_entry_json
from flowcut.session import materialize, scratch_path
from flowcut.sinks.block_files import KINDS, MANIFEST_SCHEMA, block_file_name
from flowcut.sinks.files import ensure_folder, open_filesystem
from flowcut.spec import BlockSpec

PART_ROWS = 1 << 20
BRACKETS = {"llm_input": (b"[", b"]"), "y_true": (b"{", b"}")}
COPY_BYTES = 1 << 20
WRITTEN_SCHEMA = "capture string, block_id bigint, part bigint, kind string, file_name string, path string"
_WRITTEN = pa.schema(
    [("capture", pa.string()), ("block_id", pa.int64()), ("part", pa.int64()), ("kind", pa.string()), ("file_name", pa.string()), ("path", pa.string())]
)


class _OpenFile:
    """One JSON text under a temporary name, moved into place when it is complete."""

    def __init__(self, filesystem, path: str, brackets: tuple[bytes, bytes]):
        root, name = path.rsplit("/", 1)
        self.filesystem, self.path, self.end = filesystem, path, brackets[1]
        self.temporary = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
        self.out = filesystem.open_output_stream(self.temporary, buffer_size=COPY_BYTES)
        self.before = brackets[0]

    def add(self, item: bytes) -> None:
        self.out.write(self.before + item)
        self.before = b","

    def close(self) -> None:
        self.out.write(self.end)
        self.out.close()
        self.filesystem.move(self.temporary, self.path)


def _record_writer(folder: str, staging: str):
    """Write sorted records to the two files of their block, or of their part of it (``part`` not NULL)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = {False: open_filesystem(folder), True: open_filesystem(staging)}
        key, files, done = None, [], []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("capture", "block_id", "part", *KINDS, "feature", "truth")]
            for capture, block_id, part, *names, feature, truth in zip(*columns):
                if (capture, block_id, part) != key:
                    for file in files:
                        file.close()
                    key = (capture, block_id, part)
                    filesystem, root = targets[part is not None]
                    paths = [f"{root}/{name if part is None else uuid.uuid4().hex}" for name in names]
                    files = [_OpenFile(filesystem, path, BRACKETS[kind]) for kind, path in zip(KINDS, paths)]
                    done += [(*key, kind, name, path) for kind, name, path in zip(KINDS, names, paths)]
                for file, item in zip(files, (feature, truth)):
                    file.add(item.encode("utf-8"))
            # The files of the last key are still open: they are reported with the next batch or at the end.
            ready, done = done[:-2], done[-2:]
            if ready:
                yield pa.RecordBatch.from_pylist([dict(zip(_WRITTEN.names, row)) for row in ready], _WRITTEN)
        for file in files:
            file.close()
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(_WRITTEN.names, row)) for row in done], _WRITTEN)

    return write


def _part_joiner(folder: str):
    """Join the parts of a file: their members in order, between one pair of brackets."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start, end = BRACKETS[row["kind"]]
                temporary = f"{root}/.{row['file_name']}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temporary) as out:
                    for number, part in enumerate(row["parts"]):
                        out.write(b"," if number else start)
                        left = filesystem.get_file_info(part).size - 2
                        with filesystem.open_input_stream(part) as source:
                            source.read(1)
                            while left > 0:
                                data = source.read(min(COPY_BYTES, left))
                                if not data:
                                    raise OSError(f"{part} ended early")
                                out.write(data)
                                left -= len(data)
                    out.write(end)
                filesystem.move(temporary, f"{root}/{row['file_name']}")
            yield batch.select(["capture", "block_id", "kind", "file_name"])

    return join


def write_record_blocks(records: DataFrame, folder: str, spec: BlockSpec, part_rows: int = PART_ROWS) -> DataFrame:
    """Cut flow records into blocks and write each as a pair of files, as ``export_block_files`` names and fills them.

    Same-named files from earlier runs are replaced.  Returns the manifest of this
    run's files: ``capture``, ``block_id``, ``kind``, ``file_name``.
    """
    spark = records.sparkSession
    staging = scratch_path(spark, "block-parts")
    ensure_folder(folder)
    ensure_folder(staging)
    order = F.col("seq" if spec.mode == "time" else "position")
    blocked = with_blocks(records, spec).select(
        "capture", "block_id", order.alias("place"), feature_json().alias("feature"), truth_entry_json().alias("truth")
    )
    blocked = materialize(blocked, "blocked-records")
    # Only blocks that span many places are listed, so this table is small and the join below moves no record.
    spans = blocked.groupBy("capture", "block_id").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    large = materialize(spans.where(F.col("last") - F.col("first") >= part_rows).drop("last"), "large-blocks")
    names = [block_file_name(F.col("capture"), spec, kind, F.col("block_id")).alias(kind) for kind in KINDS]
    placed = blocked.join(large, ["capture", "block_id"], "left").select(
        "capture", "block_id", F.floor((F.col("place") - F.col("first")) / F.lit(part_rows)).alias("part"),
        "place", *names, "feature", "truth",
    )
    ordered = placed.repartition("capture", "block_id", "part").sortWithinPartitions(
        "capture", "block_id", "part", "place", "feature", "truth"
    )
    written = materialize(ordered.mapInArrow(_record_writer(folder, staging), WRITTEN_SCHEMA), "written-blocks")
    parts = written.where("part is not null").groupBy("capture", "block_id", "kind", "file_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("part", "path"))), lambda p: p["path"]).alias("parts")
    )
    joined = materialize(parts.mapInArrow(_part_joiner(folder), MANIFEST_SCHEMA), "joined-blocks")
    filesystem, root = open_filesystem(staging)
    filesystem.delete_dir(root)
    return written.where("part is null").select(joined.columns).unionByName(joined)
