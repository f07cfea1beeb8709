"""Turning capture files into labelled blocks as they land in a folder.

A capture is complete when its file is there, so every micro-batch is the batch job over
the files that are new.  Files are read by path and in parts, so they can have any size.
Everything a micro-batch writes carries its number or the capture's name, so a batch that
is repeated after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcut.functions.scalars import capture_name
from flowcut.plans.capture_jobs import flow_lines_to_block_files, frames_to_flow_files, report_files_left_out
from flowcut.session import materialize
from flowcut.sources.capture_paths import decode_parts, inspect_files, locate_parts
from flowcut.spec import BlockSpec

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
NAME_SCHEMA = "capture string, path string, batch_id bigint"
BLOCK_SCHEMA = "capture string, block_id bigint, anchor double, flow_count bigint, input_json string, truth_json string, batch_id bigint"


def watch_folder(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The ``path`` of each file that lands in ``folder`` or below it, as a stream; contents are not read here."""
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true").options(**options)
    return files.load(folder).select("path")


def register_names(files: DataFrame, register: str, batch_id: int) -> None:
    """Note the capture names of a micro-batch; a name that another file has, now or earlier, is an error."""
    spark = files.sparkSession
    files.select(capture_name(F.col("path")).alias("capture"), "path").write.mode("overwrite").parquet(f"{register}/batch_id={batch_id}")
    known = spark.read.schema(NAME_SCHEMA).parquet(register).where(F.col("batch_id") <= batch_id)
    clash = known.groupBy("capture").agg(F.count_distinct("path").alias("files"), F.min("path").alias("a"), F.max("path").alias("b"))
    found = clash.where("files > 1").limit(1).collect()
    if found:
        raise ValueError(f"capture name {found[0]['capture']!r} is given by several files, such as {found[0]['a']} and {found[0]['b']}")


def start_capture_stream(paths: DataFrame, service_labels: DataFrame, spec: BlockSpec, folder: str, checkpoint: str, **trigger):
    """Handle each new capture file of ``paths`` once: flow file, blocks in the table, and named block files.

    ``folder`` gets ``flows`` and ``block_files`` (named files), ``blocks`` (see
    ``read_blocks``) and ``names``.  Files that are no classic Ethernet captures are
    reported and skipped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = inspect_files(batch.select(F.xxhash64("path").alias("file_id"), "path"))
        report_files_left_out(files)
        readable = files.where("reason is null")
        register_names(readable, f"{folder}/names", batch_id)
        frames = decode_parts(materialize(locate_parts(readable), "landed-parts"))
        lines = frames_to_flow_files(frames, service_labels, f"{folder}/flows")
        flow_lines_to_block_files(lines, spec, f"{folder}/blocks/batch_id={batch_id}", f"{folder}/block_files")

    return (
        paths.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks that the stream has written so far."""
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks").drop("batch_id")
