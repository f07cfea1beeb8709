"""Block exports: named JSON file pairs, and a block table merged by capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.sinks.files import ensure_folder, file_writer
from flowcut.spec import BlockSpec

KINDS = ("llm_input", "y_true")
MANIFEST_SCHEMA = "capture string, block_id bigint, kind string, file_name string"


def block_file_name(capture, spec: BlockSpec, kind: str, block_id):
    """``<capture>[_<mode><limit>]_<kind>_block_<NNN>.json``; NNN zero-padded to three digits."""
    tag = f"_{spec.name_tag}" if spec.name_tag else ""
    return F.concat(
        capture, F.lit(f"{tag}_{kind}_block_"), F.format_string("%03d", block_id), F.lit(".json")
    )


def export_block_files(blocks: DataFrame, folder: str, spec: BlockSpec) -> DataFrame:
    """Write each block as a pair of files, model input and ground truth, named by ``spec``.

    Files are written by the executors, one task per partition of blocks, and
    same-named files from earlier runs are replaced.  Returns the manifest of
    this run's files: ``capture``, ``block_id``, ``kind``, ``file_name``.
    """
    ensure_folder(folder)
    pairs = blocks.select(
        "capture", "block_id",
        F.explode(
            F.array(
                F.struct(F.lit("llm_input").alias("kind"), F.col("input_json").alias("text")),
                F.struct(F.lit("y_true").alias("kind"), F.col("truth_json").alias("text")),
            )
        ).alias("file"),
    ).select(
        "capture", "block_id", F.col("file.kind").alias("kind"), F.col("file.text").alias("text"),
    )
    named = pairs.withColumn(
        "name",
        F.when(F.col("kind") == "llm_input", block_file_name(F.col("capture"), spec, "llm_input", F.col("block_id")))
        .otherwise(block_file_name(F.col("capture"), spec, "y_true", F.col("block_id"))),
    )
    return named.mapInPandas(
        file_writer(folder, "name", "text", ["capture", "block_id", "kind"]), MANIFEST_SCHEMA
    )


def export_block_inputs(blocks: DataFrame, folder: str, spec: BlockSpec) -> DataFrame:
    """Write only the model input of each block; returns ``capture``, ``block_id`` and ``file_name``."""
    ensure_folder(folder)
    name = block_file_name(F.col("capture"), spec, "llm_input", F.col("block_id"))
    return blocks.select("capture", "block_id", "input_json", name.alias("name")).mapInPandas(
        file_writer(folder, "name", "input_json", ["capture", "block_id"]), "capture string, block_id bigint, file_name string"
    )


def merge_blocks_by_capture(blocks: DataFrame, table_path: str) -> DataFrame:
    """Merge blocks into a block table partitioned by capture.

    Every earlier block of a capture present in ``blocks`` is replaced; other
    captures keep theirs.  This is a dynamic partition overwrite, so merging
    the same blocks again leaves the table unchanged.
    """
    (
        blocks.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("capture")
        .parquet(table_path)
    )
    # An explicit schema keeps capture names such as "0042" as strings.
    return blocks.sparkSession.read.schema(blocks.schema).parquet(table_path)
