"""Block file pairs read back: each feature record with its ground truth."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcut.session import materialize
from flowcut.sinks.files import open_filesystem
from flowcut.sources.listing import list_files
from flowcut.spec import BlockSpec

FLOW_ROWS = pa.schema(
    [
        ("capture", pa.string()), ("block_id", pa.int64()), ("pos", pa.int64()), ("id", pa.string()), ("src", pa.string()),
        ("dst", pa.string()), ("dp", pa.int64()), ("l4_proto", pa.string()), ("host", pa.string()), ("start", pa.float64()),
        ("dur", pa.float64()), ("true_proto", pa.string()), ("true_cat", pa.string()),
    ]
)
ROW_SCHEMA = (
    "capture string, block_id long, pos long, id string, src string, dst string, dp long, l4_proto string, host string, start double, "
    "dur double, true_proto string, true_cat string"
)


def paired_files(spark: SparkSession, folder: str, spec: BlockSpec) -> DataFrame:
    """The block files of ``spec`` in ``folder``: ``capture``, ``block_id``, ``input_path`` and ``truth_path``, one NULL if missing.

    Other files are ignored.  A capture's name may hold any characters, so names are read from their end.
    """
    tag = f"_{re.escape(spec.name_tag)}" if spec.name_tag else ""
    name, pattern = F.regexp_extract("path", r"[^/]*\z", 0), rf"(?s)\A(.*){tag}_(llm_input|y_true)_block_([0-9]{{3,}})\.json\z"
    files = list_files(spark, folder).where(F.length("path") - F.length(name) == len(folder.rstrip("/")) + 1).where(name.rlike(pattern))
    parts = [F.regexp_extract(name, pattern, k) for k in (1, 2, 3)]
    kinds = files.select("path", parts[0].alias("capture"), parts[1].alias("kind"), parts[2].cast("long").alias("block_id"))
    return kinds.groupBy("capture", "block_id").agg(
        F.max(F.when(F.col("kind") == "llm_input", F.col("path"))).alias("input_path"),
        F.max(F.when(F.col("kind") == "y_true", F.col("path"))).alias("truth_path"),
    )


def _read_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def text(path: str) -> str:
        filesystem, root = open_filesystem(path)
        with filesystem.open_input_stream(root) as source:
            return source.read().decode("utf-8")

    for batch in batches:
        for pair in batch.to_pylist():
            # Ids can repeat, so the members of the truth object are read as a list.
            records, truths = json.loads(text(pair["input_path"])), json.loads(text(pair["truth_path"]), object_pairs_hook=list)
            if [record["id"] for record in records] != [flow_id for flow_id, _ in truths]:
                raise ValueError(f"{pair['input_path']} and {pair['truth_path']} hold different flow ids")
            rows = []
            for pos, (record, (flow_id, label)) in enumerate(zip(records, truths)):
                network, context, label = record["network"], record["context"], dict(label)
                rows.append({
                    "capture": pair["capture"], "block_id": pair["block_id"], "pos": pos, "id": flow_id,
                    "src": network["src"], "dst": network["dst"], "dp": int(network["dp"]), "l4_proto": network["proto"],
                    "host": context["host"], "start": float(context["start"]), "dur": float(context["dur"]),
                    "true_proto": label["proto"], "true_cat": label["cat"],
                })
            yield pa.RecordBatch.from_pylist(rows, FLOW_ROWS)


def read_block_files(spark: SparkSession, folder: str, spec: BlockSpec) -> tuple[DataFrame, DataFrame]:
    """One row per flow of all block file pairs of ``spec`` in ``folder``, and the files without a partner.

    The i-th record of a model input belongs to the i-th member of its truth object.
    Flows have their place ``pos`` in the block, id, addresses, host and times from the
    record, and ``true_proto`` and ``true_cat``.  A pair whose ids differ is an error.  The
    second table has ``path`` and ``reason``.
    """
    files = materialize(paired_files(spark, folder, spec), "block-file-pairs")
    pairs = files.where("input_path is not null and truth_path is not null")
    alone = files.where("input_path is null or truth_path is null").select(
        F.coalesce("input_path", "truth_path").alias("path"),
        F.when(F.col("truth_path").isNull(), "no truth file").otherwise("no input file").alias("reason"),
    )
    spread = pairs.repartition(spark.sparkContext.defaultParallelism * 4, "capture", "block_id")
    return spread.mapInArrow(_read_pairs, ROW_SCHEMA), alone
