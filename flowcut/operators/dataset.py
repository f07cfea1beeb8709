"""Blocks of model input paired with ground truth.

A block row carries the capture, block id, anchor time, flow count, the model
input (JSON array of feature records in flow order) and the truth (JSON
object flow id -> label, repeated ids kept as repeated keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.operators.blocks import DEFAULT_CHUNK_ROWS, with_count_blocks, with_time_blocks
from flowcut.operators.features import feature_json, truth_entry_json
from flowcut.spec import BlockSpec

BLOCK_COLUMNS = ("capture", "block_id", "anchor", "flow_count", "input_json", "truth_json")


def kept_records(records: DataFrame, spec: BlockSpec) -> DataFrame:
    """Flows that count towards blocks under ``spec`` (filters come before blocking)."""
    return records.filter(F.col("keep_v1") if spec.require_time else F.col("keep"))


def build_blocks(records: DataFrame, spec: BlockSpec, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Cut flow records into blocks of model input and ground truth.

    Block ids come from the narrow columns ``(capture, seq, t)`` alone; the
    flow records are joined to them once and rendered to JSON text before
    the one grouping by block.
    """
    kept = kept_records(records, spec)
    if spec.mode == "time":
        blocked = with_time_blocks(kept, spec.limit, spec.inclusive, chunk_rows)
        order = F.col("seq")
        anchor = F.min("anchor")
    else:
        blocked = with_count_blocks(kept, spec.count_size, chunk_rows)
        order = F.col("position")
        anchor = F.min_by("t", "position")
    # Texts are rendered after the block ids are joined on, so rendering runs
    # on every post-shuffle partition rather than in the scan tasks.
    blocked = blocked.withColumn("feature", feature_json()).withColumn("truth", truth_entry_json())
    items = F.array_sort(F.collect_list(F.struct(order.alias("o"), "feature", "truth")))
    grouped = blocked.groupBy("capture", "block_id").agg(
        anchor.alias("anchor"),
        F.count(F.lit(1)).alias("flow_count"),
        items.alias("items"),
    )
    return grouped.select(
        "capture", "block_id", "anchor", "flow_count",
        F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["feature"]), ","), F.lit("]"))
        .alias("input_json"),
        F.concat(F.lit("{"), F.array_join(F.transform("items", lambda x: x["truth"]), ","), F.lit("}"))
        .alias("truth_json"),
    )


def with_blocks(records: DataFrame, spec: BlockSpec, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Kept flow records with ``block_id`` and ``anchor``, without rendering any JSON.

    Reports on blocks (sizes, label mix, late flows) start from this.
    """
    kept = kept_records(records, spec)
    if spec.mode == "time":
        return with_time_blocks(kept, spec.limit, spec.inclusive, chunk_rows)
    counted = with_count_blocks(kept, spec.count_size, chunk_rows)
    # A large limit makes large blocks, so the anchor (the time of each
    # block's first flow) is a grouped aggregate, combined map-side, joined
    # back, rather than a window over a whole block.
    anchors = counted.groupBy("capture", "block_id").agg(F.min_by("t", "position").alias("anchor"))
    return counted.join(anchors, ["capture", "block_id"])
