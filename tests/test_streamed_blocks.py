"""Block files written record by record equal the blocks built as rows, also when a block is written in parts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowcut.operators.dataset import build_blocks
from flowcut.operators.features import records_from_table
from flowcut.plans.tables import table
from flowcut.sinks.streamed_blocks import write_record_blocks
from flowcut.spec import V1_SPEC, BlockSpec


def _files(folder: str) -> dict[str, str]:
    found = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as source:
            found[name] = source.read()
    return found


@pytest.mark.parametrize("spec", [BlockSpec("time", 60.0), BlockSpec("count", 40), V1_SPEC], ids=["time", "count", "first version"])
@pytest.mark.parametrize("part_rows", [7, 1 << 20], ids=["in parts", "whole"])
def test_files_hold_the_blocks(spark, small_dir, spec, part_rows):
    records = records_from_table(table(spark, small_dir, "flows"))
    folder = tempfile.mkdtemp(prefix="blocks-")
    manifest = write_record_blocks(records, folder, spec, part_rows).collect()
    tag, expected = f"_{spec.name_tag}" if spec.name_tag else "", {}
    for row in build_blocks(records, spec).collect():
        for kind, text in (("llm_input", row["input_json"]), ("y_true", row["truth_json"])):
            expected[f"{row['capture']}{tag}_{kind}_block_{row['block_id']:03d}.json"] = text
    assert _files(folder) == expected
    assert sorted(r["file_name"] for r in manifest) == sorted(expected)
    assert all(f"_{r['kind']}_block_{r['block_id']:03d}" in r["file_name"] for r in manifest)


def test_one_block_of_a_whole_capture_is_written_in_parts(spark, small_dir):
    flows = table(spark, small_dir, "flows").where("src_ip is not null")
    one = flows.withColumn("capture", F.lit("büro 1")).withColumn("seq", F.monotonically_increasing_id())
    folder, spec = tempfile.mkdtemp(prefix="blocks-"), BlockSpec("time", 1e12)
    rows = write_record_blocks(records_from_table(one), folder, spec, part_rows=50).collect()
    records = json.loads(_files(folder)["büro 1_time1e+12_llm_input_block_000.json"])
    truths = json.loads(_files(folder)["büro 1_time1e+12_y_true_block_000.json"], object_pairs_hook=list)
    assert len(rows) == 2 and len(records) == one.count() > 100
    assert [r["id"] for r in records] == [flow_id for flow_id, _ in truths]


def test_no_flows_write_no_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="blocks-")
    none = records_from_table(table(spark, small_dir, "flows").where("false"))
    assert write_record_blocks(none, folder, BlockSpec("time", 60.0)).collect() == []
    assert os.listdir(folder) == []
