"""Named block files, flow files and the block table merge: written, read back and rerun."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from flowcut.sinks.block_files import export_block_files, merge_blocks_by_capture
from flowcut.sinks.flow_files import flow_lines, write_flow_files
from flowcut.spec import V1_SPEC, BlockSpec

BLOCK_DDL = "capture string, block_id bigint, anchor double, flow_count bigint, input_json string, truth_json string"


def _blocks(spark):
    rows = [
        ("cap one", 0, 1.0, 1, '[{"id":"1"}]', '{"1":{"proto":"DNS","cat":"Network"}}'),
        ("cap one", 1234, 2.0, 2, '[{"id":"2"},{"id":"2"}]', '{"2":{"proto":"TLS","cat":"Web"},"2":{"proto":"TLS","cat":"Web"}}'),
        ("büro", 7, 3.0, 1, '[{"id":"0"}]', '{"0":{"proto":"unknown","cat":"unknown"}}'),
    ]
    return spark.createDataFrame(rows, BLOCK_DDL)


def test_block_file_pairs(spark):
    folder = tempfile.mkdtemp(prefix="blocks-")
    blocks = _blocks(spark)
    manifest = export_block_files(blocks, folder, BlockSpec("time", 60.0)).collect()
    names = sorted(r["file_name"] for r in manifest)
    assert names == sorted(
        [
            "cap one_time60_llm_input_block_000.json", "cap one_time60_y_true_block_000.json",
            "cap one_time60_llm_input_block_1234.json", "cap one_time60_y_true_block_1234.json",
            "büro_time60_llm_input_block_007.json", "büro_time60_y_true_block_007.json",
        ]
    )
    assert sorted(os.listdir(folder)) == names
    for row in blocks.collect():
        for kind, text in (("llm_input", row["input_json"]), ("y_true", row["truth_json"])):
            path = os.path.join(folder, f"{row['capture']}_time60_{kind}_block_{row['block_id']:03d}.json")
            content = open(path, encoding="utf-8").read()
            assert content == text and not content.endswith("\n")
            json.loads(content)
    # A rerun replaces same-named files and lists only its own files.
    changed = blocks.filter(F.col("block_id") == 7).withColumn("input_json", F.lit("[]"))
    again = export_block_files(changed, folder, BlockSpec("time", 60.0)).collect()
    assert len(again) == 2
    assert open(os.path.join(folder, "büro_time60_llm_input_block_007.json"), encoding="utf-8").read() == "[]"
    assert len(os.listdir(folder)) == 6


def test_first_version_names_carry_no_tag(spark):
    folder = tempfile.mkdtemp(prefix="blocks-")
    manifest = export_block_files(_blocks(spark).limit(1), folder, V1_SPEC).collect()
    assert {r["file_name"] for r in manifest} == {
        "cap one_llm_input_block_000.json", "cap one_y_true_block_000.json"}


def test_merge_replaces_whole_captures_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "blocks")
    first = spark.createDataFrame(
        [(0, "count50", 1.0, 50, "a"), (1, "count50", 2.0, 10, "a"), (0, "count50", 5.0, 3, "b2")],
        "block_id bigint, spec string, anchor double, flow_count bigint, capture string",
    )
    first.write.partitionBy("capture").parquet(path)
    rerun = spark.createDataFrame(
        [(0, "time60", 5.0, 2, "b2"), (1, "time60", 70.0, 1, "b2")],
        "block_id bigint, spec string, anchor double, flow_count bigint, capture string",
    )
    once = sorted(map(tuple, merge_blocks_by_capture(rerun, path).collect()))
    twice = sorted(map(tuple, merge_blocks_by_capture(rerun, path).collect()))
    assert once == twice
    assert {(r[4], r[1]) for r in once} == {("a", "count50"), ("b2", "time60")}
    assert len(once) == 4


def test_flow_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="flows-")
    rows = [("cap", s, s % 3, "10.0.0.1" if s % 2 else None) for s in range(25)]
    flows = spark.createDataFrame(rows, "capture string, seq bigint, flow_id bigint, src_ip string")
    written = write_flow_files(flow_lines(flows.repartition(5)), folder).collect()
    assert [r["file_name"] for r in written] == ["cap_ndpiReader.json"]
    lines = open(os.path.join(folder, "cap_ndpiReader.json"), encoding="utf-8").read().splitlines()
    assert [json.loads(line)["seq"] for line in lines] == list(range(25))
    assert "src_ip" not in json.loads(lines[0]) and json.loads(lines[1])["src_ip"] == "10.0.0.1"
