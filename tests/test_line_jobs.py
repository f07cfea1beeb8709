"""The raw-line block jobs against a sequential plain-Python model of the same rules."""

from __future__ import annotations

import json
import os

import pytest

from flowcut.plans.block_jobs import line_blocks
from flowcut.spec import V1_SPEC, BlockSpec

import reference_model

SPECS = {
    "time60": (BlockSpec("time", 60.0), dict(mode="time", limit=60.0)),
    "count50": (BlockSpec("count", 50.0), dict(mode="count", limit=50.0)),
    "v1": (V1_SPEC, dict(mode="time", limit=0.5, inclusive=True, require_time=True)),
}


def as_value(x):
    """JSON value with key order kept as pair lists and every number as a float."""
    if isinstance(x, dict):
        return [(k, as_value(v)) for k, v in x.items()]
    if isinstance(x, list):
        return [as_value(v) for v in x]
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    return float(x)


def parsed(text):
    return json.loads(text, object_pairs_hook=lambda kv: [(k, v) for k, v in kv],
                      parse_int=float, parse_float=float)


@pytest.mark.parametrize("name", list(SPECS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_blocks_equal_sequential_model(spark, data_root, folder, name):
    path = os.path.join(data_root, folder, "flow_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no flow_lines table")
    spec, rules = SPECS[name]
    lines = spark.read.parquet(path)
    got = {(r["capture"], r["block_id"]): r for r in line_blocks(lines, spec, chunk_rows=97).collect()}
    files = lines.toPandas().sort_values(["file_path", "line_no"]).groupby("file_path")
    expected_keys = set()
    for file_path, part in files:
        capture = os.path.basename(file_path).rsplit(".", 1)[0].removesuffix("_ndpiReader")
        for block_id, (anchor, count, records, truth) in enumerate(
            reference_model.blocks(part["line"].tolist(), **rules)
        ):
            expected_keys.add((capture, block_id))
            row = got[(capture, block_id)]
            assert row["anchor"] == anchor
            assert row["flow_count"] == count
            assert parsed(row["input_json"]) == as_value(records)
            assert parsed(row["truth_json"]) == [(i, as_value(label)) for i, label in truth]
            assert not row["input_json"].endswith("\n")
    assert set(got) == expected_keys
