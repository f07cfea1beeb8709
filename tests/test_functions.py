"""Scalar functions, names and spec checks against hand-derived values."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from flowcut.functions.scalars import capture_name, short_timestamp, sparse_bins
from flowcut.sinks.block_files import block_file_name
from flowcut.spec import V1_SPEC, BlockSpec, check_block_specs, format_g, parse_spec


def _one(spark, column, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(column(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("0,50,0,25", {"b1": 50, "b3": 25}),
        ("5,,7", {"b0": 5, "b1": 7}),
        ("1, ,2", {"b0": 1, "b2": 2}),
        ("3,x,-2,4.9,+6z", {"b0": 3, "b3": 4, "b4": 6}),
        ("0,0,0", {}),
        ("", {}),
        (",,,", {}),
        (" 12abc, \t7", {"b0": 12, "b1": 7}),
    ],
)
def test_sparse_bins(spark, text, expected):
    got = _one(spark, lambda c: F.to_json(sparse_bins(c)), text, "string")
    # Key order is part of the result, so compare the rendered object's pairs.
    assert json.loads(got, object_pairs_hook=list) == list(expected.items())


def test_sparse_bins_null(spark):
    assert _one(spark, sparse_bins, None, "string") is None


@pytest.mark.parametrize(
    "value, expected",
    [
        (1700001234.25, 1234.25),
        (1700001234.123, math.fmod(1700001234.123, 10000.0)),
        (1700010000.0, 0.0),
        (-10001.5, -1.5),
        (None, 0.0),
    ],
)
def test_short_timestamp(spark, value, expected):
    assert _one(spark, short_timestamp, value, "double") == expected


def test_short_timestamp_digits():
    assert f"{math.fmod(1700001234.123, 10000.0):.11f}".startswith("1234.12299990654")


@pytest.mark.parametrize(
    "path, expected",
    [
        ("/a.b/c.d.pcap", "c.d"),
        ("/a.b/c", "c"),
        ("/exports/site/20261014/site_20261014T1201_000004_ndpiReader.json", "site_20261014T1201_000004"),
        ("/captures/büro-3/büro 3.x.pcap", "büro 3.x"),
        ("/captures/incoming/ring_buffer_00", "ring_buffer_00"),
        ("/x/.hidden", ""),
    ],
)
def test_capture_name(spark, path, expected):
    assert _one(spark, capture_name, path, "string") == expected


@pytest.mark.parametrize(
    "spec, kind, block, expected",
    [
        (V1_SPEC, "llm_input", 7, "cap_llm_input_block_007.json"),
        (BlockSpec("time", 0.5), "y_true", 1234, "cap_time0.5_y_true_block_1234.json"),
        (BlockSpec("count", 2.9), "llm_input", 0, "cap_count2.9_llm_input_block_000.json"),
        (BlockSpec("count", 1000000.0), "llm_input", 0, "cap_count1e+06_llm_input_block_000.json"),
    ],
)
def test_block_file_names(spark, spec, kind, block, expected):
    df = spark.createDataFrame([("cap", block)], "capture string, block_id bigint")
    name = df.select(block_file_name(F.col("capture"), spec, kind, F.col("block_id")).alias("n")).first()["n"]
    assert name == expected


def test_format_g():
    assert [format_g(v) for v in (0.5, 60.0, 2.9, 1e6, 0.001, 7200.0)] == [
        "0.5", "60", "2.9", "1e+06", "0.001", "7200"
    ]


@pytest.mark.parametrize(
    "mode, text", [("time", "0"), ("time", "-1"), ("count", "10abc"), ("time", "nan"), ("time", "inf"),
                   ("Time", "1"), ("count ", "5"), ("", "5"), ("count", None), ("time", "1e999")]
)
def test_invalid_specs_are_rejected(mode, text):
    with pytest.raises(ValueError):
        parse_spec("v2", mode, text)


def test_valid_specs():
    assert parse_spec("v2", "time", " 30").limit == 30.0
    assert parse_spec("v2", "count", "2.9").count_size == 2
    assert parse_spec("v2", "count", "0.5").count_size == 1
    assert parse_spec("v2", "time", "1e-3").name_tag == "time0.001"
    assert parse_spec("v1") == V1_SPEC
    with pytest.raises(ValueError):
        parse_spec("v3", "time", "1")


def test_spec_table_agrees_with_parse_spec(spark, small_dir):
    specs = spark.read.parquet(os.path.join(small_dir, "block_specs.parquet"))
    checked = {row["spec_id"]: row for row in check_block_specs(specs).collect()}
    for row in specs.collect():
        try:
            spec = parse_spec(row["version"], row["mode"], row["limit_text"])
        except ValueError:
            spec = None
        got = checked[row["spec_id"]]
        assert got["valid"] == (spec is not None), row
        if spec is None:
            assert got["mode"] is None and got["limit_value"] is None and got["name_tag"] is None
            continue
        assert got["mode"] == spec.mode
        assert got["limit_value"] == spec.limit
        assert got["count_size"] == spec.count_size
        assert got["inclusive"] == spec.inclusive
        assert got["name_tag"] == spec.name_tag
