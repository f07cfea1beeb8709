"""Block files read back: repeated ids, awkward capture names, and files without a partner."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from flowcut.operators.features import records_from_table
from flowcut.sources.block_files import read_block_files
from flowcut.spec import BlockSpec

SPEC = BlockSpec("count", 2.5)


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)


def _record(flow_id: str, host: str) -> str:
    network = {"src": "10.0.0.1", "dst": "", "sp": 1, "dp": 443.0, "proto": "TCP", "enc": 1}
    return json.dumps({"id": flow_id, "network": network, "context": {"host": host, "start": 7, "dur": 0.1}})


def test_pairs_are_read_in_order_with_repeated_ids(spark):
    folder = tempfile.mkdtemp(prefix="blocks-")
    truth = '{"7":{"proto":"HTTP","cat":"Web"},"7":{"proto":" Dns ","cat":""},"0":{"proto":"é","cat":"x"}}'
    for name in ("_a.b c_llm_input_block_001", "é[1]"):
        _write(folder, f"{name}_count2.5_llm_input_block_1000.json", f"[{_record('7', 'a')},{_record('7', 'B ')},{_record('0', '')}]")
        _write(folder, f"{name}_count2.5_y_true_block_1000.json", truth)
    _write(folder, "x_count2.5_llm_input_block_000.json", "[]")
    _write(folder, "y_count2.5_y_true_block_003.json", "{}")
    _write(folder, "other_time60_llm_input_block_000.json", "[]")
    flows, alone = read_block_files(spark, folder, SPEC)
    got = sorted((r["capture"], r["block_id"], r["pos"], r["id"], r["host"], r["dp"], r["true_proto"], r["true_cat"]) for r in flows.collect())
    assert got == [
        (name, 1000, *row)
        for name in ("_a.b c_llm_input_block_001", "é[1]")
        for row in [(0, "7", "a", 443, "HTTP", "Web"), (1, "7", "B ", 443, " Dns ", ""), (2, "0", "", 443, "é", "x")]
    ]
    assert {(os.path.basename(r["path"])[0], r["reason"]) for r in alone.collect()} == {("x", "no truth file"), ("y", "no input file")}
