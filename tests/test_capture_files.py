"""Capture files to flow files: exact capture names, whole results, and a report of every skipped file."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from flowcut.sinks.files import concat_writer
from flowcut.sources.flow_lines import read_flow_files
from test_packets import BASE_US, _frame, _ipv4, _tcp, capture_file

NAMES = ["lab 3", "büro+1", "a%20b", "_x", "a[1]", "plain"]
FILES_DDL = "file_id bigint, path string, content binary"
LABELS_DDL = "dest_ip string, dst_port int, proto string, app_proto string, category string, hostname string, encrypted int"


def _content(port: int) -> bytes:
    frame = _frame(0x0800, _ipv4("10.0.0.1", "192.0.2.9", 6, _tcp(port, 443, 24, 502, 100)))
    return capture_file("<", False, [(BASE_US, frame, len(frame))])


def test_flow_files_are_read_in_byte_ranges_with_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    texts = {
        "_x.json": "one\n\nthree é漢字\r\n" + "long " * 30 + "\nlast without an end", ".y": "\n\n\n", "a[1]*.json": "a\nb\n", "empty": "",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    with open(os.path.join(folder, "bytes"), "wb") as out:
        out.write(b"\xff{}\nok\n")
    texts["bytes"] = "\ufffd{}\nok\n"
    wanted = sorted(
        (os.path.join(folder, name), n, line) for name, text in texts.items() for n, line in enumerate(text.removesuffix("\n").split("\n")) if text
    )
    for size in (1, 7, 1 << 20):
        assert sorted(map(tuple, read_flow_files(spark, folder, range_bytes=size).collect())) == wanted


def test_joining_parts_again_gives_the_same_file(spark):
    folder = tempfile.mkdtemp(prefix="joined-")
    parts = []
    for text in ("one\n", "two\n"):
        parts.append(os.path.join(folder, f"{text.strip()}.part"))
        with open(parts[-1], "w", encoding="utf-8") as part:
            part.write(text)
    rows = spark.range(1).select(F.lit("cap").alias("capture"), F.lit("cap.json").alias("file_name"), F.array(*map(F.lit, parts)).alias("parts"))
    for _ in range(2):
        rows.mapInPandas(concat_writer(folder), "capture string, file_name string").collect()
        with open(os.path.join(folder, "cap.json"), encoding="utf-8") as joined:
            assert joined.read() == "one\ntwo\n"
