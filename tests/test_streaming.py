"""Streamed block cutting equals the batch job, across stops and restarts."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pandas as pd
import pytest

from flowcut.operators.assemble import assemble_flows
from flowcut.streaming import flows
from flowcut.streaming.flows import FIELDS, merge_intervals, read_flow_table, start_flow_stream

LINE_DDL = "file_path string, line_no bigint, line string"


def _lines():
    # Made-up extractor lines for two files, with a late flow, a repeated id and a bad line.
    times = {"/f/a_ndpiReader.json": [100, 130, 99, 161, 170, 230, 231, 400],
             "/f/b_ndpiReader.json": [5, 6, 70, 71, 72, 140]}
    rows = []
    for path, ts in times.items():
        for i, t in enumerate(ts):
            line = '{"src_ip":"10.0.0.%d","first_seen":%s,"flow_id":%d,"ndpi":{"proto":"DNS"}}' % (i, t, i % 3)
            rows.append((path, i, line))
        rows.append((path, len(ts), "not json"))
    return rows


def _rows(df):
    return sorted(tuple(r) for r in df.select(
        "capture", "block_id", "anchor", "flow_count", "input_json", "truth_json").collect())


FRAME_DDL = (
    "capture string, pkt_no long, proto string, src_ip string, src_port int, dest_ip string, dst_port int, ts_us long, wire_len int, "
    "payload_len int, tcp_flags int, tcp_win int"
)
FLOW_COLUMNS = ("capture", "seq", "client_ip", "client_port", "server_ip", "server_port", "proto", "first_seen", "duration", "packets")


def _frames():
    """Made-up frames of two captures; some arrive long after frames stamped 10 minutes later, and join two flows into one."""
    base, rows = 1_700_000_000, []
    for capture in ("a", "b"):
        found = [("TCP", "10.0.0.1", 40_000, "192.0.2.1", 443, 5.0 * k) for k in range(240) if k not in (100, *range(20, 26))]
        found += [("UDP", "10.0.0.2", 50_000 + k % 7, "192.0.2.53", 53, 20.0 * k + 0.1 * j) for k in range(60) for j in range(3)]
        found += [("UDP", "192.0.2.53", 53, "10.0.0.2", 50_000 + k % 7, 20.0 * k + 0.05) for k in range(60)]
        found += [("ICMP", "10.0.0.3", None, "10.0.0.3", None, 3.0), ("ARP", None, None, None, None, 4.0)]
        found.sort(key=lambda row: row[5])
        late = [("TCP", "10.0.0.1", 40_000, "192.0.2.1", 443, 5.0 * k) for k in (22, 24)] + [("UDP", "10.0.0.9", 9, "192.0.2.53", 53, -700.0)]
        order = found[:330] + late + found[330:]
        rows += [(capture, n, *row[:5], int((base + row[5]) * 1e6), 60, 0, 16, 500) for n, row in enumerate(order)]
    return rows


def test_flow_stream_equals_batch_with_frames_ten_minutes_late(spark):
    rows = _frames()
    source, checkpoint = tempfile.mkdtemp(prefix="frames-"), os.path.join(tempfile.mkdtemp(prefix="ckpt-"), "c")
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "flows")
    ends = [(capture, -1, *[None] * 10) for capture in "ab"]
    # One capture ends before the other; the stream stops and starts again after each part.
    parts = [rows[:300] + rows[450:600], rows[300:450] + rows[600:] + ends[:1], ends[1:]]
    for index, part in enumerate(parts):
        spark.createDataFrame(part, FRAME_DDL).coalesce(1).write.parquet(os.path.join(source, f"p{index}"))
        stream = spark.readStream.schema(FRAME_DDL).option("recursiveFileLookup", "true").parquet(source)
        start_flow_stream(stream, out, checkpoint, buckets=3).awaitTermination()
    batch = assemble_flows(spark.createDataFrame(rows, FRAME_DDL)).select(*FLOW_COLUMNS).collect()
    assert sorted(map(tuple, read_flow_table(spark, out).select(*FLOW_COLUMNS).collect())) == sorted(map(tuple, batch))


def test_intervals_keep_one_row_per_flow():
    rows = pd.DataFrame(
        [("UDP", "b", 1, "a", 2, t, n, t, 1) for n, t in enumerate([100, 0, 60, 10])] + [("UDP", "a", 2, "b", 1, 30, 9, 30, 1)],
        columns=list(FIELDS),
    )
    merged = merge_intervals(rows, 30)
    assert merged[["src_ip", "ts_us", "pkt_no", "last_ts", "packets"]].values.tolist() == [["b", 0, 1, 60, 4], ["b", 100, 0, 100, 1]]
    joined = merge_intervals(pd.concat([merged, rows[:1].assign(ts_us=80, last_ts=80)], ignore_index=True), 30)
    assert joined[["ts_us", "last_ts", "packets"]].values.tolist() == [[0, 100, 6]]


def test_only_both_directions_of_a_pair_are_one_flow():
    """Made-up frames: swapped ports, one address at both ends, an unknown protocol and a repeated frame."""
    ends = [
        ("UDP", "a", 1, "b", 2), ("UDP", "b", 2, "a", 1), ("UDP", "a", 2, "b", 1), ("UDP", "a", 2, "a", 1), ("UDP", "a", 1, "a", 2),
        (None, "a", 1, "b", 2), (None, "b", 2, "a", 1), (None, "b", 2, "a", 1),
    ]
    frames = pd.DataFrame([(*end, n, n, n, 1) for n, end in enumerate(ends)], columns=list(FIELDS))
    merged = merge_intervals(frames, 30).sort_values("pkt_no")
    assert merged[["proto", "src_ip", "src_port", "dest_ip", "dst_port", "pkt_no", "last_ts", "packets"]].values.tolist() == [
        ["UDP", "a", 1, "b", 2, 0, 1, 2], ["UDP", "a", 2, "b", 1, 2, 2, 1], ["UDP", "a", 2, "a", 1, 3, 4, 2], [None, "a", 1, "b", 2, 5, 7, 3],
    ]
    assert merge_intervals(frames[:0], 30).empty


def test_frames_of_a_bucket_are_merged_in_parts(monkeypatch):
    """Made-up frames of 9 pairs, half of them late, and in no batch more than 50."""
    frames = pd.DataFrame(
        [("UDP", "a", n % 9, "b", 1, n * 7 % 1000, n, n * 7 % 1000, 1) for n in range(1000)], columns=list(FIELDS)
    )
    sizes, whole = [], merge_intervals(frames, 10)

    def recorded(rows, idle_us):
        sizes.append(len(rows))
        return merge_intervals(rows, idle_us)

    monkeypatch.setattr(flows, "merge_intervals", recorded)
    monkeypatch.setattr(flows, "FRAMES_AT_ONCE", 100)
    state = SimpleNamespace(exists=False, update=lambda value: setattr(state, "value", value))
    list(flows.flow_merger(10)(("c", 0), (frames[k : k + 50] for k in range(0, 1000, 50)), state))
    assert pd.DataFrame(dict(zip(FIELDS, state.value))).equals(whole)
    assert max(sizes) < 1000
