"""Flow assembly from frames, and capture-file decoding, on small frames built here."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from flowcut.operators import assemble as A
from flowcut.session import ROWS_PER_TASK, tasks_for
from flowcut.sources.pcap import check_files, decode_files, is_classic

A_EP, B_EP = ("10.0.0.1", 50000), ("192.0.2.9", 443)
# One TCP endpoint pair: (offset ms, sender is A, wire_len, payload_len, flags, window).
EXCHANGE = [
    (0, True, 74, 0, 2, 64240),
    (10, False, 74, 0, 18, 65160),
    (20, True, 166, 100, 24, 502),
    (60, False, 1066, 1000, 24, 509),
    (100000, True, 66, 0, 16, 502),
]
BASE_US = 1_700_000_000_000_000
PACKET_DDL = (
    "capture string, pkt_no bigint, ts_us bigint, src_ip string, dest_ip string, src_port int, dst_port int, "
    "proto string, wire_len int, payload_len int, tcp_flags int, tcp_win int"
)


def exchange_rows():
    rows = []
    for n, (ms, from_a, wire, payload, flags, win) in enumerate(EXCHANGE):
        (s, sp), (d, dp) = (A_EP, B_EP) if from_a else (B_EP, A_EP)
        rows.append(("cap", n, BASE_US + ms * 1000, s, d, sp, dp, "TCP", wire, payload, flags, win))
    return rows


@pytest.fixture(scope="module")
def assembled(spark):
    packets = spark.createDataFrame(exchange_rows(), PACKET_DDL)
    return {r["seq"]: r for r in A.assemble_flows(packets).collect()}


def test_flows_split_at_idle_gap(assembled):
    assert sorted(assembled) == [0, 1]
    first = assembled[0]
    assert (first["client_ip"], first["client_port"]) == A_EP
    assert (first["server_ip"], first["server_port"]) == B_EP
    assert first["duration"] == pytest.approx(0.06)
    assert first["packets"] == 4
    assert assembled[1]["packets"] == 1


def test_flow_statistics(assembled):
    f = assembled[0]
    assert (f["src2dst_packets"], f["src2dst_bytes"], f["dst2src_packets"], f["dst2src_bytes"]) == (2, 240, 2, 1140)
    assert f["dst2src_goodput_bytes"] == 1000
    assert f["data_ratio"] == pytest.approx(-0.652174, abs=1e-6)
    assert f["flow_avg"] == pytest.approx(20.0)
    assert f["flow_stddev"] == pytest.approx(14.142136, abs=1e-6)
    assert (f["c_to_s_avg"], f["c_to_s_max"], f["s_to_c_avg"]) == (20.0, 20.0, 50.0)
    assert (f["len_c_to_s_avg"], f["len_c_to_s_stddev"]) == (120.0, 46.0)
    assert (f["len_s_to_c_avg"], f["len_s_to_c_stddev"]) == (570.0, 496.0)
    bins = f["normalized"].split(",")
    assert len(bins) == 48 and bins[3] == "50" and bins[31] == "50"
    assert all(v == "0" for i, v in enumerate(bins) if i not in (3, 31))
    assert (f["ack_count"], f["psh_count"], f["syn_count"]) == (3, 2, 2)
    assert (f["src2dst_ack_count"], f["src2dst_psh_count"], f["src2dst_syn_count"]) == (1, 1, 1)
    assert (f["dst2src_ack_count"], f["dst2src_psh_count"], f["dst2src_syn_count"]) == (2, 1, 1)
    assert (f["c_to_s_init_win"], f["s_to_c_init_win"]) == (64240, 65160)


def test_no_gap_and_no_payload_give_zeros(assembled):
    f = assembled[1]
    assert (f["flow_avg"], f["flow_stddev"], f["c_to_s_avg"], f["s_to_c_avg"]) == (0.0, 0.0, 0.0, 0.0)
    assert f["normalized"] == ",".join(["0"] * 48)
    assert (f["dst2src_packets"], f["s_to_c_init_win"], f["data_ratio"]) == (0, 0, 1.0)


# -- capture files ------------------------------------------------------------

def _ipv4(src, dst, proto, l4):
    header = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 20 + len(l4), 0, 0, 64, proto, 0,
                         bytes(map(int, src.split("."))), bytes(map(int, dst.split("."))))
    return header + l4


def _tcp(sport, dport, flags, win, payload):
    return struct.pack(">HHIIBBHHH", sport, dport, 0, 0, 5 << 4, flags, win, 0, 0) + b"\0" * payload


def _frame(ethertype, body):
    return b"\x02" * 6 + b"\x04" * 6 + struct.pack(">H", ethertype) + body


def capture_file(order="<", nanos=False, frames=(), cut_last=False):
    """A classic capture file (made up for the test) holding ``frames`` as (ts_us, bytes, orig_len)."""
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 96, 1)
    for ts_us, data, orig in frames:
        frac = (ts_us % 1_000_000) * (1000 if nanos else 1)
        out += struct.pack(order + "IIII", ts_us // 1_000_000, frac, len(data), orig) + data
    return out[:-5] if cut_last else out


def test_magic_number_test_matches_the_file_check(spark):
    frames = [(BASE_US, b"\0" * 20, 20)]
    files = spark.createDataFrame(
        [
            (1, "/c/le.pcap", capture_file("<", False, frames)),
            (2, "/c/be_ns.pcap", capture_file(">", True, frames)),
            (3, "/c/other.pcapng", b"\x0a\x0d\x0d\x0a" + b"\0" * 60),
            (4, "/c/short.pcap", capture_file("<", False, [])[:6]),
            (5, "/c/tiny.bin", b"\xd4\xc3"),
            (6, "/c/empty.bin", b""),
        ],
        "file_id bigint, path string, content binary",
    )
    checked = {r["file_id"]: r["format"] == "classic" for r in check_files(files).collect()}
    fast = {r["file_id"]: r["c"] for r in files.select("file_id", is_classic(F.col("content")).alias("c")).collect()}
    assert fast == checked == {1: True, 2: True, 3: False, 4: True, 5: False, 6: False}
    missing = spark.createDataFrame([(7, None)], "file_id bigint, content binary")
    assert missing.select(is_classic(F.col("content"))).first()[0] is False


def test_decode_and_check_capture_files(spark):
    tcp = _frame(0x0800, _ipv4("10.0.0.1", "192.0.2.9", 6, _tcp(50000, 443, 24, 502, 100)))
    v6_udp = _frame(
        0x86DD,
        struct.pack(">IHBB16s16s", 6 << 28, 8 + 20, 17, 64,
                    bytes.fromhex("20010db8000000000000000000000001"), bytes.fromhex("fd000000000000000000000000000abc"))
        + struct.pack(">HHHH", 5353, 53, 28, 0),
    )
    arp = _frame(0x0806, b"\0" * 28)
    frames = [(BASE_US, tcp, len(tcp)), (BASE_US + 7, v6_udp, 200), (BASE_US + 9, arp, 60)]
    files = spark.createDataFrame(
        [
            (1, "/c/le.pcap", capture_file("<", False, frames)),
            (2, "/c/be_ns.pcap", capture_file(">", True, frames, cut_last=True)),
            (3, "/c/other.pcapng", b"\x0a\x0d\x0d\x0a" + b"\0" * 60),
        ],
        "file_id bigint, path string, content binary",
    )
    checks = {r["file_id"]: r for r in check_files(files).collect()}
    assert (checks[1]["format"], checks[1]["byte_order"], checks[1]["stamp_unit"]) == ("classic", "little", "us")
    assert (checks[1]["records"], checks[1]["truncated"], checks[1]["link_type"]) == (3, False, 1)
    assert (checks[2]["byte_order"], checks[2]["stamp_unit"], checks[2]["records"], checks[2]["truncated"]) == (
        "big", "ns", 2, True)
    assert checks[3]["format"] == "other" and checks[3]["records"] is None
    rows = {(r["capture"], r["pkt_no"]): r for r in decode_files(files).collect()}
    assert sorted(rows) == [("be_ns", 0), ("be_ns", 1), ("le", 0), ("le", 1), ("le", 2)]
    t = rows[("le", 0)]
    assert (t["ts_us"], t["src_ip"], t["dest_ip"], t["src_port"], t["dst_port"], t["proto"]) == (
        BASE_US, "10.0.0.1", "192.0.2.9", 50000, 443, "TCP")
    assert (t["wire_len"], t["payload_len"], t["tcp_flags"], t["tcp_win"]) == (len(tcp), 100, 24, 502)
    u = rows[("le", 1)]
    assert (u["src_ip"], u["dest_ip"], u["proto"], u["payload_len"], u["wire_len"]) == (
        "2001:db8::1", "fd00::abc", "UDP", 20, 200)
    assert u["tcp_flags"] is None and u["tcp_win"] is None
    a = rows[("le", 2)]
    assert (a["proto"], a["src_ip"], a["src_port"], a["wire_len"]) == ("ARP", None, None, 60)
    assert rows[("be_ns", 1)]["ts_us"] == BASE_US + 7


def test_chunk_width_does_not_change_flows(spark):
    """A long connection cut into many time chunks assembles to the same flows."""
    rows = []
    # Frames every 7 s for 10 minutes both ways, a 40 s silence, then more
    # frames, plus a repeated frame and a frame stamped out of order.
    t = 0
    for n in range(120):
        t += 7_000_000 if n != 60 else 40_000_000
        from_a = n % 3 != 0
        (s, sp), (d, dp) = (A_EP, B_EP) if from_a else (B_EP, A_EP)
        rows.append(("cap", n, BASE_US + t, s, d, sp, dp, "TCP", 60 + n, n % 5 * 40, 16 | (n % 2) * 8, 500 + n))
    rows.append(rows[10])
    rows.append(("cap", 200, BASE_US + 3_000_000, A_EP[0], B_EP[0], A_EP[1], B_EP[1], "TCP", 90, 10, 2, 777))
    packets = spark.createDataFrame(rows, PACKET_DDL)

    def flows(chunk_us):
        got = A.assemble_flows(packets, chunk_us=chunk_us).drop("flow_no").collect()
        return sorted((r.asDict() for r in got), key=lambda r: r["seq"])

    wide, narrow = flows(3_600_000_000), flows(5_000_000)
    assert len(wide) == 2
    assert len(narrow) == len(wide)
    for w, n in zip(wide, narrow):
        for key, value in w.items():
            if isinstance(value, float):
                assert n[key] == pytest.approx(value, rel=1e-12, abs=1e-9), key
            else:
                assert n[key] == value, key


def test_length_bins_are_added_up_once_for_each_flow(spark):
    packets = spark.createDataFrame(exchange_rows(), PACKET_DDL)
    flows = A.flow_statistics(A.merge_pieces(A.stitch_pieces(A.frame_pieces(packets, 1))))
    fields = "spark.sql.debug.maxToStringFields"
    spark.conf.set(fields, "1000")
    try:
        plan = flows.select("normalized")._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset(fields)
    assert plan.count("aggregate(") == 1


def test_tasks_grow_with_the_rows(spark):
    """A task's share of frames stays the same size, so its memory does too."""
    cores = spark.sparkContext.defaultParallelism
    assert [tasks_for(spark, rows) for rows in (0, 10, 100 * ROWS_PER_TASK + 1)] == [cores, cores, 101]
    packets = spark.createDataFrame(exchange_rows(), PACKET_DDL)
    assert A.frame_pieces(packets, 30).rdd.getNumPartitions() == 30
