"""Capture files read by path in small parts, against a plain decoder that goes from record to record."""

from __future__ import annotations

import ipaddress
import os
import random
import struct
import tempfile

import pytest
from pyspark.sql import functions as F

from flowcut.operators.assemble import assemble_flows
from flowcut.sources import frames
from flowcut.sources.capture_paths import decode_parts, inspect_files, locate_parts
from flowcut.sources.listing import list_files
from flowcut.sources.pcap import decode_files
from test_packets import BASE_US, _frame, _ipv4, _tcp, capture_file


def plain_decode(content: bytes) -> list[tuple]:
    """Number, stamp, addresses, ports, protocol, lengths, flags and window of each complete record."""
    magic = content[:4].hex()
    order, unit = ("<" if magic in ("d4c3b2a1", "4d3cb2a1") else ">"), (1000 if "3c" in magic else 1)
    at, rows = 24, []
    while at + 16 <= len(content):
        sec, part, stored, wire = struct.unpack_from(order + "IIII", content, at)
        data, at = content[at + 16:at + 16 + stored], at + 16 + stored
        if at > len(content):
            break
        rows.append((len(rows), sec * 10**6 + part // unit, *plain_frame(data)[:5], wire, *plain_frame(data)[5:]))
    return rows


def plain_frame(data: bytes) -> tuple:
    if len(data) < 14:
        return (None,) * 8
    kind, rest = data[12:14].hex(), data[14:]
    for _ in range(2):
        if kind in ("8100", "88a8") and len(rest) >= 4:
            kind, rest = rest[2:4].hex(), rest[4:]
    if kind == "0800" and len(rest) >= 20:
        size, number = (rest[0] & 15) * 4, rest[9]
        source, target, payload = rest[12:16], rest[16:20], int.from_bytes(rest[2:4]) - size
    elif kind == "86dd" and len(rest) >= 40:
        size, number = 40, rest[6]
        source, target, payload = rest[8:24], rest[24:40], int.from_bytes(rest[4:6])
    else:
        return None, None, None, None, "ARP" if kind == "0806" else f"0x{kind}", None, None, None
    ends, rest = tuple(str(ipaddress.ip_address(x)) for x in (source, target)), rest[size:]
    if number == 6 and len(rest) >= 16:
        return *ends, *struct.unpack_from(">HH", rest), "TCP", payload - (rest[12] >> 4) * 4, rest[13], int.from_bytes(rest[14:16])
    if number == 17 and len(rest) >= 4:
        return *ends, *struct.unpack_from(">HH", rest), "UDP", payload - 8, None, None
    return *ends, None, None, "ICMP" if number in (1, 58) else str(number), payload, None, None


def made_up_frames(seed: int, count: int, ports: int = 40_000) -> list[tuple[int, bytes, int]]:
    """Frames of all kinds, some cut short, one of which carries a whole capture."""
    draw = random.Random(seed)
    found = []
    for k in range(count):
        tcp = _tcp(ports + draw.randrange(3), 443, draw.randrange(256), draw.randrange(65536), draw.randrange(200))
        ipv6 = struct.pack(">IHBB", 6 << 28, 28, draw.choice([17, 58, 6, 99]), 64) + draw.randbytes(32) + struct.pack(">HHHH", 5353, 53, 28, 0)
        body = draw.choice([
            (0x0800, _ipv4("10.0.0.1", "192.0.2.9", 6, tcp)), (0x0800, _ipv4("10.0.0.2", "192.0.2.9", 1, b"\0" * 30)), (0x86DD, ipv6),
            (0x8100, b"\0\x07\x08\0" + _ipv4("10.0.0.3", "192.0.2.9", 6, tcp)), (0x0806, b"\0" * 28), (0x88CC, b"lldp"),
        ])
        frame = _frame(*body)[:draw.choice([96, 96, 40, 13, 400])]
        found.append((BASE_US + 1000 * k + draw.randrange(3000), frame, len(frame) + draw.randrange(50)))
    inner = capture_file("<", False, found[:60])[24:]
    found.insert(count // 2, (BASE_US, _frame(0x0800, _ipv4("10.0.0.1", "192.0.2.9", 17, b"\0" * 8 + inner)), 60_000))
    return found


@pytest.fixture(scope="module")
def contents():
    return {
        "/c/le.pcap": capture_file("<", False, made_up_frames(1, 300)),
        "/c/be ns+1.pcap": capture_file(">", True, made_up_frames(2, 200), cut_last=True),
        "/c/_no frames.pcap": capture_file("<", False, []),
    }


def test_pieces_and_windows_do_not_change_frames(contents, monkeypatch):
    for piece, window in ((8 << 20, 1 << 16), (1000, 64), (333, 1000)):
        monkeypatch.setattr(frames, "PIECE_BYTES", piece)
        monkeypatch.setattr(frames, "WINDOW", window)
        for content in contents.values():
            header, read = frames.parse_file_header(content), frames.bytes_reader(content)
            got = [
                tuple(row.values())
                for p in frames.pieces(read, len(content), header.order)
                for row in frames.decode_frames(p.data, p.starts, header, p.first_no).to_pylist()
            ]
            assert got == plain_decode(content)


def test_files_read_by_path_in_parts_equal_a_plain_decoder(spark, contents):
    folder = tempfile.mkdtemp(prefix="captures-")
    for path, content in contents.items():
        with open(os.path.join(folder, os.path.basename(path)), "wb") as out:
            out.write(content)
    listed = list_files(spark, folder)
    assert {os.path.basename(r["path"]) for r in listed.collect()} == {os.path.basename(path) for path in contents}
    with pytest.raises(FileNotFoundError):
        list_files(spark, folder + "/missing")
    files = listed.withColumn("file_id", F.length("path").cast("long"))
    parts = locate_parts(inspect_files(files), part_bytes=3000)
    assert parts.count() > 10
    rows = decode_parts(parts).drop("file_id").collect()
    names = {"le": "/c/le.pcap", "be ns+1": "/c/be ns+1.pcap"}
    for name, path in names.items():
        assert sorted(tuple(r)[1:] for r in rows if r["capture"] == name) == plain_decode(contents[path])
    assert {r["capture"] for r in rows} == set(names)
    table = spark.createDataFrame([(1, path, content) for path, content in contents.items()], "file_id long, path string, content binary")
    assert sorted(map(str, decode_files(table).drop("file_id").collect())) == sorted(map(str, rows))
