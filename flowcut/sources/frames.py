"""Records of the classic capture format, found and decoded many at a time.

A capture file is a 24-byte header followed by records, each a 16-byte record header
and the captured bytes.  Records have no marks: each one only tells where the next
begins.  Both finding the starts and decoding the frames work on whole arrays of
bytes, so there is no Python step per frame.

Only headers are decoded: Ethernet (with up to two VLAN tags), IPv4 / IPv6, TCP / UDP,
and ARP.
"""

from __future__ import annotations

import ipaddress
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Magic numbers of the classic format as read little-endian: (byte order, stamp unit).
MAGIC = {
    0xA1B2C3D4: ("little", "us"),
    0xD4C3B2A1: ("big", "us"),
    0xA1B23C4D: ("little", "ns"),
    0x4D3CB2A1: ("big", "ns"),
}
FILE_HEADER = 24
RECORD_HEADER = 16
LINK_ETHERNET = 1
ETH_IPV4, ETH_IPV6, ETH_ARP = 0x0800, 0x86DD, 0x0806
VLAN_TAGS = (0x8100, 0x88A8)
IP_TCP, IP_UDP, IP_ICMP, IP_ICMPV6 = 6, 17, 1, 58

#: Bytes of a file that are read and decoded together.
PIECE_BYTES = 8 << 20
#: Bytes in which record starts are found together; small, so that the arrays stay in the processor's cache.
WINDOW = 1 << 16
#: From a record's start, its headers end within this many bytes.
HEADERS = 160

#: ``read(start, length)``: that many bytes of a file as an array, with zeros past the end of the file.
Reader = Callable[[int, int], np.ndarray]

FRAME_FIELDS = pa.schema(
    [
        ("pkt_no", pa.int64()), ("ts_us", pa.int64()), ("src_ip", pa.string()), ("dest_ip", pa.string()),
        ("src_port", pa.int32()), ("dst_port", pa.int32()), ("proto", pa.string()), ("wire_len", pa.int32()),
        ("payload_len", pa.int32()), ("tcp_flags", pa.int32()), ("tcp_win", pa.int32()),
    ]
)


@dataclass(frozen=True)
class FileHeader:
    """What the header of a capture file says; ``link`` is None if the header is cut short."""

    order: str
    unit: str
    link: int | None

    @property
    def readable(self) -> bool:
        return self.link == LINK_ETHERNET


def parse_file_header(data: bytes) -> FileHeader | None:
    """The header of a classic capture, or None for another format."""
    found = MAGIC.get(int.from_bytes(data[:4], "little")) if len(data) >= 4 else None
    if found is None:
        return None
    return FileHeader(*found, int.from_bytes(data[20:24], found[0]) if len(data) >= FILE_HEADER else None)


def file_header_bytes(snap_length: int = 262_144) -> bytes:
    """The header of a little-endian Ethernet capture with microsecond stamps."""
    return struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, snap_length, LINK_ETHERNET)


def bytes_reader(content: bytes) -> Reader:
    """Read from a file held in memory."""
    data = np.frombuffer(content, np.uint8)

    def read(start: int, length: int) -> np.ndarray:
        part = data[start:start + length]
        return part if len(part) == length else np.concatenate([part, np.zeros(length - len(part), np.uint8)])

    return read


def _number(data: np.ndarray, at: np.ndarray, size: int, order: str = "big") -> np.ndarray:
    """The unsigned integers of ``size`` bytes at the offsets ``at``."""
    value = np.zeros(len(at), np.int64)
    for k in range(size):
        value |= data[at + k].astype(np.int64) << 8 * (size - 1 - k if order == "big" else k)
    return value


def record_starts(data: np.ndarray, end: int, order: str) -> tuple[np.ndarray, int]:
    """Where the records that follow each other from offset 0 begin, up to ``end``, and where the one after them does.

    ``data`` must go on for 16 bytes past ``end``.  In each window, the record after
    every possible start is looked up at once; following these steps by one, two, four
    and so on records finds all starts of the window in a few rounds.
    """
    found, entry = [np.zeros(0, np.int64)], 0
    while entry < end:
        size = min(WINDOW, end - entry)
        lengths = np.zeros(size, np.int64)
        for k in range(4):
            lengths |= data[entry + 8 + k:entry + 8 + k + size].astype(np.int64) << 8 * (3 - k if order == "big" else k)
        step = np.append(np.minimum(np.arange(size) + RECORD_HEADER + lengths, size), size).astype(np.int32)
        starts = np.zeros(1, np.int32)
        while True:
            further = step[starts]
            further = further[further < size]
            if not len(further):
                break
            starts = np.concatenate([starts, further])
            step = step[step]
        found.append(entry + starts.astype(np.int64))
        entry += int(starts[-1]) + RECORD_HEADER + int(lengths[starts[-1]])
    return np.concatenate(found), entry


def likely_start(data: np.ndarray, end: int, header: FileHeader) -> int:
    """The first offset before ``end`` that looks like a record's start, as do all records after it; ``end`` if none.

    Used to begin in the middle of a file; the caller checks the answer against the
    records before it.
    """
    at = np.arange(end)
    fraction, stored, wire = (_number(data, at + k, 4, header.order) for k in (4, 8, 12))
    likely = (stored >= 14) & (stored <= wire) & (wire <= 1 << 18) & (fraction < (10**9 if header.unit == "ns" else 10**6))
    likely = np.append(likely, True)
    step = np.append(np.minimum(at + RECORD_HEADER + stored, end), end)
    while True:
        both = likely & likely[step]
        further = step[step]
        if np.array_equal(further, step):
            return int(np.flatnonzero(both)[0])
        likely, step = both, further


def _texts(codes: np.ndarray, text: Callable[[int], str | None]) -> pa.Array:
    """One text per code; each distinct code is written once."""
    distinct, places = np.unique(codes, return_inverse=True)
    return pa.array([text(code) for code in distinct.tolist()], pa.string()).take(pa.array(places))


def _addresses(data: np.ndarray, v4: np.ndarray, v6: np.ndarray, at_v4: np.ndarray, at_v6: np.ndarray) -> pa.Array:
    """The addresses at the given offsets as text, NULL for frames of neither version."""
    names: list[str | None] = [None]
    places = np.zeros(len(v4), np.int64)
    for own, at, size in ((v4, at_v4, 4), (v6, at_v6, 16)):
        if own.any():
            raw = np.ascontiguousarray(data[at[own][:, None] + np.arange(size)]).view(f"V{size}").ravel()
            distinct, found = np.unique(raw, return_inverse=True)
            places[own] = len(names) + found
            names += [str(ipaddress.ip_address(address.tobytes())) for address in distinct]
    return pa.array(names, pa.string()).take(pa.array(places))


def decode_frames(data: np.ndarray, starts: np.ndarray, header: FileHeader, first_no: int) -> pa.RecordBatch:
    """Header fields of the records at ``starts``; ``data`` must go on for ``HEADERS`` bytes past the last of them."""
    seconds, fraction, stored, wire = (_number(data, starts + k, 4, header.order) for k in (0, 4, 8, 12))
    frame = starts + RECORD_HEADER
    kind = np.where(stored >= 14, _number(data, frame + 12, 2), -1)
    network = np.full(len(starts), 14)
    for _ in range(2):
        tagged = np.isin(kind, VLAN_TAGS) & (stored >= network + 4)
        kind = np.where(tagged, _number(data, frame + network + 2, 2), kind)
        network = network + 4 * tagged
    at = frame + network
    v4 = (kind == ETH_IPV4) & (stored >= network + 20)
    v6 = (kind == ETH_IPV6) & (stored >= network + 40)
    ip = v4 | v6
    size = np.where(v4, (data[at] & 15).astype(np.int64) * 4, 40)
    rest = np.where(v4, _number(data, at + 2, 2) - size, _number(data, at + 4, 2))
    number = np.where(v4, data[at + 9], data[at + 6]).astype(np.int64)
    transport, at = network + size, at + size
    tcp = ip & (number == IP_TCP) & (stored >= transport + 16)
    udp = ip & (number == IP_UDP) & (stored >= transport + 4)

    # Codes of protocols: below 0 by name, IP numbers as they are, frame types from 2**16.
    named = {-1: None, -2: "ARP", -3: "TCP", -4: "UDP", -5: "ICMP"}
    code = np.select(
        [kind < 0, kind == ETH_ARP, tcp, udp, ip & np.isin(number, (IP_ICMP, IP_ICMPV6)), ip],
        [-1, -2, -3, -4, -5, number],
        kind + (1 << 16),
    )
    protocol = _texts(code, lambda c: named[c] if c < 0 else str(c) if c < 1 << 16 else f"0x{c - (1 << 16):04x}")
    payload = rest - np.where(tcp, (data[at + 12] >> 4).astype(np.int64) * 4, np.where(udp, 8, 0))
    ports = tcp | udp
    network_at = frame + network

    def numbers(values: np.ndarray, known: np.ndarray) -> pa.Array:
        return pa.array(values.astype(np.int32), mask=~known)

    return pa.RecordBatch.from_arrays(
        [
            pa.array(first_no + np.arange(len(starts))),
            pa.array(seconds * 1_000_000 + (fraction // 1000 if header.unit == "ns" else fraction)),
            _addresses(data, v4, v6, network_at + 12, network_at + 8),
            _addresses(data, v4, v6, network_at + 16, network_at + 24),
            numbers(_number(data, at, 2), ports),
            numbers(_number(data, at + 2, 2), ports),
            protocol,
            pa.array(np.minimum(wire, 2**31 - 1).astype(np.int32)),
            numbers(payload, ip),
            numbers(data[at + 13], tcp),
            numbers(_number(data, at + 14, 2), tcp),
        ],
        schema=FRAME_FIELDS,
    )


@dataclass(frozen=True)
class Piece:
    """Complete records of a file: bytes, where in them records start, where the last one ends, and the first one's number."""

    data: np.ndarray
    starts: np.ndarray
    end: int
    first_no: int


def pieces(
    read: Reader, size: int, order: str, start: int = FILE_HEADER, end: int | None = None, first_no: int = 0, whole: bool = False
) -> Iterator[Piece]:
    """The complete records that begin from ``start`` to ``end`` (default: all), a few megabytes at a time.

    ``start`` must be the start of a record, ``size`` is that of the file.  The bytes of a
    piece go on for ``HEADERS`` bytes past its last start, or, if ``whole``, to that record's end.
    """
    end = size if end is None else min(end, size)
    while start < end:
        length = min(PIECE_BYTES, end - start)
        data = read(start, length + HEADERS)
        starts, after = record_starts(data, length, order)
        last = after
        # Only the last record can be cut short: nothing follows it in the file.
        if start + after > size:
            starts, last = starts[:-1], int(starts[-1])
        if whole and last > len(data):
            data = np.concatenate([data, read(start + len(data), last - len(data))])
        if len(starts):
            yield Piece(data, starts, last, first_no)
        start, first_no = start + after, first_no + len(starts)


def next_start(read: Reader, size: int, order: str, start: int, end: int) -> tuple[int, int]:
    """How many complete records begin from ``start`` to ``end``, and where the record after them begins."""
    count = 0
    while start < min(end, size):
        length = min(PIECE_BYTES, end - start, size - start)
        starts, after = record_starts(read(start, length + RECORD_HEADER), length, order)
        start += after
        count += len(starts) - (start > size)
    return count, start
