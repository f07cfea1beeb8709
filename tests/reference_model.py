"""A plain-Python model of the block job over raw lines, one capture at a time.

Used as a brute-force check of the Spark jobs: it parses each line strictly,
applies the keep rules, reads leaves with type guards and cuts blocks in a
single sequential pass.
"""

from __future__ import annotations

import json
import math
import re

ATOI = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)")


def strict_json(line):
    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        return json.loads(line, object_pairs_hook=no_repeats, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return None


def _get(obj, key):
    return obj.get(key) if isinstance(obj, dict) else None


def num(obj, key):
    value = _get(obj, key)
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return 0.0
    return float(value)


def text(obj, key, default):
    value = _get(obj, key)
    return value if isinstance(value, str) else default


def flow_id(obj):
    value = _get(obj, "flow_id")
    if value is True:
        return "1"
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return "0"
    return str(int(value))


def sparse(s):
    out = {}
    for index, token in enumerate(t for t in s.split(",") if t != ""):
        match = ATOI.match(token)
        value = int(match.group(1)) if match else 0
        if value > 0:
            out[f"b{index}"] = float(value)
    return out


def feature(o):
    ndpi, xfer, iat, pktlen, bins, flags = (
        _get(o, k) for k in ("ndpi", "xfer", "iat", "pktlen", "plen_bins", "tcp_flags")
    )
    proto = text(o, "proto", "UNK")
    start = math.fmod(num(o, "first_seen"), 10000.0)
    record = {
        "id": flow_id(o),
        "network": {"src": text(o, "src_ip", "0.0.0.0"), "dst": text(o, "dest_ip", "0.0.0.0"),
                    "sp": num(o, "src_port"), "dp": num(o, "dst_port"), "proto": proto,
                    "enc": num(ndpi, "encrypted")},
        "context": {"host": text(ndpi, "hostname", "none"), "start": start, "dur": num(o, "duration")},
        "volumes": {"ratio": num(xfer, "data_ratio"), "s2d_pkts": num(xfer, "src2dst_packets"),
                    "s2d_bytes": num(xfer, "src2dst_bytes"), "d2s_pkts": num(xfer, "dst2src_packets"),
                    "d2s_bytes": num(xfer, "dst2src_bytes"), "d2s_gp": num(xfer, "dst2src_goodput_bytes")},
        "timings": {"f_avg": num(iat, "flow_avg"), "f_std": num(iat, "flow_stddev"),
                    "c2s": {"avg": num(iat, "c_to_s_avg"), "max": num(iat, "c_to_s_max")},
                    "s2c": {"avg": num(iat, "s_to_c_avg")}},
        "pkts_stats": {"c2s": {"avg": num(pktlen, "c_to_s_avg"), "std": num(pktlen, "c_to_s_stddev")},
                       "s2c": {"avg": num(pktlen, "s_to_c_avg"), "std": num(pktlen, "s_to_c_stddev")}},
    }
    if isinstance(bins, dict) and "normalized" in bins:
        normalized = bins["normalized"]
        record["pkts_stats"]["bins"] = sparse(normalized) if isinstance(normalized, str) else {}
    if proto == "TCP":
        def trio(prefix):
            return {"ack": num(flags, prefix + "ack_count"), "psh": num(flags, prefix + "psh_count"),
                    "syn": num(flags, prefix + "syn_count")}
        record["tcp"] = {"wins": {"c2s": num(o, "c_to_s_init_win"), "s2c": num(o, "s_to_c_init_win")},
                         "f_total": trio(""), "f_s2d": trio("src2dst_"), "f_d2s": trio("dst2src_")}
    else:
        record["tcp"] = None
    truth = (flow_id(o), {"proto": text(ndpi, "proto", "unknown"), "cat": text(ndpi, "category", "unknown")})
    return record, truth


def blocks(lines, mode="time", limit=60.0, inclusive=False, require_time=False):
    """Blocks of one file's lines (in line order): (anchor, count, records, truth pairs)."""
    out, current, anchor = [], None, 0.0
    size = max(1, int(limit))
    for line in lines:
        obj = strict_json(line)
        if not isinstance(obj, dict) or "src_ip" not in obj:
            continue
        if require_time and "first_seen" not in obj:
            continue
        t = num(obj, "first_seen")
        if current is not None:
            if mode == "time":
                diff = t - anchor
                opens = diff > limit if inclusive else diff >= limit
            else:
                opens = len(current[0]) >= size
            if opens:
                out.append((anchor, current))
                current = None
        if current is None:
            current, anchor = ([], []), t
        record, truth = feature(obj)
        current[0].append(record)
        current[1].append(truth)
    if current is not None:
        out.append((anchor, current))
    return [(a, len(c[0]), c[0], c[1]) for a, c in out]
