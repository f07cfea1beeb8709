"""Plain sequential models of the blocking rules, used as brute-force checks."""

from __future__ import annotations


def time_blocks(times, width, inclusive=False):
    """Block id per flow for times in arrival order (one capture)."""
    ids, anchor, block = [], None, -1
    for t in times:
        if anchor is None:
            anchor, block = t, 0
        else:
            diff = t - anchor
            if (diff > width) if inclusive else (diff >= width):
                anchor, block = t, block + 1
        ids.append(block)
    return ids


def count_blocks(n_flows, limit):
    size = max(1, int(limit))
    return [k // size for k in range(n_flows)]
