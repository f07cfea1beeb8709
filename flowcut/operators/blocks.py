"""Cutting each capture's flows into blocks.

Time blocks are anchored: the first flow of a block is its anchor, and a later
flow opens the next block when ``t - anchor >= width`` (``> width`` in the
first version), else it joins the open block even when it is earlier than the
anchor.  Each boundary depends on the one before, so neither tumbling nor
session windows give these blocks, and a naive job would need one task per
capture.

To split one large capture over many tasks we use two facts:

* every anchor is later than all flows before it, so replacing each time by
  the running maximum ``M`` leaves the blocks unchanged and makes the input
  sorted;
* with a sorted input, the anchor entering a chunk of consecutive flows lies in
  ``(P - width, P]`` where ``P`` is the maximum before the chunk, and the first
  anchor inside the chunk is one of its few new maxima between ``P`` and the
  first flow that crosses the limit measured from ``P``.

The job therefore runs in four steps, none of which needs a whole capture in one task:

1. per-chunk maxima, and ``P`` per chunk from a window over that small table;
2. per chunk, every candidate first anchor with the number of anchors and the
   last anchor it leads to inside the chunk (``summarize_chunk``);
3. the summaries are combined in a tree, which gives each chunk its incoming
   anchor and first block id (``chunk_entries``);
4. per chunk, the block id and anchor of each flow (``assign_chunk``).

Only the narrow columns ``(capture, seq, t)`` go through Python.  Count blocks
need no such care: a flow's position is a prefix sum of chunk sizes plus its
row number inside the chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcut.operators.chunk_tree import GROUP_CHUNKS, SUMMARY_SCHEMA, chunk_entries

# Flows per chunk (by ``seq`` range).  A chunk is the unit of parallel work
# for one capture; it should fit comfortably in one Python worker.
DEFAULT_CHUNK_ROWS = 1 << 20


@dataclass(frozen=True)
class _Rule:
    width: float
    inclusive: bool

    def crosses(self, diff):
        """True where a difference opens a new block."""
        return diff > self.width if self.inclusive else diff >= self.width


def _running_max(t: np.ndarray, before: float) -> np.ndarray:
    m = np.maximum.accumulate(t) if len(t) else t
    return np.maximum(m, before)


def _next_anchor(m: np.ndarray, rule: _Rule) -> np.ndarray:
    """For each i, the first j > i with ``rule.crosses(m[j] - m[i])``, or len(m).

    ``m`` is non-decreasing and rounded subtraction is monotone, so the test is
    monotone in j and a vectorised binary search finds it exactly.
    """
    n = len(m)
    lo = np.arange(1, n + 1, dtype=np.int64)
    hi = np.full(n, n, dtype=np.int64)
    while True:
        active = lo < hi
        if not active.any():
            return lo
        mid = (lo + hi) // 2
        probe = np.minimum(mid, n - 1)
        ok = rule.crosses(m[probe] - m)
        hi = np.where(active & ok, mid, hi)
        lo = np.where(active & ~ok, mid + 1, lo)


def _paths(nxt: np.ndarray):
    """Length and last node of the path i -> nxt[i] -> ... for every i (pointer doubling)."""
    n = len(nxt)
    jump = np.append(nxt, n)
    count = np.append(np.ones(n, dtype=np.int64), 0)
    last = np.append(np.arange(n, dtype=np.int64), -1)
    while (jump[:n] < n).any():
        inside = jump < n
        last = np.where(inside, last[jump], last)
        count = count + count[jump]
        jump = jump[jump]
    return count[:n], last[:n]


def _sorted_unique(pdf: pd.DataFrame) -> pd.DataFrame:
    # Rows sharing a seq are copies; one of them decides the blocks.
    return pdf.drop_duplicates("seq").sort_values("seq", kind="stable")


def summarize_chunk(pdf: pd.DataFrame, rule: _Rule) -> pd.DataFrame:
    """Candidate first anchors of one chunk and where each one leads.

    Input columns: capture, chunk, seq, t, before (max time of earlier chunks,
    NaN for the first chunk).  Output one row per candidate: its time, the
    number of anchors and the last anchor's time inside the chunk when it is
    the first anchor; one row with NULL candidate when there is none.
    """
    capture, chunk = pdf["capture"].iat[0], pdf["chunk"].iat[0]
    before = pdf["before"].iat[0]
    before = -np.inf if pd.isna(before) else float(before)
    rows = _sorted_unique(pdf)
    t = rows["t"].to_numpy(dtype=np.float64)
    m = _running_max(t, before)
    n = len(m)
    crossing = np.flatnonzero(rule.crosses(m - before))
    limit = crossing[0] if len(crossing) else n - 1
    is_new = np.empty(n, dtype=bool)
    is_new[0] = m[0] > before
    is_new[1:] = m[1:] > m[:-1]
    cand = np.flatnonzero(is_new[: limit + 1])
    if len(cand) == 0:
        return pd.DataFrame(
            {"capture": [capture], "chunk": [chunk], "before": [None if np.isinf(before) else before], "cand": [None], "anchors": [0], "last": [None]}
        )
    count, last = _paths(_next_anchor(m, rule))
    return pd.DataFrame(
        {
            "capture": capture,
            "chunk": chunk,
            "before": None if np.isinf(before) else before,
            "cand": m[cand],
            "anchors": count[cand],
            "last": m[last[cand]],
        }
    )


def assign_chunk(pdf: pd.DataFrame, rule: _Rule) -> pd.DataFrame:
    """Block id and anchor of every distinct flow of one chunk."""
    capture = pdf["capture"].iat[0]
    before = pdf["before"].iat[0]
    before = -np.inf if pd.isna(before) else float(before)
    anchor_in = pdf["anchor_in"].iat[0]
    anchor_in = -np.inf if pd.isna(anchor_in) else float(anchor_in)
    opened = int(pdf["opened"].iat[0])
    rows = _sorted_unique(pdf)
    t = rows["t"].to_numpy(dtype=np.float64)
    m = _running_max(t, before)
    n = len(m)
    is_anchor = np.zeros(n, dtype=bool)
    hits = np.flatnonzero(rule.crosses(m - anchor_in))
    if len(hits):
        nxt = _next_anchor(m, rule).tolist()
        i = int(hits[0])
        while i < n:
            is_anchor[i] = True
            i = nxt[i]
    block = opened - 1 + np.cumsum(is_anchor)
    anchor_idx = np.where(is_anchor, np.arange(n), -1)
    anchor_idx = np.maximum.accumulate(anchor_idx)
    anchor = np.where(anchor_idx >= 0, m[np.maximum(anchor_idx, 0)], anchor_in)
    return pd.DataFrame(
        {"capture": capture, "seq": rows["seq"].to_numpy(), "block_id": block.astype(np.int64),
         "anchor": anchor}
    )


def _chunked(kept: DataFrame, chunk_rows: int) -> DataFrame:
    return kept.select(
        "capture", "seq", F.col("t").cast("double").alias("t"),
        F.floor(F.col("seq") / F.lit(chunk_rows)).cast("bigint").alias("chunk"),
    )


def time_chunk_entries(narrow: DataFrame, rule: _Rule, group_chunks: int = GROUP_CHUNKS) -> DataFrame:
    """What each chunk needs to place its flows: ``before``, the entering anchor ``anchor_in`` and the blocks ``opened`` so far."""
    chunk_max = narrow.groupBy("capture", "chunk").agg(F.max("t").alias("chunk_max"))
    earlier = Window.partitionBy("capture").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunk_max.select("capture", "chunk", F.max("chunk_max").over(earlier).alias("before"))

    summaries = (
        narrow.join(chunks, ["capture", "chunk"])
        .groupBy("capture", "chunk")
        .applyInPandas(lambda rows: summarize_chunk(rows, rule), SUMMARY_SCHEMA)
    )
    return chunks.join(chunk_entries(summaries, rule, group_chunks), ["capture", "chunk"])


def count_chunk_entries(chunked: DataFrame) -> DataFrame:
    """``offset``: how many flows of its capture come before each chunk."""
    sizes = chunked.groupBy("capture", "chunk").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("capture").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("capture", "chunk", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))


def time_block_ids(
    kept: DataFrame, width: float, inclusive: bool = False, chunk_rows: int = DEFAULT_CHUNK_ROWS, group_chunks: int = GROUP_CHUNKS
) -> DataFrame:
    """Anchored time blocks of kept flows.

    ``kept`` holds ``capture``, ``seq`` and ``t`` of the kept flows (copies
    sharing a seq allowed).  Returns one row per distinct ``(capture, seq)``
    with ``block_id`` (from 0 per capture, no gaps) and ``anchor`` (the time
    of its block's first flow).  Copies share a block, as a copy can neither
    open a block nor be left out of its twin's.
    """
    rule = _Rule(float(width), bool(inclusive))
    narrow = _chunked(kept, chunk_rows)
    info = time_chunk_entries(narrow, rule, group_chunks)

    out_schema = "capture string, seq bigint, block_id bigint, anchor double"
    return (
        narrow.join(info, ["capture", "chunk"])
        .groupBy("capture", "chunk")
        .applyInPandas(lambda rows: assign_chunk(rows, rule), out_schema)
    )


def with_time_blocks(
    records: DataFrame, width: float, inclusive: bool = False, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Kept flow records with ``block_id`` and ``anchor`` of their time block."""
    ids = time_block_ids(records.select("capture", "seq", "t"), width, inclusive, chunk_rows)
    return records.join(ids, ["capture", "seq"])


def with_count_blocks(records: DataFrame, size: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Kept flow records with ``position`` (from 0 per capture) and ``block_id = position div size``.

    Copies sharing a seq take consecutive positions; which copy is first does
    not matter as they are identical.  Positions come from a prefix sum over
    chunk sizes plus a row number inside each chunk, so no window spans a
    whole capture.
    """
    chunked = records.withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_rows)).cast("bigint"))
    offsets = count_chunk_entries(chunked)
    in_chunk = Window.partitionBy("capture", "chunk").orderBy("seq")
    return (
        chunked.join(offsets, ["capture", "chunk"])
        .withColumn("position", F.col("offset") + F.row_number().over(in_chunk) - 1)
        .withColumn("block_id", F.floor(F.col("position") / F.lit(size)).cast("bigint"))
        .drop("chunk", "offset")
    )
