"""Following block anchors across the chunks of a capture, in a tree.

What a chunk does to the anchor that enters it is a small table: its candidates for the
next anchor, and for each the anchors that follow in the chunk and the last of them.  Two
neighbouring chunks combine into one such table, because the last anchor of the first
enters the second.  So chunks are combined in groups, groups of groups, and so on, until
one group spans the capture.  On the way back, each group's entering anchor gives those of
its members.  No step handles more than one group, however long a capture is.

A table stays small: the entering anchor is never later than any flow before the chunk,
so candidates after the first one that crosses the limit from there can't be chosen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.session import materialize

#: Chunks, or groups of them, that are combined into one.
GROUP_CHUNKS = 256
SUMMARY_SCHEMA = "capture string, chunk bigint, before double, cand double, anchors bigint, last double"
ENTRY_SCHEMA = "capture string, chunk bigint, anchor_in double, opened bigint"


def first_crossing(times: np.ndarray, anchors: np.ndarray, rule) -> np.ndarray:
    """For each anchor, the first of the ascending ``times`` that opens a new block, or their number."""
    low, high = np.zeros(len(anchors), np.int64), np.full(len(anchors), len(times))
    while (low < high).any():
        middle = (low + high) // 2
        crosses = rule.crosses(times[np.minimum(middle, len(times) - 1)] - anchors)
        high = np.where((low < high) & crosses, middle, high)
        low = np.where((low < high) & ~crosses, middle + 1, low)
    return low


def _members(rows: pd.DataFrame):
    """The chunks of a group in order: number, latest time before it, candidates, anchors and last anchor of each."""
    rows = rows.sort_values(["chunk", "cand"], kind="stable")
    for chunk, part in rows.groupby("chunk", sort=True):
        before = part["before"].iat[0]
        part = part[part["cand"].notna()]
        columns = part["cand"].to_numpy(float), part["anchors"].to_numpy(np.int64), part["last"].to_numpy(float)
        yield chunk, -np.inf if pd.isna(before) else float(before), *columns


def combine_chunks(rows: pd.DataFrame, rule) -> pd.DataFrame:
    """One table for a group of neighbouring chunks; ``parent`` is its number."""
    times, counts, lasts = np.zeros(0), np.zeros(0, np.int64), np.zeros(0)
    for _, before, own_times, own_counts, own_lasts in reversed(list(_members(rows))):
        if len(times) and len(own_times):
            hit = first_crossing(times, own_lasts, rule)
            goes_on = hit < len(times)
            hit = np.minimum(hit, len(times) - 1)
            own_counts = own_counts + np.where(goes_on, counts[hit], 0)
            own_lasts = np.where(goes_on, lasts[hit], own_lasts)
        times = np.concatenate([own_times, times])
        needed = int(first_crossing(times, np.array([before]), rule)[0]) + 1
        times = times[:needed]
        counts, lasts = np.concatenate([own_counts, counts])[:needed], np.concatenate([own_lasts, lasts])[:needed]
    found = {"cand": times, "anchors": counts, "last": lasts} if len(times) else {"cand": [None], "anchors": [0], "last": [None]}
    return pd.DataFrame(
        {"capture": rows["capture"].iat[0], "chunk": rows["parent"].iat[0], "before": None if np.isinf(before) else before, **found}
    )


def enter_chunks(rows: pd.DataFrame, rule) -> pd.DataFrame:
    """The anchor entering each chunk of a group and the blocks opened before it, from those of the group."""
    anchor, opened = rows["group_anchor"].iat[0], int(rows["group_opened"].iat[0])
    anchor = -np.inf if pd.isna(anchor) else float(anchor)
    found = []
    for chunk, _, times, counts, lasts in _members(rows):
        found.append((rows["capture"].iat[0], chunk, None if opened == 0 else anchor, opened))
        hit = int(first_crossing(times, np.array([anchor]), rule)[0]) if len(times) else 0
        if hit < len(times):
            anchor, opened = float(lasts[hit]), opened + int(counts[hit])
    return pd.DataFrame(found, columns=["capture", "chunk", "anchor_in", "opened"])


def chunk_entries(summaries: DataFrame, rule, group_chunks: int = GROUP_CHUNKS) -> DataFrame:
    """The entering anchor (``anchor_in``, NULL before the first) and ``opened`` blocks of every chunk.

    ``summaries`` has the candidates of each chunk (``SUMMARY_SCHEMA``); ``rule.crosses``
    tells which differences open a block.
    """
    parent = F.floor(F.col("chunk") / F.lit(group_chunks)).cast("bigint").alias("parent")
    levels = [materialize(summaries, "chunk-summaries")]
    last = levels[0].agg(F.max("chunk")).first()[0] or 0
    while last >= group_chunks:
        grouped = levels[-1].select("*", parent).groupBy("capture", "parent")
        levels.append(materialize(grouped.applyInPandas(lambda rows: combine_chunks(rows, rule), SUMMARY_SCHEMA), "chunk-groups"))
        last //= group_chunks
    entries = levels.pop().withColumns({"group_anchor": F.lit(None).cast("double"), "group_opened": F.lit(0).cast("long")}).groupBy(
        "capture"
    ).applyInPandas(lambda rows: enter_chunks(rows, rule), ENTRY_SCHEMA)
    for level in reversed(levels):
        groups = entries.select(
            "capture", F.col("chunk").alias("parent"), F.col("anchor_in").alias("group_anchor"), F.col("opened").alias("group_opened")
        )
        entries = level.select("*", parent).join(groups, ["capture", "parent"]).groupBy("capture", "parent").applyInPandas(
            lambda rows: enter_chunks(rows, rule), ENTRY_SCHEMA
        )
    return entries
