"""Block assignment: hand-worked vectors and a property against a sequential model."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowcut.operators.blocks import _Rule, assign_chunk, summarize_chunk, time_block_ids, with_count_blocks
from flowcut.operators.chunk_tree import combine_chunks, enter_chunks
from flowcut.operators.dataset import with_blocks
from flowcut.operators.features import RECORD_FIELDS
from flowcut.plans.reports import compare_v1_v2_blocks
from flowcut.spec import V1_SPEC, BlockSpec

import sequential

MISSING = None


def _records(spark, times, capture="cap"):
    rows = [
        (capture, i, True, t is not MISSING, 0.0 if t is MISSING else float(t))
        for i, t in enumerate(times)
    ]
    return spark.createDataFrame(rows, "capture string, seq bigint, keep boolean, keep_v1 boolean, t double")


def _ids(df):
    return [row["block_id"] for row in df.orderBy("seq").collect()]


VECTORS = [
    ("B1", [100, 100.25, 100.5, 100.75, 101, 101.25], [0, 0, 0, 1, 1, 1], [0, 0, 1, 1, 2, 2]),
    ("B2", [100.25, 100.5, 101.125, 101.5], [0, 0, 1, 1], [0, 0, 1, 1]),
    ("B3", [100, 100.375, 100.75, 101.125, 101.5], [0, 0, 1, 1, 2], [0, 0, 1, 1, 2]),
    ("B4", [100, 101, 99, 101.25, 100.5, 102], [0, 1, 1, 1, 1, 2], [0, 1, 1, 1, 1, 2]),
    ("B5", [MISSING, 100, 100.25], [0, 0], [0, 1, 1]),
    ("B6", [100, MISSING, 100.25, 101], [0, 0, 1], [0, 0, 0, 1]),
]


@pytest.mark.parametrize("name, times, v1, v2", VECTORS, ids=[v[0] for v in VECTORS])
def test_block_vectors(spark, name, times, v1, v2):
    records = _records(spark, times)
    assert _ids(with_blocks(records, V1_SPEC)) == v1
    assert _ids(with_blocks(records, BlockSpec("time", 0.5))) == v2


def test_double_subtraction_decides(spark):
    records = _records(spark, [1700000000.0, 1700000000.1])
    assert _ids(with_blocks(records, BlockSpec("time", 0.1))) == [0, 0]


@pytest.mark.parametrize("limit, expected", [(2, [0, 0, 1, 1, 2]), (2.9, [0, 0, 1, 1, 2]),
                                             (0.5, [0, 1, 2, 3, 4]), (100, [0, 0, 0, 0, 0])])
def test_count_vectors(spark, limit, expected):
    records = _records(spark, [5, 4, 3, 2, 1])
    assert _ids(with_blocks(records, BlockSpec("count", float(limit)))) == expected


def test_count_blocks_split_copies(spark):
    # Copies share a seq and each counts as a flow, so a pair may straddle a block boundary.
    rows = [("cap", s, True, True, 1.0) for s in (0, 1, 1, 2)]
    records = spark.createDataFrame(rows, "capture string, seq bigint, keep boolean, keep_v1 boolean, t double")
    got = sorted((r["seq"], r["block_id"]) for r in with_count_blocks(records, 2, chunk_rows=2).collect())
    assert got == [(0, 0), (1, 0), (1, 1), (2, 1)]


def test_no_kept_flow_gives_no_block(spark):
    records = _records(spark, [MISSING, MISSING])
    assert with_blocks(records, V1_SPEC).count() == 0


def test_copies_share_a_block(spark):
    rows = [("cap", 0, 10.0), ("cap", 1, 10.4), ("cap", 1, 10.4), ("cap", 2, 10.6)]
    df = spark.createDataFrame(rows, "capture string, seq bigint, t double")
    got = sorted((r["seq"], r["block_id"]) for r in time_block_ids(df, 0.5, chunk_rows=1).collect())
    assert got == [(0, 0), (1, 0), (2, 1)]


times = st.lists(
    st.one_of(
        st.integers(min_value=0, max_value=40).map(lambda k: 100.0 + 0.25 * k),
        st.floats(min_value=95.0, max_value=115.0, allow_nan=False),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    captures=st.lists(times, min_size=1, max_size=3),
    width=st.sampled_from([0.25, 0.5, 1.0, 3.0]),
    inclusive=st.booleans(),
    chunk=st.integers(min_value=1, max_value=9),
)
def test_chunked_blocks_equal_sequential_model(spark, captures, width, inclusive, chunk):
    rows = [(f"c{c}", i, t) for c, ts in enumerate(captures) for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "capture string, seq bigint, t double")
    got = {}
    for row in time_block_ids(df, width, inclusive, chunk).collect():
        got[(row["capture"], row["seq"])] = row["block_id"]
    for c, ts in enumerate(captures):
        expected = sequential.time_blocks(ts, width, inclusive)
        assert [got[(f"c{c}", i)] for i in range(len(ts))] == expected


@settings(max_examples=150, deadline=None)
@given(
    times=times,
    width=st.sampled_from([0.25, 0.5, 1.0, 3.0]),
    inclusive=st.booleans(),
    chunk=st.integers(min_value=1, max_value=5),
    group=st.integers(min_value=2, max_value=4),
)
def test_chunks_combined_in_groups_equal_sequential_model(times, width, inclusive, chunk, group):
    rule = _Rule(width, inclusive)
    rows = pd.DataFrame({"capture": "c", "seq": range(len(times)), "t": times})
    rows["chunk"] = rows["seq"] // chunk
    rows["before"] = rows["chunk"].map(rows.groupby("chunk")["t"].max().cummax().shift())
    chunks = [part for _, part in rows.groupby("chunk")]

    def joined(summaries):
        return pd.concat([part.astype({"before": float, "cand": float, "last": float}) for part in summaries])

    levels = [joined(summarize_chunk(part, rule) for part in chunks)]
    while levels[-1]["chunk"].nunique() > 1:
        members = levels[-1].assign(parent=levels[-1]["chunk"] // group)
        levels.append(joined(combine_chunks(part, rule) for _, part in members.groupby("parent")))
    entries = pd.DataFrame({"chunk": [0], "anchor_in": [None], "opened": [0]})
    for level, size in zip(reversed(levels), [levels[-1]["chunk"].max() + 1] + [group] * len(levels)):
        members = level.assign(parent=level["chunk"] // size).merge(
            entries[["chunk", "anchor_in", "opened"]].rename(columns={"chunk": "parent", "anchor_in": "group_anchor", "opened": "group_opened"}), on="parent"
        )
        entries = pd.concat([enter_chunks(part, rule) for _, part in members.groupby("parent")])
    found = [assign_chunk(part.merge(entries, on=["capture", "chunk"]), rule)["block_id"] for part in chunks]
    assert pd.concat(found).tolist() == sequential.time_blocks(times, width, inclusive)


def test_groups_of_chunks_on_spark(spark):
    values = [100.0 + (7 * k % 11) * 0.25 + 0.1 * k for k in range(40)]
    df = spark.createDataFrame([("c", k, t) for k, t in enumerate(values)], "capture string, seq bigint, t double")
    assert _ids(time_block_ids(df, 0.5, chunk_rows=2, group_chunks=3)) == sequential.time_blocks(values, 0.5)


def test_versions_are_compared_by_whole_blocks(spark, tmp_path):
    """Made-up flows with a copy, a flow without a time, one without an address, and a capture that only v2 keeps."""
    flows = [("c", k, "a", t) for k, t in enumerate([100.0, 100.25, 100.5, 101.5, None, 200.0])]
    flows += [("c", 3, "a", 101.5), ("c", 9, None, 300.0), ("d", 0, "a", None), ("e", 0, None, 1.0)]
    table = spark.createDataFrame(flows, "capture string, seq bigint, src_ip string, first_seen double")
    absent = {name: F.lit(None).cast("string") for name in RECORD_FIELDS if name not in table.columns}
    table.withColumns(absent).write.parquet(f"{tmp_path}/flows.parquet")
    found = compare_v1_v2_blocks(spark, str(tmp_path))
    # Blocks of c: 0-2, 3 with its copy, and 5 in v1; 0-1, 2, 3 with its copy and 4, and 5 in v2.
    assert sorted(map(tuple, found.collect())) == [("c", 6, 7, 3, 4, 1), ("d", 0, 1, 0, 1, 0)]
    # For each version, one step enters the chunks and one cuts the blocks.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInPandas") == 4
