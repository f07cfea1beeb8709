"""Streaming the groups of a partition through Python, and joining links into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcut.session import materialize


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield the rows of each run of equal ``key`` values as one table.

    The partition must be sorted by ``key``.  Only one run is held at a time, and
    small runs cost no extra exchange between the JVM and Python.
    """
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_pylist()
        start = 0
        for end in range(1, len(keys) + 1):
            if end < len(keys) and keys[end] == keys[start]:
                continue
            if held and keys[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield pa.Table.from_batches(held)


def connected_groups(links: DataFrame, name: str = "links") -> DataFrame:
    """Label every id that occurs in ``links`` (``a``, ``b``: long) with the smallest id it can reach.

    Returns ``id`` and ``group_id``; no row is returned for ids without a link.
    Each round points the neighbours of an id at their smallest neighbour, first
    the larger ones, then the smaller ones, until every group is a star around
    its smallest id.  Paths shrink by a constant factor a round.  Every step is an
    aggregate or a join, so an id with very many links is pre-aggregated and its
    joins can be split.  Each round is written to the shared folder, which cuts
    the lineage and survives lost executors.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = links.where("a <> b").select(high.alias("hi"), low.alias("lo")).distinct()
    edges = materialize(edges, name)
    before = None
    while True:
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))
        ).first()
        if state == before or state[0] == 0:
            break
        before = state
        ends = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            edges.select(F.col("lo").alias("node"), F.col("lo").alias("other"))
        )
        smallest = ends.groupBy("node").agg(F.min("other").alias("root"))
        larger = (
            edges.join(smallest, edges["lo"] == smallest["node"])
            .select("hi", F.col("root").alias("lo"))
            .distinct()
        )
        nearest = larger.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))
        stars = larger.join(nearest, larger["hi"] == nearest["node"]).select("hi", "lo", "root")
        edges = materialize(
            stars.select("hi", F.col("root").alias("lo"))
            .union(stars.where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
            .distinct(),
            name,
        )
    members = edges.select(F.col("hi").alias("id"), F.col("lo").alias("group_id"))
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("group_id")).distinct()
    return members.union(roots)


def comparison_units(members: DataFrame, group: str, chunks: Column) -> DataFrame:
    """Deal the members of each group to units small enough for one task.

    A group of ``chunks`` chunks becomes one unit per pair of chunks, so every
    two members meet in exactly one unit that must compare them, and a group
    that fits one chunk is one unit without extra copies.  ``members`` has ``id``
    and ``group``.  Adds ``unit`` and ``side``: in a unit of two different
    chunks, 0 and 1 name the chunk and only pairs across are compared; in a unit
    of one chunk every ``side`` is NULL and all pairs are.
    """
    own = F.pmod(F.xxhash64("id", F.lit(7)), F.col("_chunks"))
    dealt = (
        members.withColumn("_chunks", chunks.cast("long"))
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_chunks") - 1)))
    )
    side = F.when(F.col("_own") < F.col("_other"), 0).when(F.col("_own") > F.col("_other"), 1)
    unit = F.concat_ws(":", F.col(group), F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumn("unit", unit).withColumn("side", side).drop("_chunks", "_own", "_other")


def join_labels(labels: np.ndarray, one: int, others: np.ndarray) -> None:
    """Give the groups of position ``one`` and of ``others`` their smallest label, in place."""
    joined = np.unique(np.append(labels[others], labels[one]))
    if len(joined) > 1:
        labels[np.isin(labels, joined[1:])] = joined[0]
