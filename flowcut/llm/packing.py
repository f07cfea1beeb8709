"""Packing documents into training sequences: best fit under conflict constraints.

A sequence (bin) holds ``capacity`` tokens.  Documents that conflict stay apart:
no bin takes two documents of one duplicate cluster, nor more than
``per_source`` documents of one source.  Documents are placed from the longest
to the shortest.  Bins are kept in order of their free space, each with a bitmap
of the duplicate clusters it holds and one of the sources it is full of; the
search starts at the tightest bin that has room and goes on until one is
compatible, so the tightest compatible bin is always found.

Documents are dealt to packing shards by a hash of their id.  A shard holds
about ``SHARD_DOCS`` documents whatever the input size, so a large source or
cluster spreads over all shards, and the space lost by packing shards apart is
at most a few open bins each.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.llm.groups import runs
from flowcut.session import materialize

SHARD_DOCS = 8192


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[int]:
    """The bin of each item; items come longest first and none is longer than ``capacity``."""
    cluster_bit = {c: 1 << k for k, c in enumerate(c for c, n in Counter(clusters).items() if n > 1 and c is not None)}
    source_bit = {s: 1 << k for k, s in enumerate(dict.fromkeys(sources))}
    free: list[tuple[int, int]] = []
    held_clusters: list[int] = []
    full_sources: list[int] = []
    per_bin: list[Counter] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters):
        cluster_mask, source_mask = cluster_bit.get(cluster, 0), source_bit[source]
        at = bisect_left(free, (length, -1))
        while at < len(free) and (held_clusters[free[at][1]] & cluster_mask or full_sources[free[at][1]] & source_mask):
            at += 1
        if at < len(free):
            room, bin_no = free.pop(at)
        else:
            room, bin_no = capacity, len(per_bin)
            held_clusters.append(0)
            full_sources.append(0)
            per_bin.append(Counter())
        held_clusters[bin_no] |= cluster_mask
        per_bin[bin_no][source] += 1
        if per_bin[bin_no][source] >= per_source:
            full_sources[bin_no] |= source_mask
        if room > length:
            insort(free, (room - length, bin_no))
        placed.append(bin_no)
    return placed


def _pack(capacity: int, per_source: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in runs(batches, "shard"):
            number = shard.column("shard")[0].as_py()
            lengths = shard.column("n_tokens").to_pylist()
            bins = best_fit(lengths, shard.column("source").to_pylist(), shard.column("cluster").to_pylist(), capacity, per_source)
            filled: Counter = Counter()
            offsets = []
            for bin_no, length in zip(bins, lengths):
                offsets.append(filled[bin_no])
                filled[bin_no] += length
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(number << 32) + b for b in bins], pa.int64()),
                    pa.array(offsets, pa.int64()),
                    *(shard.column(c).combine_chunks() for c in ("doc_id", "start", "n_tokens", "source", "cluster")),
                ],
                ["bin_id", "offset", "doc_id", "start", "n_tokens", "source", "cluster"],
            )

    return pack


def pack_documents(items: DataFrame, capacity: int = 2048, per_source: int = 8) -> DataFrame:
    """Pack the token ranges of ``items`` into bins of ``capacity`` tokens.

    ``items`` needs ``doc_id`` (long), ``n_tokens`` (long), ``source`` (string) and
    ``cluster`` (long, equal for duplicates); other columns are ignored.  A
    document longer than a bin is cut: its full pieces fill bins of their own and
    the rest is packed like a short document.  Returns one row per piece:
    ``bin_id``, ``offset`` (first token in the bin), ``doc_id``, ``start`` (first
    token in the document), ``n_tokens``, ``source``, ``cluster``.  Documents with
    no token (NULL or below 1) take no space and get no row.  A NULL source counts
    as one source, a NULL cluster conflicts with nothing.  Repeated rows are packed
    as often as they occur.
    """
    rows = materialize(
        items.select(
            F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"), F.col("source").cast("string"),
            F.col("cluster").cast("long"),
        ).where("n_tokens > 0"),
        "packing",
    )
    shards = max(1, -(-rows.count() // SHARD_DOCS))
    shard = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(shards)).cast("long")
    full = F.expr(f"n_tokens div {capacity}")
    rest = F.col("n_tokens") % capacity
    whole = (
        rows.where(full > 0)
        .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), full - 1)))
        .select(
            (-1 - F.monotonically_increasing_id()).alias("bin_id"), F.lit(0).cast("long").alias("offset"), "doc_id",
            (F.col("piece") * capacity).alias("start"), F.lit(capacity).cast("long").alias("n_tokens"), "source", "cluster",
        )
    )
    tails = rows.where(rest > 0).select(
        shard.alias("shard"), "doc_id", (full * capacity).alias("start"), rest.alias("n_tokens"), "source", "cluster"
    )
    packed = (
        tails.repartition("shard")
        .sortWithinPartitions("shard", F.desc("n_tokens"), "doc_id", "source", "cluster")
        .mapInArrow(
            _pack(capacity, per_source),
            "bin_id long, offset long, doc_id long, start long, n_tokens long, source string, cluster long",
        )
    )
    return packed.union(whole)
