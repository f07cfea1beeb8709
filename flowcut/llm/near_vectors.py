"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected groups.

1. Equal vectors become one entry that knows how many copies it stands for.
2. Random hyperplanes give each entry a code of sign bits in each of several
   tables.  Two vectors at an angle ``a`` agree on a bit with probability
   ``1 - a / pi``, so the bits per code follow the number of entries (codes then
   hold about ``BUCKET`` entries) and the number of tables follows from the
   wanted recall at the threshold itself; closer pairs are found more surely.
3. Entries that share a code are compared by their exact cosine in double
   precision, in blocks.  A crowded code is split into pairs of chunks.  A pair
   is counted only in the first table in which it meets, so counts need no list
   of pairs: a block returns one row per linked entry.
4. Links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.llm.groups import comparison_units, connected_groups, join_labels, runs
from flowcut.session import materialize

BUCKET = 256
CHUNK = 2048
#: Vectors of a unit that are multiplied with those before them at once.
ROWS = 64
#: Far above the rounding error of a cosine.
ROUNDING = 1e-9


def table_shape(entries: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per code and number of tables for so many entries."""
    agree = 1 - acos(cosine) / pi
    bits = max(4, ceil(log2(max(entries, 1) / BUCKET)))
    return bits, ceil(log(1 - recall) / log(1 - agree**bits))


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, vectors = [], []
        for value in batch.column(1):
            vector = np.array(value.as_py() or [], dtype=np.float64) + 0.0  # None becomes NaN, -0.0 becomes 0.0
            good = vector.size > 0 and np.isfinite(vector).all() and vector.any()
            data = vector.tobytes() if good else None
            keys.append(xxhash.xxh3_128_digest(data) if good else None)
            vectors.append(data)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.binary()), pa.array(vectors, pa.binary())], ["vec_id", "key", "vector"]
        )


def unit_vectors(data: list[bytes]) -> np.ndarray:
    """Stored vectors of one length as rows of length 1; scaled first, so that extreme values stay finite."""
    rows = np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _codes(bits: int, tables: int):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            data = batch.column(1).to_pylist()
            out = [None] * len(data)
            for size in {len(d) for d in data}:
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size // 8, bits * tables))
                rows = [k for k, d in enumerate(data) if len(d) == size]
                signs = (unit_vectors([data[k] for k in rows]) @ planes[size] > 0).reshape(len(rows), tables, bits)
                values = signs @ (1 << np.arange(bits, dtype=np.int64)) + (size << 32)
                for k, value in zip(rows, values):
                    out[k] = value
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int64()))], ["id", "codes"])

    return codes


def _near_rows(vectors: np.ndarray, cosine: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each position whose vector may be near an earlier one, with its cosines to all earlier ones.

    Most vectors are near none, which a product of whole blocks tells at once.  It rounds
    otherwise than a product with one vector, so that one decides about cosines at the limit.
    """
    for start in range(0, len(vectors), ROWS):
        block = vectors[start : start + ROWS] @ vectors[: start + ROWS].T
        for k in np.flatnonzero(np.tril(block >= cosine - ROUNDING, start - 1).any(axis=1)):
            i = start + int(k)
            cosines = block[k, :i]
            at_limit = (np.abs(cosines - cosine) <= ROUNDING).any()
            yield i, vectors[:i] @ vectors[i] if at_limit else cosines


def _compare(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            vectors = unit_vectors(unit.column("vector").to_pylist())
            ids, copies = unit.column("id").to_numpy(), unit.column("copies").to_numpy()
            sides = np.array([-1 if s is None else s for s in unit.column("side").to_pylist()])
            table = unit.column("table")[0].as_py()
            codes = unit.column("codes").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
            count, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for i, cosines in _near_rows(vectors, cosine):
                near = np.flatnonzero((cosines >= cosine) & ((sides[:i] != sides[i]) | (sides[i] < 0)))
                near = near[~(codes[near] == codes[i]).any(axis=1)]
                if len(near):
                    count[near] += copies[i]
                    count[i] += copies[near].sum()
                    join_labels(labels, i, near)
            linked = count > 0
            if linked.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(ids[labels[linked]]), pa.array(count[linked])], ["a", "b", "links"]
                )

    return compare


def near_vector_groups(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.9999) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what links connect.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored.  Returns one row per row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest ``vec_id``
    reachable, itself included) and ``kept`` (``vec_id = component_id``).  No pair
    below the threshold is linked; a pair exactly at it is found with probability
    ``recall``.  Vectors that are NULL, empty, zero, or hold NULL or non-finite
    components link with nothing, as do vectors of different lengths.  Repeated
    rows are copies and link with each other.
    """
    rows = materialize(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
            _usable, "vec_id long, key binary, vector binary"
        ),
        "vectors",
    )
    entries = materialize(
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
        "vector-entries",
    )
    bits, tables = table_shape(entries.count(), cosine, recall)
    codes = materialize(entries.select("id", "vector").mapInArrow(_codes(bits, tables), "id long, codes array<long>"), "codes")
    places = codes.select("id", F.posexplode("codes").alias("table", "code"))
    crowded = (
        places.groupBy("table", "code")
        .agg(F.count(F.lit(1)).alias("members"))
        .where("members > 1")
        .select("table", "code", F.ceil(F.col("members") / CHUNK).alias("chunks"))
    )
    members = places.join(crowded, ["table", "code"]).withColumn("place", F.concat_ws("/", "table", "code"))
    found = materialize(
        comparison_units(members, "place", F.col("chunks"))
        .select("unit", "side", "table", "id")
        .join(entries.select("id", "copies", "vector").join(codes, "id"), "id")
        .repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(_compare(cosine), "a long, b long, links long"),
        "vector-links",
    )
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_groups(found.select("a", "b"), "vector-groups")
    owners = (
        entries.join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("group_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(owners, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
