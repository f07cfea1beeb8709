"""Near copies among documents: banded MinHash candidates, sequential Bayesian tests, exact checks.

A document is the set of its distinct ``width``-word shingles (A-Z lowered).
Two documents are linked when ``100 * |A and B| >= percent * |A or B|``.

1. Documents with equal sets are one entry from here on.
2. Each entry gets ``BANDS`` keys of ``ROWS`` min-hashes.  Entries that share a
   key are candidates.  At a similarity of 0.8 a pair shares no key with a
   probability below 1e-4, and higher similarities are safer still.
3. Entries connected through shared keys form a family.  A family's texts are
   brought together once, and large families are split into pairs of chunks.
4. In a family, candidates compare signatures batch by batch.  After each batch
   the posterior of the similarity (uniform prior) drops pairs that reach the
   threshold with a probability below ``miss``.  Survivors are checked on the
   full sets.  Pairs already connected by verified links are skipped, which
   changes no group.
5. Verified links are joined into groups.

No step emits the pairs of a group: families and groups are built from at most
one link per document and key.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.llm.groups import comparison_units, connected_groups, join_labels, runs
from flowcut.llm.words import hash_windows, hash_words, words_of
from flowcut.session import materialize

BANDS, ROWS = 24, 5
BATCH, BATCHES = 32, 4
#: Documents and shingles of one chunk: what a task holds at once is twice this at most.
CHUNK_DOCS, CHUNK_SHINGLES = 2048, 4_000_000
_RANDOM = np.random.default_rng(20_240_817)
FLIPS = _RANDOM.integers(0, 2**64, BATCH * BATCHES, dtype=np.uint64)
FACTORS = _RANDOM.integers(0, 2**63, BATCH * BATCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word windows; a shorter text is one window; no words: empty."""
    hashes = hash_words(words_of(text))
    if 0 < len(hashes) < width:
        return hash_windows(hashes, len(hashes))
    return np.unique(hash_windows(hashes, width))


def min_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of the first ``count`` hash functions over a set."""
    lowest = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[None, start:start + 4096] ^ FLIPS[:count, None]
        part *= FACTORS[:count, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band, from the first ``BANDS * ROWS`` min-hashes."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in signature[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * FACTORS[0]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def least_matches(compared: int, percent: int, miss: float) -> int:
    """The fewest equal min-hashes of ``compared`` at which a pair stays a candidate.

    With a uniform prior the similarity has a Beta posterior, and the chance that
    it reaches ``t`` after ``m`` matches is the chance of at most ``m`` successes
    in ``compared + 1`` draws of probability ``t``.
    """
    t, reached = percent / 100, 0.0
    for m in range(compared + 1):
        reached += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if reached >= miss:
            return m
    return compared


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(min_hashes(shingles, BANDS * ROWS)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return sketch


def _verify(width: int, percent: int, miss: float):
    limits = [least_matches(BATCH * (k + 1), percent, miss) for k in range(BATCHES)]

    def linked(sets: list[np.ndarray], sides: np.ndarray) -> np.ndarray:
        """Label the documents of one unit: linked ones share the smallest position."""
        count = len(sets)
        labels = np.arange(count)
        signatures = np.stack([min_hashes(s, BATCH * BATCHES) for s in sets])
        bands = np.stack([band_keys(s) for s in signatures])
        sizes = np.array([len(s) for s in sets])
        known, places = np.unique(np.concatenate(sets), return_inverse=True)
        places = np.split(places, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(known), bool)
        for i in range(1, count):
            open_pairs = (labels[:i] != labels[i]) & ((sides[:i] != sides[i]) | (sides[i] < 0))
            open_pairs &= 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
            others = np.flatnonzero(open_pairs)
            others = others[(bands[others] == bands[i]).any(axis=1)]
            matches = np.zeros(len(others), int)
            for k, limit in enumerate(limits):
                part = slice(BATCH * k, BATCH * (k + 1))
                matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
                others, matches = others[matches >= limit], matches[matches >= limit]
            if not len(others):
                continue
            marked[places[i]] = True
            shared = np.array([np.count_nonzero(marked[places[j]]) for j in others])
            marked[places[i]] = False
            sure = others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]
            if len(sure):
                join_labels(labels, i, sure)
        return labels

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            ids = unit.column("id").to_numpy()
            sides = np.array([-1 if s is None else s for s in unit.column("side").to_pylist()])
            labels = linked([shingle_set(text.as_py(), width) for text in unit.column("text")], sides)
            moved = labels != np.arange(len(labels))
            if moved.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[moved], pa.int64()), pa.array(ids[labels[moved]], pa.int64())], ["a", "b"]
                )

    return verify


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 85, miss: float = 1e-4) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike, directly or through others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest ``doc_id`` reachable through links) and ``kept``
    (``doc_id = component_id``).  A NULL, empty or blank text has an empty set and
    links with nothing.  A text shorter than ``width`` words is one shingle.
    Repeated rows are copies of each other and get equal results.  An empty table
    gives an empty result.
    """
    sketches = materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _sketch(width), "doc_id long, n_shingles long, set_key binary, bands array<long>"
        ),
        "sketches",
    )
    entries = materialize(
        sketches.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "entries",
    )
    keys = entries.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    families = connected_groups(
        keys.join(shared, "key").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")),
        "families",
    )
    members = entries.join(families, "id").select("id", "group_id", "n_shingles")
    sizes = members.groupBy("group_id").agg(
        F.ceil(
            F.greatest(F.count(F.lit(1)) / F.lit(CHUNK_DOCS), F.sum("n_shingles") / F.lit(CHUNK_SHINGLES))
        ).alias("chunks")
    )
    units = comparison_units(members.join(sizes, "group_id"), "group_id", F.col("chunks")).select("id", "unit", "side")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    links = (
        units.join(texts, "id")
        .select("unit", "side", "id", "text")
        .repartition("unit")
        .sortWithinPartitions("unit", "id")
        .mapInArrow(_verify(width, percent, miss), "a long, b long")
    )
    groups = connected_groups(links, "near-copies")
    owners = entries.join(groups, "id", "left").select("set_key", F.coalesce("group_id", "id").alias("component_id"))
    return sketches.join(owners, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"),
    )
