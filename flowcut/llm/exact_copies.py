"""Texts that are equal up to white space, found load by load.

Documents come in loads.  The distinct texts of a load that no earlier load has are
written once, as an immutable snapshot: its texts, and per bucket of text digests a
binary fuse filter.  The texts of a later load are first grouped among themselves.
One row for each distinct text then meets the filters of earlier snapshots, which rule
out most new texts at about nine bits a text.  Only those that pass are looked up in
the snapshot and compared with it byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcut.llm.fuse_filters import build_filter, filter_holds
from flowcut.llm.groups import runs
from flowcut.session import materialize

#: Space and the controls 9 to 13 do not count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]+"
#: Filters are built for buckets of about this many texts, 256 buckets at least.
BUCKET_TEXTS = 1 << 16
#: A text with more than this share of all rows is joined by broadcast: fewer than its inverse can have so many.
HOT_SHARE = 0.001
TEXT = ["load", "text_sha256"]


@dataclass(frozen=True)
class Snapshot:
    """The distinct texts that one load added: ``texts`` (text_sha256, squeezed) and ``filters`` (bucket, filter)."""

    load: int
    buckets: int
    texts: DataFrame
    filters: DataFrame


def squeezed(text: Column) -> Column:
    """``text`` without white space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), BLANKS, "")


def _bucketed(digests: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return digests.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(buckets)))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket in runs(batches, "bucket"):
        data = build_filter(bucket.column("key").to_numpy())
        yield pa.RecordBatch.from_pydict({"bucket": bucket.column("bucket")[:1].combine_chunks(), "filter": [data]})


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that the filter of their bucket may hold; a bucket's filter comes before its texts."""
    held, data = None, None
    for batch in batches:
        filters = batch.column("filter")
        starts = [k for k, valid in enumerate(filters.is_valid().to_pylist()) if valid]
        for start, end in zip([0, *starts], [*starts, batch.num_rows]):
            if start == end:
                continue
            if filters[start].is_valid:
                held, data = batch.column("bucket")[start], filters[start].as_py()
                start += 1
            part = batch.slice(start, end - start)
            if data is None or not part.num_rows:
                continue
            own = pc.equal(part.column("bucket"), held).to_numpy(zero_copy_only=False)
            passed = own & filter_holds(data, part.column("key").to_numpy(zero_copy_only=False))
            if passed.any():
                yield part.filter(pa.array(passed)).select(["text_sha256"])


def write_snapshot(load: int, docs: DataFrame, new: DataFrame) -> Snapshot:
    """Store the texts ``new`` (text_sha256, doc_id of a document in ``docs`` with that text) for later loads."""
    buckets = max(256, -(-new.count() // BUCKET_TEXTS))
    filters = _bucketed(new.select("text_sha256"), buckets).select("bucket", "key")
    return Snapshot(
        load,
        buckets,
        materialize(texts_of(docs, new).groupBy("text_sha256").agg(F.first("squeezed").alias("squeezed")), "snapshot-texts"),
        materialize(
            filters.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_build, "bucket long, filter binary"),
            "snapshot-filters",
        ),
    )


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_sha256`` and ``squeezed`` text of the documents named in ``wanted`` (text_sha256, doc_id)."""
    named = wanted.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"))
    texts = docs.select("doc_id", squeezed(F.col("text")).alias("squeezed")).join(named, F.col("doc_id").eqNullSafe(F.col("_id")))
    # Ids may repeat with other texts.
    return texts.where(F.sha2("squeezed", 256) == F.col("_sha256")).select(F.col("_sha256").alias("text_sha256"), "squeezed")


def find_in_snapshot(docs: DataFrame, found: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The texts in ``found`` (text_sha256, doc_id; distinct texts of ``docs``) that ``snapshot`` holds, byte for byte."""
    asked = _bucketed(found.select("text_sha256"), snapshot.buckets).withColumn("filter", F.lit(None).cast("binary"))
    passed = (
        snapshot.filters.select(F.lit(None).cast("string").alias("text_sha256"), F.lit(None).cast("long").alias("key"), "bucket", "filter")
        .unionByName(asked)
        .repartition("bucket")
        .sortWithinPartitions("bucket", F.col("filter").isNull())
        .mapInArrow(_screen, "text_sha256 string")
    )
    candidates = materialize(found.join(passed, "text_sha256").select("text_sha256", "doc_id"), "screened-texts")
    stored = snapshot.texts.select(F.col("text_sha256").alias("_sha256"), F.col("squeezed").alias("_squeezed"))
    same = (F.col("text_sha256") == F.col("_sha256")) & (F.col("squeezed") == F.col("_squeezed"))
    return texts_of(docs, candidates).join(stored, same).select("text_sha256").distinct()


def with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``groups`` (``keys``, ``copies`` and more; one row per key) to ``rows``, whatever share of them a key has."""
    limit = HOT_SHARE * rows.count()
    hot, usual = F.broadcast(groups.where(F.col("copies") > limit)), groups.where(F.col("copies") <= limit)
    rest = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(rest.join(usual, keys))


def exact_copy_groups(docs: DataFrame, load: Column | None = None, loads: int = 1) -> DataFrame:
    """Group the documents of all loads whose texts are equal once white space is deleted.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored unless
    ``load`` uses them.  ``load`` gives the load of each row, from 0 to ``loads`` - 1;
    how rows are dealt to loads does not change the result.

    Returns one row per row: ``doc_id``, ``keep_id`` (of the row that stays: the most
    code points, then the smallest id, NULL last), ``group_size`` (rows), ``kept`` and
    ``text_sha256`` (of the text without white space).  A NULL text is empty, and blank
    texts are copies of each other.  Rows that repeat an id count as rows of their own;
    if that id stays, all of them that are in its group are marked as kept.  An empty
    table gives an empty result.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), (F.lit(0) if load is None else load).cast("int").alias("load")
    )
    rows = materialize(
        docs.select(
            "doc_id", "load", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.sha2(squeezed(F.col("text")), 256).alias("text_sha256")
        ),
        "text-digests",
    )
    first = F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = materialize(rows.groupBy(*TEXT).agg(F.count(F.lit(1)).alias("copies"), first.alias("best")), "text-groups")

    snapshots: list[Snapshot] = []
    identified = []
    for number in range(loads):
        own_docs = docs.where(F.col("load") == number)
        own = groups.where(F.col("load") == number)
        texts = own.select("text_sha256", F.col("best.doc_id").alias("doc_id"))
        known = [
            find_in_snapshot(own_docs, texts, s).select("text_sha256", F.lit(s.load).alias("first_load")) for s in snapshots
        ]
        if known:
            known_texts = materialize(reduce(DataFrame.union, known), "known-texts")
            own = own.join(known_texts, "text_sha256", "left")
            texts = texts.join(known_texts, "text_sha256", "left_anti")
        else:
            own = own.withColumn("first_load", F.lit(None).cast("int"))
        identified.append(own.withColumn("first_load", F.coalesce("first_load", F.lit(number))))
        if number + 1 < loads:
            snapshots.append(write_snapshot(number, own_docs, texts))

    everywhere = materialize(reduce(DataFrame.unionByName, identified), "identified-texts")
    text = ["first_load", "text_sha256"]
    totals = everywhere.groupBy(*text).agg(F.sum("copies").alias("group_size"), F.min("best").alias("best"))
    result = everywhere.select(*TEXT, "first_load", "copies").join(totals, text)
    return with_groups(rows.select("doc_id", *TEXT), result.select(*TEXT, "copies", "group_size", F.col("best.doc_id").alias("keep_id")), TEXT).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
