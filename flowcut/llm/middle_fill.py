"""Texts rearranged for training a model to fill in the middle.

A text is cut into units (a run of ASCII letters, or one other character).  Two cuts
drawn from the document's id part it into prefix, middle and suffix, which are joined
again with the middle last, so that a model that reads from left to right learns to
write what lies between two given parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One unit, over UTF-8 bytes: letters, another ASCII character, or a longer character.
UNIT = rb"[A-Za-z]+|[\x00-@\[-`{-\x7F]|[\xC0-\xFF][\x80-\xBF]*"
#: Ends a unit; UTF-8 never has this byte.
END = b"\xff"
#: Texts are cut together up to this many bytes, since units take several times the room of a text.
SLICE_BYTES = 4 << 20


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with at most ``SLICE_BYTES`` of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
    start = 0
    while start < batch.num_rows:
        end = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _joined(values: pa.Array, role: np.ndarray, wanted: int, counts: np.ndarray) -> pa.Array:
    """The units with a role as one string per text; ``counts`` has their number per text."""
    offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
    lists = pa.ListArray.from_arrays(offsets, values.filter(pa.array(role == wanted)))
    return pc.binary_join(lists, b"").cast(pa.string())


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in _slices(whole)):
        text = batch.column("text").cast(pa.string())
        units = pc.split_pattern(pc.replace_substring_regex(text.cast(pa.binary()), UNIT, b"\\0" + END), END)
        # What follows the last end of a unit is empty and goes with the suffix.
        lengths = pc.list_value_length(units).to_numpy().astype(np.int64)
        count = lengths - 1
        values, parents = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
        ordinals = np.arange(len(parents)) - (np.cumsum(lengths) - lengths)[parents]
        cuts = np.stack([batch.column(name).to_numpy() % (count + 1) for name in ("draw_1", "draw_2")])
        low, high = cuts.min(axis=0), cuts.max(axis=0)
        role = (ordinals >= low[parents]).astype(np.int8) + (ordinals >= high[parents])
        prefix = _joined(values, role, 0, low)
        middle = _joined(values, role, 1, high - low)
        suffix = _joined(values, role, 2, lengths - high)
        form = batch.column("form")
        output = pc.case_when(
            pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")),
            pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
            pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
            text,
        )
        plain = pc.equal(form, "plain")
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(count), form,
                *[pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)], output,
            ],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(docs: DataFrame, seed: str = "1", moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange ``moved_percent`` % of the texts, ``suffix_first_percent`` % of these with the suffix first.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Draws
    depend on ``seed`` and the id alone, so later runs agree.

    Returns one row per row: ``doc_id``, ``n`` (units), ``form`` (``psm``, ``spm`` for
    suffix first, or ``plain``), ``prefix_chars`` and ``middle_chars`` (code points, NULL
    if plain) and ``output``.  An empty or NULL text, and one that holds a marker itself,
    stays as it is.  Repeated rows give equal rows, and an empty table gives none.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k + 1}") for k in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = [F.contains(F.col("text"), F.lit(marker)) for marker in (PREFIX, SUFFIX, MIDDLE)]
    stays = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("draw_3") % 100 >= moved_percent)
    form = F.when(stays, "plain").when(F.col("draw_4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    return (
        docs.select(F.col("doc_id").cast("long"), text.alias("text"), digest.alias("_digest"))
        .select("doc_id", "text", *draws)
        .select("doc_id", "text", "draw_1", "draw_2", form.alias("form"))
        .mapInArrow(_rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    parts = F.split(output, "<[PSM]>", -1)
    first, second = parts[1], parts[2]
    return (
        F.when(form == "psm", F.concat(first, parts[3], second)).when(form == "spm", F.concat(second, parts[3], first)).otherwise(output)
    )
