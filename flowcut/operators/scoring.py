"""Scoring answers to blocks against the paired ground truth.

A model's answer to a block is a JSON object shaped like the block's truth:
flow id -> ``{"proto": ..., "cat": ...}``.  Truth objects may repeat an id, so
entries pair up by id and occurrence (the k-th entry with an id in the
answer answers the k-th flow with that id in the truth).  An answer text that
is not one JSON object answers nothing in its block, and an entry that is not an
object, or lacks a field, answers nothing there.  Labels compare as exact text.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("proto", T.StringType()),
        T.StructField("cat", T.StringType()),
    ]
)


def _entries(text):
    if text is None:
        return None
    try:
        # Objects become tuples of pairs, which tells them from arrays.
        pairs = json.loads(text, object_pairs_hook=tuple)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, tuple):
        return None
    out = []
    for key, value in pairs:
        value = dict(value) if isinstance(value, tuple) else {}
        proto, cat = value.get("proto"), value.get("cat")
        out.append(
            {"id": key, "proto": proto if isinstance(proto, str) else None, "cat": cat if isinstance(cat, str) else None}
        )
    return out


@F.pandas_udf(T.ArrayType(ENTRY))
def object_entries(texts: pd.Series) -> pd.Series:
    """Entries of a JSON object in text order, repeated keys kept (NULL when it does not parse)."""
    return texts.map(_entries)


def _numbered(blocks: DataFrame, text_col: str, prefix: str) -> DataFrame:
    exploded = blocks.select(
        "capture", "block_id", F.posexplode(object_entries(F.col(text_col))).alias("pos", "entry")
    ).select("capture", "block_id", "pos", F.col("entry.id").alias("id"),
             F.col("entry.proto").alias(f"{prefix}_proto"), F.col("entry.cat").alias(f"{prefix}_cat"))
    nth = Window.partitionBy("capture", "block_id", "id").orderBy("pos")
    return exploded.withColumn("occurrence", F.row_number().over(nth)).drop("pos")


def score_answers(truth_blocks: DataFrame, answer_blocks: DataFrame) -> DataFrame:
    """Per capture and true label pair: flows, answered flows, correct protocols and categories.

    ``truth_blocks`` has ``capture``, ``block_id``, ``truth_json``;
    ``answer_blocks`` has ``capture``, ``block_id``, ``answer_json``.
    """
    truth = _numbered(truth_blocks, "truth_json", "true")
    answers = _numbered(answer_blocks, "answer_json", "answer")
    paired = truth.join(answers, ["capture", "block_id", "id", "occurrence"], "left")
    answered = F.col("answer_proto").isNotNull() | F.col("answer_cat").isNotNull()
    return (
        paired.groupBy("capture", F.col("true_proto").alias("proto"), F.col("true_cat").alias("cat"))
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count_if(answered).alias("answered"),
            F.count_if(F.coalesce(F.col("answer_proto") == F.col("true_proto"), F.lit(False))).alias("proto_correct"),
            F.count_if(F.coalesce(F.col("answer_cat") == F.col("true_cat"), F.lit(False))).alias("cat_correct"),
        )
        .withColumn("proto_accuracy", F.col("proto_correct") / F.col("flows"))
        .withColumn("cat_accuracy", F.col("cat_correct") / F.col("flows"))
    )


@F.pandas_udf(T.LongType())
def unanswered_flows(truths: pd.Series, answers: pd.Series) -> pd.Series:
    """Flows of each block whose entry in the answer lacks a text for either label; NULL if the answer is unusable."""

    def count(truth, answer):
        entries = _entries(answer)
        if entries is None:
            return None
        given = {}
        for entry in entries:
            given.setdefault(entry["id"], []).append(entry["proto"] is not None and entry["cat"] is not None)
        seen, missing = {}, 0
        for entry in _entries(truth):
            nth = seen.get(entry["id"], 0)
            seen[entry["id"]] = nth + 1
            answered = given.get(entry["id"], [])
            missing += not (nth < len(answered) and answered[nth])
        return missing

    return pd.Series([count(*pair) for pair in zip(truths, answers)], dtype="Int64")


def failed_blocks(blocks: DataFrame, answer_blocks: DataFrame) -> DataFrame:
    """Blocks with at least one flow that has no answer, with ``reason``, ``flow_count``, ``unanswered`` and ``input_json``.

    ``reason`` is ``missing`` (never asked, or no text came back), ``unusable`` (the text
    is not one JSON object) or ``incomplete``.  Wrong labels are answers.  Of several
    answers to a block, the greatest text counts.
    """
    answers = answer_blocks.groupBy("capture", "block_id").agg(F.max("answer_json").alias("answer_json"))
    asked = blocks.join(answers, ["capture", "block_id"], "left").withColumn(
        "lacking", unanswered_flows(F.col("truth_json"), F.col("answer_json"))
    )
    reason = F.when(F.col("answer_json").isNull(), "missing").when(F.col("lacking").isNull(), "unusable").otherwise("incomplete")
    return asked.select(
        "capture", "block_id", reason.alias("reason"), "flow_count", F.coalesce("lacking", "flow_count").alias("unanswered"), "input_json"
    ).where("unanswered > 0")
