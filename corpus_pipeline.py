"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcut.llm import queries
from flowcut.llm.language import identify_languages
from flowcut.llm.near_copies import near_copy_groups
from flowcut.llm.outliers import judge_documents
from flowcut.plans.tables import table
from flowcut.session import materialize, prepare


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` becomes the language found in the text.

    A NULL or empty text has no language and is dropped.  Repeated rows are judged alike.
    """
    prepare(spark)
    # Columns of the documents that are named like results come through unchanged.
    names = {name: f"_own_{name}" if name in ("lang_pred", "score", "rejected") else name for name in docs.columns}
    found = identify_languages(docs.withColumnsRenamed(names)).where("not rejected")
    return found.withColumn("lang", F.col("lang_pred")).select(*[F.col(own).alias(name) for name, own in names.items()])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or lie far from their language and source."""
    prepare(spark)
    return docs.join(judge_documents(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def one_of_each_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (80 % of shared shingles or more), and one row of it."""
    prepare(spark)
    kept = near_copy_groups(docs, percent=80).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def target_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources get their shares of tokens; those of scarce sources come twice."""
    prepare(spark)
    chosen = queries.mixture(docs, max_epochs=2).select("doc_id", "epoch").distinct().select("doc_id")
    return docs.join(chosen, "doc_id").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences: one row per piece, with its place."""
    prepare(spark)
    return queries.packed(docs)


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("MinHash near-dedup", one_of_each_copy),
    ("mixing to target weights", target_mixture),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns what the last one packed."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
