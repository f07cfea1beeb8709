"""The training-data queries over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcut.llm.archives import archived_records, read_chunks, write_archives
from flowcut.llm.exact_copies import exact_copy_groups
from flowcut.llm.interpolation import score_texts
from flowcut.llm.language import identify_languages
from flowcut.llm.main_text import extract_main_text
from flowcut.llm.middle_fill import fill_in_middle, restored_text
from flowcut.llm.mixing import mix_documents
from flowcut.llm.near_copies import near_copy_groups
from flowcut.llm.near_vectors import near_vector_groups
from flowcut.llm.outliers import judge_documents
from flowcut.llm.packing import pack_documents
from flowcut.llm.token_alignment import aligned_texts
from flowcut.llm.token_files import read_token_files, write_token_files
from flowcut.plans.tables import table
from flowcut.session import scratch_path

#: Closes each document in token files.
END_ID = 2
#: Sources by domain; a source that is not named belongs to ``curated``.
DOMAINS = {"src0": "crawl"}
WEIGHTS = {"domain": {"crawl": 0.3, "curated": 0.7}, "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}}


def fold(folds: int) -> Column:
    """The fold of a document, from 0: a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixture(docs: DataFrame, max_epochs: int) -> DataFrame:
    """Documents chosen for the target mixture of domains, languages and sources; a token is a word or an end."""
    domain = F.lit("curated")
    for source, name in DOMAINS.items():
        domain = F.when(F.col("source") == source, name).otherwise(domain)
    rows = docs.select("doc_id", domain.alias("domain"), "lang", "source", (word_count() + 1).alias("n_tokens"))
    return mix_documents(rows, ["domain", "lang", "source"], WEIGHTS, max_epochs=max_epochs)


def packed(docs: DataFrame, near_copies: bool = False) -> DataFrame:
    """Documents packed into training sequences; exact copies, or also ``near_copies``, never share one."""
    cluster = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    items = docs.select("doc_id", (word_count() + 1).alias("n_tokens"), "source", cluster.alias("cluster"))
    if near_copies:
        # Texts without words are in no group of near copies, but are copies of each other.
        group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(-1)
        groups = near_copy_groups(docs, percent=80).groupBy("doc_id").agg(F.min(group).alias("cluster"))
        items = items.drop("cluster").join(groups, "doc_id", "left")
    return pack_documents(items)


def token_files_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and report what the files hold."""
    folder = scratch_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(table(spark, data_dir, "documents"), folder, tokenizer, END_ID), folder)


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices, adverts, forms and comments."""
    return extract_main_text(table(spark, data_dir, "pages"))


def near_vectors_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings, at a cosine of 0.9."""
    return near_vector_groups(table(spark, data_dir, "embeddings"))


def mixture_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, by epoch, that fill the target mixture of domains, languages and sources."""
    return mixture(table(spark, data_dir, "documents"), max_epochs=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of four fifths of them."""
    return score_texts(table(spark, data_dir, "documents"), fold(5) == 1)


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models of the labelled documents outside fold 0."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold(5) == 0)
    return identify_languages(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether quality rules and outlier distances keep it."""
    return judge_documents(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report each record as read back."""
    folder = scratch_path(spark, "archives")
    return archived_records(read_chunks(write_archives(table(spark, data_dir, "pages"), folder), folder))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; near copies never share one."""
    return packed(table(spark, data_dir, "documents"), near_copies=True)


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups among all documents, at 85 % of shared five-word shingles."""
    return near_copy_groups(table(spark, data_dir, "documents"))


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that differ only in white space; half of them come as a second load."""
    return exact_copy_groups(table(spark, data_dir, "documents"), load=fold(2), loads=2)


def middles_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for filling in the middle: digests of each output and of the text rebuilt from it."""
    moved = fill_in_middle(table(spark, data_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def aligned_tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and links between the tokens that two tokenizers give every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return aligned_texts(table(spark, data_dir, "documents"), *files)[0]
