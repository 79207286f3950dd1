"""Predefined corpus queries with the signature ``query(spark, data_dir)``. Each processes its full input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from ratecast.llm.decontamination import find_contamination
from ratecast.llm.language import fit_dictionaries, identify_language
from ratecast.llm.licenses import scan_licenses
from ratecast.llm.main_text import extract_main_text
from ratecast.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ratecast.llm.packing import pack_batches
from ratecast.llm.tables import load_corpus_table
from ratecast.llm.tokens import count_tokens
from ratecast.llm.toxicity import fit_to_flags, grade_toxicity

TOKEN_LIMIT = 512


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions_df = identify_language(
        documents, fit_dictionaries(documents.where(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(load_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and report the most restrictive one."""
    licenses_df = scan_licenses(load_corpus_table(spark, data_dir, "documents"))
    return licenses_df.select("doc_id", "license", "terms", "licenses", "sentence_ids")


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long document, to a training batch and slot by BPE token count."""
    return pack_batches(count_tokens(load_corpus_table(spark, data_dir, "documents")))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and severity with a model trained on the labelled documents."""
    documents = load_corpus_table(spark, data_dir, "documents")
    predictions_df = grade_toxicity(
        documents, fit_to_flags(documents, load_corpus_table(spark, data_dir, "labels"))
    )
    return predictions_df.select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "severity_grade"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and hash the ids of the matched items."""
    documents, benchmark = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and BPE tokens, and flag documents that exceed ``TOKEN_LIMIT``."""
    return count_tokens(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on three-word shingles."""
    return group_near_duplicates(
        load_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )
