"""Prepare training batches from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last only filter rows, preserving their values and all input columns
regardless of column names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ratecast.llm.decontamination import drop_contaminated
from ratecast.llm.frames import materialize
from ratecast.llm.language import fit_dictionaries, identify_language
from ratecast.llm.near_duplicates import drop_near_duplicates
from ratecast.llm.packing import pack_batches
from ratecast.llm.tables import load_corpus_table
from ratecast.llm.tokens import count_tokens
from ratecast.llm.toxicity import fit_to_flags, grade_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labels and drop documents with toxicity probability above 0.5. Keep null texts."""
    model = fit_to_flags(docs, load_corpus_table(spark, sf_dir, "labels"))
    return (
        grade_toxicity(_wrap_rows_in_struct(docs), model)
        .where(~col("toxic"))
        .select("row.*")
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no clear best match among the language dictionaries, no letters, or null text."""
    return (
        identify_language(_wrap_rows_in_struct(docs), fit_dictionaries(docs))
        .where(~col("rejected"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle similarity), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into batches of similar length."""
    return pack_batches(count_tokens(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unclear_language),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_overlap),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage for the next stage to read."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside ``text`` so columns added by an operator cannot overwrite input columns."""
    return docs.select(struct("*").alias("row"), "text")
