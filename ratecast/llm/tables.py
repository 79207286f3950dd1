"""Required columns and loader for the standard text corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators.columns import require_columns
from ratecast.sources.tables import repartition_if_small, table_path

COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` and validate that it has the required columns."""
    path = table_path(data_dir, name)
    df = require_columns(spark.read.parquet(path), COLUMNS[name], path)
    return repartition_if_small(df, path) if name in ("documents", "pages") else df
