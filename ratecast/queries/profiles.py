"""Queries that profile the rate history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import profiling
from ratecast.sources.tables import load_table
from ratecast.spec import QUOTES, RATE_COLUMNS


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each rate over the full history."""
    return profiling.describe(_load_quotes(spark, data_dir))


def describe_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each rate, grouped by series."""
    return profiling.describe(_load_quotes(spark, data_dir), QUOTES.keys)


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-pass statistics for each rate, with approximate quartiles and distinct counts."""
    return profiling.describe_approx(_load_quotes(spark, data_dir))


def distinct_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct weekdays and the number of days on which each series has a complete quote."""
    return profiling.distinct_weekdays(
        _load_quotes(spark, data_dir), QUOTES.keys, "quoted_at", RATE_COLUMNS
    )


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rate_history")
