"""Queries that read, audit and clean supplier files and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from ratecast.functions.dates import weekday_columns
from ratecast.operators import cleaning, files
from ratecast.operators.columns import drop_missing_measures
from ratecast.plans import preprocess
from ratecast.session import new_work_dir
from ratecast.sources.csv_files import write_csv
from ratecast.sources.tables import load_table
from ratecast.spec import RATE_COLUMNS


def preprocess_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed series table from landed files: parse and number the rows, and add calendar columns."""
    processed_df = preprocess.clean_files(
        _load_rate_files(spark, data_dir), new_work_dir(spark, "clean-files")
    )
    return processed_df.select(*cleaning.PROCESSED_COLUMNS)


def detect_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each landed file's encoding from its full contents."""
    return files.detect_encoding(_load_rate_files(spark, data_dir))


def parse_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the landed files into string fields, and attach the file's header."""
    lines_df = files.read_lines(_load_rate_files(spark, data_dir))
    return lines_df.select(
        "file_path", "line_no", "series_id", "column_names", "fields"
    )


def read_files_lossy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply lossy UTF-8 decoding to files that are not valid UTF-8, and report the data loss per line."""
    return files.read_lossy(_load_rate_files(spark, data_dir))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's three rate columns are resolved: by name, by position, by unpacking, or not at all."""
    return files.conform_columns(_load_rate_files(spark, data_dir)).selectExpr(
        "file_path",
        "layout",
        "indexes[0] AS usd_index",
        "indexes[1] AS eur_index",
        "indexes[2] AS gbp_index",
        "size(column_names) AS n_columns",
        "bigint(size(lines)) AS data_lines",
    )


def audit_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for each series' usable files through cleaning, feature generation and splitting."""
    return cleaning.row_audit(
        preprocess.data_lines(cleaning.check_files(_load_rate_files(spark, data_dir)))
    )


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each supplier row's rates as numbers, and count its missing and malformed values."""
    parsed_df = cleaning.parse_rates(_load_raw_rates(spark, data_dir))
    return parsed_df.select(
        "row_id", "series_id", *RATE_COLUMNS, "n_missing", "n_garbled"
    )


def preprocess_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed series table from supplier rows, preserving their other columns."""
    return preprocess.clean_rows(
        _load_raw_rates(spark, data_dir), new_work_dir(spark, "clean-rows")
    )


def preprocess_with_real_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean supplier rows and order them by their source dates instead of the synthetic calendar."""
    return preprocess.clean_dated_rows(
        _load_raw_rates(spark, data_dir), new_work_dir(spark, "dated-rows")
    )


def quarantine_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier rows rejected by cleaning, with the rejection reason and the invalid columns."""
    return preprocess.quarantine_rows(
        _load_raw_rates(spark, data_dir), new_work_dir(spark, "quarantine")
    )


def strict_parse_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series for malformed rates, and report the offending value for each series that fails."""
    return preprocess.clean_passing_series(
        _load_raw_rates(spark, data_dir), new_work_dir(spark, "strict")
    )


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' row counts through cleaning, feature generation and splitting."""
    return cleaning.row_audit(cleaning.check_rows(_load_raw_rates(spark, data_dir)))


def calendar_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' cleaned rows by weekend flag and by hour bucket."""
    return preprocess.calendar_counts(
        cleaning.clean_rows(_load_raw_rates(spark, data_dir))
    )


def processed_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete quotes as processed CSV files and read them back as a downstream job would."""
    complete_df = drop_missing_measures(
        load_table(spark, data_dir, "rate_history"), RATE_COLUMNS
    )
    dated_df = complete_df.select(
        "quote_id", "series_id", *RATE_COLUMNS, to_date("quoted_at").alias("date")
    )
    return write_csv(
        dated_df.withColumns(weekday_columns("date")),
        new_work_dir(spark, "processed-csv"),
    )


def _load_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rate_files")


def _load_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_rates")
