"""Schemas of the standard input tables, and Parquet I/O for passing data between jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ratecast.operators.columns import require_columns
from ratecast.sources import folders

SCHEMAS = {
    "rate_history": (
        "quote_id bigint, series_id bigint, quoted_at timestamp_ntz,"
        " usd_rub double, eur_rub double, gbp_rub double, received_at timestamp_ntz"
    ),
    "raw_rates": (
        "row_id bigint, series_id bigint, usd_rub string, eur_rub string, gbp_rub string,"
        " date_text string, remark string"
    ),
    "rate_files": "file_path string, series_id bigint, landed_at timestamp_ntz, file_bytes binary",
    "score_requests": "request_id bigint, caller_id bigint, received_at timestamp_ntz, payload string",
    "model_bundles": (
        "bundle_id bigint, model_name string, saved_at timestamp_ntz, feature_names array<string>,"
        " scaler_means array<double>, scaler_scales array<double>, weights array<double>, intercept double"
    ),
    "model_runs": (
        "run_id bigint, training_id bigint, candidate_no int, model_name string, started_at timestamp_ntz,"
        " train_size bigint, params array<struct<param_name: string, param_value: string>>"
    ),
    "logged_scores": (
        "score_id bigint, run_id bigint, fold_no int, series_id bigint, observed_at timestamp_ntz,"
        " outcome int, score double"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, value double",
}

# Each row in these tables is a document to parse, so even a small table benefits from using all cores.
_DOCUMENT_TABLES = ("rate_files", "score_requests")
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the standard table ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), name)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data and validate that it has the columns of the standard table ``name``."""
    df = require_columns(
        spark.read.parquet(path), StructType.fromDDL(SCHEMAS[name]).names, path
    )
    return repartition_if_small(df, path) if name in _DOCUMENT_TABLES else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table too small to have one row group per core, since Parquet scans split by row group."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < num_cores
        and folders.size_in_bytes(spark, path) < num_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for double columns.

    Rates and means rarely repeat, and dictionary encoding triples their read time.
    """
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return df.write.options(
        **{f"parquet.enable.dictionary#{name}": "false" for name in double_columns}
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the stored table."""
    writer = parquet_writer(df).option("partitionOverwriteMode", "static")
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression=codec,
    )
    return _read_stored_table(df, path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    writer = parquet_writer(df).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return _read_stored_table(df, path)


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose keys are not already in the table and return the full table."""
    if folders.exists(df.sparkSession, path):
        df = df.join(_read_stored_table(df, path), list(keys), "left_anti").select(
            *df.columns
        )
    parquet_writer(df).parquet(path, mode="append")
    return _read_stored_table(df, path)


def _read_stored_table(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
