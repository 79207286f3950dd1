"""Streaming version of the cleaning job. Landing files may arrive in any order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ratecast.operators import cleaning
from ratecast.operators.cleaning import SERIES
from ratecast.operators.skew import find_hot_keys
from ratecast.plans import preprocess
from ratecast.session import pin, run_concurrently
from ratecast.sources import folders
from ratecast.sources.keyed_table import BY_POSITION, KeyedTable
from ratecast.sources.landing import read_landed_files
from ratecast.sources.raw_files import list_files
from ratecast.streaming.sinks import SeriesLog, Trigger, append_batch, for_each_batch

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def processed_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/processed", [*SERIES, "pos"], BY_POSITION)


def start_cleaning(
    files: DataFrame, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain ``processed_table`` to match the batch job, and append to ``rejected_files`` and ``quarantine``.

    Each file is parsed once into the ``lines`` log, and its line counts are recorded in ``ledger``. Files are
    ordered by path, so a late-arriving file renumbers only the files that follow it in the same series.
    A series never shrinks, so every stale position is overwritten.
    """
    return _start_cleaning_query(
        files, lambda batch_df, _: batch_df, output_dir, trigger
    )


def start_cleaning_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    trigger: Trigger = None,
    **read_options,
) -> StreamingQuery:
    """Like ``start_cleaning``, but read from a landing directory, passing ``read_options`` to ``read_landed_files``.

    Spark's file source is used only to trigger micro-batches. Each batch then ingests all unprocessed files, so
    empty and hidden files, which the source skips, are picked up with the next file it detects.
    """
    file_log = SeriesLog(spark, f"{output_dir}/files", "file_path")

    def read_new_files(_: DataFrame, batch_id: int) -> DataFrame:
        files = list_files(spark, landing_dir)
        if batch_id:
            files = files.join(
                file_log.read(files.schema).where(col("batch") < batch_id),
                "file_path",
                "left_anti",
            )
        return read_landed_files(
            file_log.append(files, batch_id), landing_dir, **read_options
        )

    folders.make_dir(spark, landing_dir)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    return _start_cleaning_query(
        reader.load(landing_dir).select("path"), read_new_files, output_dir, trigger
    )


def _start_cleaning_query(
    stream: DataFrame,
    get_files: Callable[[DataFrame, int], DataFrame],
    output_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    spark = stream.sparkSession
    table = processed_table(spark, output_dir)
    line_log, ledger = (
        SeriesLog(spark, f"{output_dir}/{name}") for name in ("lines", "ledger")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        validated = line_log.append(
            cleaning.check_files(get_files(batch_df, batch_id)), batch_id
        )
        line_counts, *_ = run_concurrently(
            spark,
            [
                lambda: ledger.append(
                    cleaning.count_chunks(preprocess.data_lines(validated)), batch_id
                ),
                lambda: append_batch(
                    preprocess.rejected_files(validated),
                    f"{output_dir}/rejected_files",
                    batch_id,
                ),
                lambda: append_batch(
                    preprocess.garbled_lines(validated),
                    f"{output_dir}/quarantine",
                    batch_id,
                ),
            ],
        )
        chunks = pin(
            _reposition_chunks(
                ledger.read_series(line_counts.schema, line_counts),
                line_counts,
                batch_id,
            )
        )
        affected_lines = preprocess.data_lines(
            line_log.read_batches_of(validated.schema, chunks)
        )
        table.upsert(cleaning.clean_lines(affected_lines, chunks), batch_id=batch_id)

    return for_each_batch(stream, process_batch, output_dir, trigger)


def _reposition_chunks(
    ledger: DataFrame, new_chunks: DataFrame, batch_id: int
) -> DataFrame:
    """Return this batch's chunks and the existing chunks that sort after them, with recomputed positions."""
    affected = find_hot_keys(ledger, SERIES).join(
        ledger, new_chunks.select(*SERIES).distinct()
    )
    chunks = cleaning.order_chunks(affected).running_sums(
        {"new_so_far": (col("batch") == batch_id).cast("int")}
    )
    return chunks.where(col("new_so_far") > 0).to_frame()
