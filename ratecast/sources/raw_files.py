"""List and read raw files on executors, regardless of file name or size.

Spark's file sources skip empty files and files whose names begin with a dot or an underscore, strip
byte-order marks, and limit a row to 2 GB. This module opens files through PyArrow instead, which supports
mounted file systems, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.errors import RatecastError
from ratecast.session import get_parallelism, pin
from ratecast.sources import folders

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1024 * 1024

_BATCH_BYTES = 8 * 1024 * 1024
# Hadoop creates a .crc checksum file next to each local file it writes.
_CHECKSUM_FILE = r"(^|/)\.[^/]+\.crc\z"


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a Hadoop-style URI, in which special characters are unescaped."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@") if ":/" in uri else uri
    )


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Yield a stream to a temp file that is renamed on success, so failed or retried tasks publish no partial file."""
    filesystem, path = resolve_uri(uri)
    parent_dir, _, name = path.rpartition("/")
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition of file records, emitting the results in Arrow batches of bounded size."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += 1024 + sum(
                len(value) for value in row.values() if isinstance(value, bytes)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list files with their ``file_path`` relative to ``input_dir``, ``length`` and ``modified`` time.

    Subdirectories are listed in parallel. The result is materialized, so it does not change as more files land.
    """
    if not folders.exists(spark, input_dir):
        raise RatecastError(f"there is no folder {input_dir}")
    root_uri = folders.qualify_path(spark, input_dir)

    def make_lister(recursive: bool) -> Callable[[Iterable[dict]], Iterator[dict]]:
        def expand_directories(entries: Iterable[dict]) -> Iterator[dict]:
            filesystem, base_path = resolve_uri(root_uri)
            for entry in entries:
                if entry.get("length") is not None:
                    yield entry
                    continue
                path = f"{base_path}/{entry.get('file_path', '')}".rstrip("/")
                for info in filesystem.get_file_info(
                    fs.FileSelector(path, recursive=recursive)
                ):
                    yield {
                        "file_path": info.path[len(base_path) + 1 :],
                        "length": info.size,
                        "modified": info.mtime,
                    }

        return expand_directories

    schema = "file_path string, length bigint, modified timestamp"
    top_level = map_rows(
        spark.range(1, numPartitions=1), make_lister(recursive=False), schema
    )
    files = map_rows(
        top_level.repartition(spark.sparkContext.defaultParallelism),
        make_lister(recursive=True),
        schema,
    )
    return pin(
        files.where(col("length").isNotNull() & ~col("file_path").rlike(_CHECKSUM_FILE))
    )


def split_byte_ranges(files: DataFrame, split_bytes: Column) -> DataFrame:
    """Split each file into byte ranges, one row per ``start`` and ``end`` offset. An empty file yields one range."""
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), split_bytes)
    end = least(col("start") + split_bytes, "length")
    return files.withColumn("start", explode(starts)).withColumn("end", end)


def read_ranges(ranges: DataFrame, input_dir: str, terminators: bytes) -> DataFrame:
    """Add ``content`` with the complete lines that start in each range. Any byte in ``terminators`` ends a line."""
    root_uri = folders.qualify_path(ranges.sparkSession, input_dir)
    eol_pattern = re.compile(b"[%s]" % terminators)

    def find_line_start(file: BinaryIO, offset: int, length: int) -> int:
        while 0 < offset < length:
            if match := eol_pattern.search(file.read_at(BUFFER_BYTES, offset - 1)):
                return min(offset + match.start(), length)
            offset += BUFFER_BYTES
        return min(offset, length)

    def read_partition(splits: Iterable[dict]) -> Iterator[dict]:
        filesystem, base_path = resolve_uri(root_uri)
        for split in splits:
            with filesystem.open_input_file(
                f"{base_path}/{split['file_path']}"
            ) as file:
                start, end = (
                    find_line_start(file, split[bound], split["length"])
                    for bound in ("start", "end")
                )
                yield {**split, "content": file.read_at(end - start, start)}

    # Each row is tiny but expands to megabytes, so set the partition count explicitly to prevent AQE coalescing.
    repartitioned = ranges.repartition(
        get_parallelism(ranges.sparkSession), "file_path", "start"
    )
    return map_rows(
        repartitioned,
        read_partition,
        f"{ranges.schema.toNullable().toDDL()}, content binary",
    )
