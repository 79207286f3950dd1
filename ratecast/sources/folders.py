"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON file to a new path, so readers never see a partial write."""
    parent, _, name = path.rpartition("/")
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class Journal:
    """A commit log of numbered JSON entries in a directory, each written after the data it describes.

    Data without an entry is uncommitted and is never read, so an interrupted job can be safely rerun.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._last: int | None = None

    def numbers(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in list_dir(self.spark, self.path))
        return sorted(int(stem) for stem in stems if stem.removeprefix("-").isdigit())

    def next_number(self) -> int:
        last = self.last_number()
        return 0 if last is None else last + 1

    def last_number(self) -> int | None:
        """Return the latest entry number. Once it is cached, probe for later entries instead of listing again."""
        if self._last is None:
            self._last = max(self.numbers(), default=None)
        while self._last is not None and self._last + 1 in self:
            self._last += 1
        return self._last

    def append(self, content: Any, number: int | None = None) -> int:
        """Append an entry and return its number. ``number`` must be unused and defaults to the next in sequence."""
        number = self.next_number() if number is None else number
        write_marker(self.spark, self._entry(number), content)
        self._last = None if self._last is None else max(self._last, number)
        return number

    def latest(self) -> dict:
        """Return the content of the latest entry, or an empty dict if there are no entries."""
        last = self.last_number()
        return {} if last is None else self.read(last)

    def read(self, number: int) -> Any:
        return read_marker(self.spark, self._entry(number))

    def __contains__(self, number: int) -> bool:
        return exists(self.spark, self._entry(number))

    def _entry(self, number: int) -> str:
        return f"{self.path}/{number:08d}.json"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
