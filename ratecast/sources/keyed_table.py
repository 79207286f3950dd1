"""Upserts on plain Parquet, for deployments without a table format that supports ``MERGE``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from ratecast.errors import RatecastError
from ratecast.operators.ordering import get_last_rows
from ratecast.session import broadcast_if_small
from ratecast.sources import folders
from ratecast.sources.partitions import Partitioning

MAX_PARTS = 8

# Each Spark bitmap takes 4 KB and covers up to 32,768 rows of one file.
BROADCAST_BITMAPS = 30_000

# Period expressions that split a long series across partitions.
BY_YEAR = "year(quoted_at)"
BY_POSITION = "pos div 1000000"

_DELETED = "_deleted"


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    The table consists of a base part and a few delta parts, which take precedence on read. A part becomes visible
    once it is committed to the journal, so changes are atomic and an interrupted write cannot corrupt the table.
    Every part is partitioned by a hash bucket of the first key and by ``period``, an SQL expression over the keys.

    Set ``wide`` when rows are expensive to shuffle. Upserts then skip rebalancing, so callers should partition their
    input with ``placement``, and ``read`` deduplicates on the key columns before reading the other columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        period: str = "0",
        buckets: int | None = None,
        wide: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._journal = folders.Journal(spark, f"{path}/journal")
        self._partitioning = Partitioning(spark, path, self.keys[0], period, buckets)
        self._wide = wide
        self.placement = self._partitioning.placement

    def exists(self) -> bool:
        return self._journal.last_number() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the upsert for this micro-batch has already been committed."""
        last_batch_id = self._journal.latest().get("batch_id")
        return last_batch_id is not None and last_batch_id >= batch_id

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        parts = self._parts()
        return (
            self._current_in_place(parts)
            if self._wide and len(parts) > 1
            else self._current(parts)
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``rows``, scanning only the matching partitions."""
        lookup_keys = rows.select(*self.keys).distinct()
        parts = self._parts(self._partitioning.of_rows(rows))
        return self._current(
            [part.join(lookup_keys, self.keys, "left_semi") for part in parts]
        )

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """Return the current rows of every bucket that the first key column of ``rows`` hashes to."""
        return self._current(self._parts(self._partitioning.of_keys(rows)))

    def stored_keys(self, rows: DataFrame | None = None) -> DataFrame:
        """Return the keys of all parts, including superseded ones, as a cheap superset of the current keys.

        If ``rows`` is given, scan only the buckets that its first key column hashes to.
        """
        parts = self._parts(None if rows is None else self._partitioning.of_keys(rows))
        return reduce(DataFrame.union, parts).select(*self.keys)

    def upsert(
        self,
        rows: DataFrame,
        delete_where: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows`` by key. Rows that match ``delete_where`` delete their keys instead."""
        state = self._journal.latest()
        changes = rows.withColumn(
            _DELETED, lit(False) if delete_where is None else delete_where
        )
        if not state:
            state = {"schema": changes.schema.jsonValue(), "parts": []}
            changes = changes.where(~col(_DELETED))
        state["parts"].append(self._write_part(changes, rebalance=not self._wide))
        self._journal.append(
            state if batch_id is None else state | {"batch_id": batch_id}
        )
        if len(state["parts"]) > MAX_PARTS:
            self.compact()

    def compact(self) -> None:
        """Merge the delta parts into one. The base is rewritten only once the deltas reach half its size."""
        state = self._journal.latest()
        base, *changes = state["parts"]
        if not changes:
            return
        base_size, *sizes = (
            folders.size_in_bytes(self.spark, self._part_path(part))
            for part in state["parts"]
        )
        if 2 * sum(sizes) >= base_size:
            parts = [self._write_part(self.read().withColumn(_DELETED, lit(False)))]
        else:
            parts = [base, self._write_part(self._latest(self._parts()[1:]))]
        self._journal.append(state | {"parts": parts})

    def unused_folders(self) -> list[str]:
        """List unreferenced part directories, which a retention job can delete while no writer is active."""
        stored = folders.list_dir(self.spark, f"{self.path}/parts")
        return [
            self._part_path(part)
            for part in sorted(
                set(stored) - set(self._journal.latest().get("parts", ()))
            )
        ]

    def _current(self, parts: Sequence[DataFrame]) -> DataFrame:
        rows, *changes = parts
        if changes:
            changed_keys = reduce(DataFrame.union, changes).select(*self.keys)
            rows = self._latest(changes).unionByName(
                rows.join(changed_keys, self.keys, "left_anti")
            )
        return rows.where(~col(_DELETED)).drop(_DELETED)

    def _current_in_place(self, parts: Sequence[DataFrame]) -> DataFrame:
        """Like ``_current``, but shuffle only the keys and filter out superseded rows with deletion bitmaps."""
        position = {
            "_file": xxhash64("_metadata.file_path"),
            "_stretch": bitmap_bucket_number(col("_metadata.row_index") + 1),
            "_bit": bitmap_bit_position(col("_metadata.row_index") + 1),
        }
        *older_parts, latest = (
            part.withColumns({**position, "_part": lit(i)})
            for i, part in enumerate(parts)
        )
        older = reduce(DataFrame.union, older_parts)
        versions = older.union(latest).withColumn(
            "_last", F.max("_part").over(Window.partitionBy(*self.keys))
        )
        superseded = versions.where("_part < _last").groupBy("_file", "_stretch")
        bitmaps = broadcast_if_small(
            superseded.agg(bitmap_construct_agg("_bit").alias("_bitmap")),
            BROADCAST_BITMAPS,
        )
        is_stale = expr(
            "getbit(int(conv(hex(substring(_bitmap, _bit div 8 + 1, 1)), 16, 10)), _bit % 8) <=> 1"
        )
        rows = (
            older.join(bitmaps, ["_file", "_stretch"], "left")
            .where(~is_stale)
            .drop("_bitmap")
            .unionByName(latest)
        )
        return rows.where(~col(_DELETED)).drop(_DELETED, "_part", *position)

    def _latest(self, changes: Sequence[DataFrame]) -> DataFrame:
        """Deduplicate the parts by key, keeping the row from the most recent part."""
        if len(changes) == 1:
            return changes[0]
        versions = reduce(
            DataFrame.union,
            (part.withColumn("_part", lit(i)) for i, part in enumerate(changes)),
        )
        return get_last_rows(versions, self.keys, ["_part"]).drop("_part", "recency")

    def _parts(self, partition_filter: Column | None = None) -> list[DataFrame]:
        state = self._journal.latest()
        if not state:
            raise RatecastError(f"nothing has been written to {self.path} yet")
        schema = StructType.fromJson(state["schema"])
        return [
            self._partitioning.read(self._part_path(part), schema, partition_filter)
            for part in state["parts"]
        ]

    def _write_part(self, rows: DataFrame, rebalance: bool = True) -> str:
        part = uuid.uuid4().hex
        self._partitioning.write(rows, self._part_path(part), self.keys, rebalance)
        return part

    def _part_path(self, part: str) -> str:
        return f"{self.path}/parts/{part}"
