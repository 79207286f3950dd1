"""Exactly-once sinks. Spark may replay the last micro-batch after a restart, so every write must be idempotent."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from ratecast.sources.keyed_table import KeyedTable
from ratecast.sources.partitions import BUCKET, Partitioning
from ratecast.sources.tables import write_table

# Keyword arguments for ``DataStreamWriter.trigger``. None starts a micro-batch as soon as input is available.
Trigger = Mapping[str, object] | None

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, or resume it from its checkpoint in ``output_dir``."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return (
        (writer.trigger(**trigger) if trigger else writer)
        .foreachBatch(process_batch)
        .start()
    )


def upsert_aggregates(
    agg_df: DataFrame, table: KeyedTable, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table``, writing only the groups updated by each micro-batch."""
    return for_each_batch(
        agg_df, lambda updates, _: table.upsert(updates), output_dir, trigger
    )


def append_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a micro-batch to its own partition and return the stored rows. A replay overwrites that partition."""
    return write_table(df, _batch_partition_path(path, batch_id), partition_by)


def read_batches(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by ``append_batch``, including the ``batch`` partition column."""
    return (
        spark.read.schema(_add_batch_field(schema)) if schema else spark.read
    ).parquet(path)


class SeriesLog:
    """A log of micro-batch rows, partitioned by batch and by a hash bucket of ``key``. Reads add a ``batch`` column."""

    def __init__(self, spark: SparkSession, path: str, key: str = "series_id") -> None:
        self.path = path
        self._partitioning = Partitioning(spark, path, key)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write or overwrite a micro-batch and return the stored rows.

        The rows are read back in the log's session because the micro-batch's session may have AQE disabled.
        """
        self._partitioning.write(
            df, _batch_partition_path(self.path, batch_id), [self._partitioning.key]
        )
        return self._partitioning.read(
            _batch_partition_path(self.path, batch_id), df.schema
        )

    def read(
        self, schema: StructType, partition_filter: Column | None = None
    ) -> DataFrame:
        return self._partitioning.read(
            self.path, _add_batch_field(schema), partition_filter
        )

    def read_series(self, schema: StructType, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that contain the keys in ``keys_df``."""
        return self.read(schema, self._partitioning.of_keys(keys_df))

    def read_batches_of(self, schema: StructType, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that contain the (key, ``batch``) pairs in ``keys_df``."""
        partitions = (
            keys_df.select(concat_ws("/", "batch", self._partitioning.bucket))
            .distinct()
            .collect()
        )
        return self.read(
            schema,
            concat_ws("/", "batch", BUCKET).isin([name for (name,) in partitions]),
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session already sets a provider.

    State that grows with the input would not fit in the default store, which uses the executor heap.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _add_batch_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add("batch", LongType())


def _batch_partition_path(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}"
