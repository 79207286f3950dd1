"""Directory partitioning by series bucket and period, so incremental jobs can prune unaffected partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from ratecast.sources import folders
from ratecast.sources.tables import write_table

STORAGE_BUCKETS = "spark.ratecast.storageBuckets"
DEFAULT_STORAGE_BUCKETS = 8

BUCKET, PERIOD = "key_bucket", "key_period"


class Partitioning:
    """Partition layout of the data under ``path``: by a hash of ``key``, then by the SQL expression ``period``.

    The bucket count defaults to the ``STORAGE_BUCKETS`` setting. It is persisted in a marker file on first use and
    never changes afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        period: str = "0",
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.key = key
        self._period = period
        self._marker = f"{path}/_buckets.json"
        self._wanted = buckets or int(
            spark.conf.get(STORAGE_BUCKETS, str(DEFAULT_STORAGE_BUCKETS))
        )

    @cached_property
    def buckets(self) -> int:
        if not folders.exists(self.spark, self._marker):
            folders.write_marker(self.spark, self._marker, self._wanted)
        return folders.read_marker(self.spark, self._marker)

    @cached_property
    def bucket(self) -> Column:
        return self._hashed_into(self.buckets)

    def placement(self, min_tasks: int) -> tuple[int, Column]:
        """Return a task count and a partition ID expression such that each task holds keys from a single bucket."""
        num_tasks = self.buckets * max(math.ceil(min_tasks / self.buckets), 1)
        return num_tasks, self._hashed_into(num_tasks).cast("int")

    def write(
        self,
        rows: DataFrame,
        path: str,
        order_by: Sequence[str],
        rebalance: bool = True,
    ) -> None:
        """Overwrite ``path`` with sorted files. Rebalancing splits a skewed partition across several tasks.

        Rows already partitioned by ``placement`` do not need rebalancing.
        """
        bucketed = rows.withColumns(
            {BUCKET: self.bucket, PERIOD: expr(self._period).cast("bigint")}
        )
        clustered = (
            bucketed.hint("rebalance", BUCKET, PERIOD) if rebalance else bucketed
        )
        write_table(
            clustered.sortWithinPartitions(BUCKET, PERIOD, *order_by),
            path,
            (BUCKET, PERIOD),
            "zstd",
        )

    def read(
        self, path: str, schema: StructType, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the data at ``path``, optionally pruning partitions with ``partition_filter``."""
        stored_schema = StructType(
            [*schema, StructField(BUCKET, LongType()), StructField(PERIOD, LongType())]
        )
        rows = self.spark.read.schema(stored_schema).parquet(path)
        return (
            rows if partition_filter is None else rows.where(partition_filter)
        ).select(*schema.names)

    def of_keys(self, rows: DataFrame) -> Column:
        """Build a partition filter for the buckets of the keys in ``rows``, across all periods."""
        return col(BUCKET).isin(
            [bucket for (bucket,) in rows.select(self.bucket).distinct().collect()]
        )

    def of_rows(self, rows: DataFrame) -> Column:
        """Build a filter for the partitions that ``rows`` belong to. Only one value per partition is collected."""
        partitions = (
            rows.select(concat_ws("/", self.bucket, expr(self._period)))
            .distinct()
            .collect()
        )
        return concat_ws("/", BUCKET, PERIOD).isin([name for (name,) in partitions])

    def _hashed_into(self, count: int) -> Column:
        # Cast the key to string so that equal int and bigint values hash to the same bucket.
        return pmod(xxhash64(col(self.key).cast("string")), lit(count))
