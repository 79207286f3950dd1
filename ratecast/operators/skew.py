"""Detect data skew: find hot keys with too many rows for one task, so that operators split only those keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, struct, when, xxhash64

from ratecast.session import get_parallelism

# A key with at most this many rows is never split: sorting it in one task is faster than a second shuffle.
MIN_HOT_ROWS = "spark.ratecast.minHotRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# Target rows per feature computation task. Rows grow tenfold in size there, which Spark cannot estimate.
WIDE_TASK_ROWS = "spark.ratecast.wideTaskRows"
DEFAULT_WIDE_TASK_ROWS = 250_000

# Multiplier on the rows-per-task target for tasks that only sort a few columns.
NARROW_PER_WIDE = 2


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS, str(DEFAULT_MIN_HOT_ROWS)))


def get_wide_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(WIDE_TASK_ROWS, str(DEFAULT_WIDE_TASK_ROWS)))


def num_wide_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to compute features for ``row_count`` rows."""
    return math.ceil(row_count / get_wide_task_rows(spark))


def num_narrow_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort ``row_count`` rows with only a few columns."""
    return max(
        get_parallelism(spark),
        math.ceil(row_count / (NARROW_PER_WIDE * get_wide_task_rows(spark))),
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, identified by hash. Falsy if there are none.

    Hot keys affect only the execution strategy, not the result, so keys detected in a table can be reused for
    any DataFrame derived from it. ``hot_size`` counts the rows with hot keys, and ``other_size`` the rest.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    leading_values: tuple[object, ...] = ()
    other_size: int = 0
    hot_size: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        if not self:
            return lit(False)
        hash_matches = xxhash64(*self.keys).isin(*self.hashes)
        if not all(isinstance(value, int) for value in self.leading_values):
            return hash_matches
        # Unlike a hash predicate, an IN filter on ids is pushed down to the scan, which can skip files and row groups.
        leading_key = col(self.keys[0])
        return (
            leading_key.isNotNull()
            & leading_key.isin(*self.leading_values)
            & hash_matches
        )

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return df.where(self.is_hot)

    def other_rows(self, df: DataFrame) -> DataFrame:
        return df.where(~self.is_hot) if self else df

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so that downstream aggregations and windows share one shuffle."""
        return df if self else df.repartition(*self.keys)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a lookup table with one row per non-null key, without shuffling a hot key into one task.

        Only the hot-key rows of ``lookup_df`` are broadcast, one per hot key.
        """
        joined_df = self.other_rows(df).join(lookup_df, list(self.keys), how)
        if not self:
            return joined_df
        hot_lookup_df = broadcast(self.hot_rows(lookup_df))
        return joined_df.unionByName(
            self.hot_rows(df).join(hot_lookup_df, list(self.keys), how)
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str], wide: bool = False) -> HotKeys:
    """Find keys whose row count exceeds an average shuffle partition or, if ``wide``, the wide-task row target.

    There are fewer hot keys than tasks, regardless of table size. Detection reads only the key
    columns and pre-aggregates the counts before the shuffle.
    """
    spark, key_size = df.sparkSession, col("_size")
    key_sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    avg_partition_size = key_sizes_df.agg(
        F.sum(key_size) / get_parallelism(spark)
    ).scalar()
    threshold = (
        least(avg_partition_size, lit(get_wide_task_rows(spark)))
        if wide
        else avg_partition_size
    )
    hot_key = when(
        (key_size > get_min_hot_rows(spark)) & (key_size > threshold),
        struct(xxhash64(*keys), keys[0]),
    )
    key_counts = (
        key_sizes_df.withColumn("_hot_key", hot_key)
        .groupBy("_hot_key")
        .agg(F.sum(key_size))
        .collect()
    )
    values_by_hash = dict(key for key, _ in key_counts if key is not None)
    other_size = sum(count for key, count in key_counts if key is None)
    hot_size = sum(count for key, count in key_counts if key is not None)
    return HotKeys(
        tuple(keys),
        tuple(values_by_hash),
        tuple(values_by_hash.values()),
        other_size,
        hot_size,
    )
