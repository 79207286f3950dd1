"""Skew-aware row numbering, bounded window functions and running sums for series of any length.

Spark sorts each window partition in a single task. That works for non-skewed series, which need only one
shuffle here. For a hot key, or a table that is a single series, the same result is computed in parallel:

1. The series is range-partitioned and sorted. Row positions are offset by the sizes of the preceding partitions.
2. It is split into blocks of consecutive positions. The boundary rows that a block needs from adjacent blocks
   are replicated into it, and the window is evaluated per block.
3. A running sum is the running sum within the block plus the totals of the preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    when,
)

from ratecast.operators.columns import join_on_keys
from ratecast.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_min_hot_rows,
    num_narrow_tasks,
    num_wide_tasks,
)
from ratecast.session import get_parallelism, pin

# Blocks are hash-partitioned, so several are needed per task to balance the load.
BLOCKS_PER_TASK = 16

_BLOCK = "_block"
_SINGLE_SERIES_KEY = "_only_series"
_TASK = "_task"

# Maps a minimum task count to (task count, partition ID column). The ID must depend only on the row's series.
Placement = Callable[[int], tuple[int, Column]]


@dataclass(frozen=True)
class BoundedWindowColumns:
    """Window columns that read at most ``behind`` preceding and ``ahead`` following rows.

    Set ``wide`` if they produce wide rows, to size tasks by row count rather than by the small shuffle size.
    """

    columns: Callable[[WindowSpec], dict[str, Column]]
    behind: int = 0
    ahead: int = 0
    wide: bool = False


@dataclass(frozen=True)
class OrderedRows:
    """Numbered series that retain their partitioning, so subsequent running sums need no extra shuffle.

    ``whole`` holds the series that fit in one task and ``split`` those split into blocks; either may be None.
    """

    keys: tuple[str, ...]
    position: str
    whole_order: tuple[str | Column, ...]
    whole: DataFrame | None
    split: DataFrame | None
    hot: HotKeys | None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        """Apply a row-wise transformation that filters rows or adds columns."""
        return self._map(func, func)

    def where(self, condition: Column) -> OrderedRows:
        return self.transform(lambda rows: rows.where(condition))

    def running_sums(self, amounts: Mapping[str, Column]) -> OrderedRows:
        """For each amount, add its inclusive running sum as ``<name>`` and its series total as ``<name>_total``."""
        return self._map(
            lambda rows: self._sum_whole(rows, amounts),
            lambda rows: self._sum_split(rows, amounts),
        )

    def running_largest(self, name: str, value_column: str, count: int) -> OrderedRows:
        """Add ``name``, a descending array of the top ``count`` values up to and including the current row."""
        series_window = Window.partitionBy(*self.keys).orderBy(*self.whole_order)
        return self._map(
            lambda rows: _with_running_top_k(
                rows, series_window, name, value_column, count
            ),
            lambda rows: self._largest_split(rows, name, value_column, count),
        )

    def renumber(self, position_column: str, size: str) -> OrderedRows:
        """Renumber the remaining rows of each series from 0, and add their count in the column ``size``."""
        numbering = {position_column: col("_seen") - 1, size: col("_seen_total")}
        counted = self.running_sums({"_seen": lit(1)})
        return counted.transform(
            lambda rows: rows.withColumns(numbering).drop("_seen", "_seen_total")
        )

    def to_frame(self) -> DataFrame:
        if self.split is None:
            return self.whole
        split = self.split.drop(_BLOCK, _SINGLE_SERIES_KEY)
        return split if self.whole is None else self.whole.unionByName(split)

    def _map(self, whole_func: Callable, split_func: Callable) -> OrderedRows:
        return replace(
            self,
            whole=None if self.whole is None else whole_func(self.whole),
            split=None if self.split is None else split_func(self.split),
        )

    def _sum_whole(self, rows: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
        series_window = Window.partitionBy(*self.keys).orderBy(*self.whole_order)
        sums = {}
        for name, amount in amounts.items():
            sums[name] = F.sum(amount).over(_cumulative_frame(series_window))
            sums[f"{name}_total"] = F.sum(amount).over(_unbounded_frame(series_window))
        return rows.withColumns(sums)

    def _sum_split(self, rows: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
        block_keys = (*self.keys, _BLOCK)
        block_window = Window.partitionBy(*block_keys).orderBy(self.position)
        series_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        block_aggs, sums = [], {}
        for name, amount in amounts.items():
            block_sum = F.sum(amount)
            block_aggs.append(
                (
                    F.sum(block_sum).over(_cumulative_frame(series_window)) - block_sum
                ).alias(name)
            )
            block_aggs.append(
                F.sum(block_sum)
                .over(_unbounded_frame(series_window))
                .alias(f"{name}_total")
            )
            sums[name] = col(name) + F.sum(amount).over(_cumulative_frame(block_window))
        # The offsets are small enough to broadcast: one row per block, and only a few blocks per task.
        # Materialize them, or the query plan would double in size with each additional running sum.
        block_offsets = broadcast(pin(rows.groupBy(*block_keys).agg(*block_aggs)))
        return join_on_keys(rows, block_offsets, block_keys).withColumns(sums)

    def _largest_split(
        self, rows: DataFrame, name: str, value_column: str, count: int
    ) -> DataFrame:
        block_keys = (*self.keys, _BLOCK)
        # Only a block's top-k values can affect later blocks. They are few enough to scan in one pass per series.
        candidates = get_last_rows(
            rows.select(*block_keys, value_column), block_keys, [value_column], count
        )
        series_window = Window.partitionBy(*self.keys).orderBy(_BLOCK, "recency")
        series_top_k = _with_running_top_k(
            candidates, series_window, name, value_column, count
        ).withColumn("_carry", lag(name).over(series_window))
        prior_top_k = series_top_k.where("recency = 1").select(
            *block_keys, coalesce("_carry", array()).alias("_carry")
        )
        block_top_k = _with_running_top_k(
            rows,
            Window.partitionBy(*block_keys).orderBy(self.position),
            name,
            value_column,
            count,
        )
        joined = join_on_keys(block_top_k, broadcast(pin(prior_top_k)), block_keys)
        merged = F.slice(sort_array(concat(name, "_carry"), asc=False), 1, count)
        return joined.withColumn(name, merged).drop("_carry")


def order_series(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    position_column: str = "pos",
    neighbours: BoundedWindowColumns | None = None,
    hot: HotKeys | None = None,
    ties_matter: bool = True,
    placement: Placement | None = None,
    size: int = 0,
) -> OrderedRows:
    """Number the rows of each series from 0 in ``position_column``, and add the ``neighbours`` window columns.

    Without keys the table is a single series; pass its row count as ``size`` to bound the size of each sort task.
    Pass ``hot`` if the hot keys are already known from a table that is cheaper to scan than ``rows``.
    If ``ties_matter``, running sums do an extra sort so that tied rows are processed in position order.
    ``placement`` partitions the non-skewed series so that they can be written without another shuffle.
    """
    if keys:
        is_wide = neighbours is not None and neighbours.wide
        hot = find_hot_keys(rows, keys, is_wide) if hot is None else hot
        non_skewed = hot.other_rows(rows)
        num_tasks = num_wide_tasks(rows.sparkSession, hot.other_size) if is_wide else 0
        series_window = Window.partitionBy(*keys).orderBy(*order_by)
        if placement:
            num_tasks, partition_id = placement(num_tasks)
            non_skewed = non_skewed.withColumn(_TASK, partition_id).repartitionById(
                num_tasks, _TASK
            )
            series_window = Window.partitionBy(_TASK, *keys).orderBy(*order_by)
        elif num_tasks > rows.sparkSession.sparkContext.defaultParallelism:
            non_skewed = non_skewed.repartition(num_tasks, *keys)
        numbering = {
            position_column: row_number().over(series_window).cast("bigint") - 1
        }
        whole = non_skewed.withColumns(
            numbering | (neighbours.columns(series_window) if neighbours else {})
        ).drop(_TASK)
        skewed = hot.hot_rows(rows) if hot else None
    else:
        keys = (_SINGLE_SERIES_KEY,)
        whole = None
        skewed = rows.withColumn(_SINGLE_SERIES_KEY, lit(True))
    skewed_count = hot.hot_size if hot else size
    split = (
        None
        if skewed is None
        else _order_in_blocks(
            skewed, keys, order_by, position_column, neighbours, skewed_count
        )
    )
    return OrderedRows(
        tuple(keys),
        position_column,
        (position_column,) if ties_matter else tuple(order_by),
        whole,
        split,
        hot,
    )


def get_last_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the last ``count`` rows of each series, ranked by ``recency`` (1 is the latest).

    Spark applies the limit in each input partition before the shuffle, so skewed series need no splitting.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return rows.withColumn("recency", row_number().over(newest_first)).where(
        col("recency") <= count
    )


def _order_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    position_column: str,
    neighbours: BoundedWindowColumns | None,
    estimated_rows: int,
) -> DataFrame:
    spark = rows.sparkSession
    numbered, row_count = _number_across_tasks(
        rows, keys, order_by, position_column, num_narrow_tasks(spark, estimated_rows)
    )
    max_tasks = max(
        get_parallelism(spark),
        num_wide_tasks(spark, row_count) if neighbours and neighbours.wide else 0,
    )
    rows_per_block = math.ceil(
        max(row_count / max_tasks, get_min_hot_rows(spark), 1) / BLOCKS_PER_TASK
    )

    def get_block_id(offset: int) -> Column:
        return expr(f"greatest(`{position_column}` + {offset}, 0) div {rows_per_block}")

    if neighbours is None:
        return numbered.withColumn(_BLOCK, get_block_id(0))
    target_blocks = sequence(
        get_block_id(-neighbours.ahead), get_block_id(neighbours.behind)
    )
    # Set the partition count explicitly: AQE would coalesce partitions by byte size, and replicated rows are small.
    num_tasks = min(max_tasks, 2 * (row_count // rows_per_block + 1))
    return (
        numbered.withColumn(_BLOCK, explode(target_blocks))
        .repartition(num_tasks, *keys, _BLOCK)
        .withColumns(
            neighbours.columns(
                Window.partitionBy(*keys, _BLOCK).orderBy(position_column)
            )
        )
        .where(col(_BLOCK) == get_block_id(0))
    )


def _number_across_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    position_column: str,
    num_tasks: int,
) -> tuple[DataFrame, int]:
    """Number the rows of a few large series with a range-partitioned sort. Return the result and its row count."""
    # The input partition ID breaks ties, so that even many identical rows are spread across ranges. Range bounds
    # are sampled, so materialize the result to ensure that the counts and the rows use the same bounds.
    sorted_rows = pin(
        rows.withColumn("_range", spark_partition_id())
        .repartitionByRange(num_tasks, *keys, *order_by, "_range")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    row_count = F.count("*")
    prior_count = (
        F.sum(row_count).over(
            _cumulative_frame(Window.partitionBy(*keys).orderBy("_range"))
        )
        - row_count
    )
    # Small enough to collect: at most one row per range, plus one per hot key.
    range_stats = sorted_rows.groupBy(*keys, "_range").agg(
        row_count.alias("_size"), (prior_count - F.min("_serial")).alias("_shift")
    )
    arrow_stats = range_stats.toArrow()
    offsets = broadcast(
        rows.sparkSession.createDataFrame(arrow_stats, range_stats.schema)
    )
    numbered = join_on_keys(sorted_rows, offsets, (*keys, "_range")).withColumn(
        position_column, col("_serial") + col("_shift")
    )
    return numbered.drop("_range", "_serial", "_size", "_shift"), sum(
        arrow_stats["_size"].to_pylist()
    )


def _with_running_top_k(
    rows: DataFrame, window: WindowSpec, name: str, value_column: str, count: int
) -> DataFrame:
    """Add a running top-k using one sort. Each level keeps a running maximum and passes the lesser value to the next."""
    levels = [f"_level_{i}" for i in range(count)]
    candidate = col("_contender")
    previous_max = col("_held")
    rows = rows.withColumn("_contender", col(value_column))
    for level in levels:
        rows = rows.withColumn(
            "_held",
            F.max(candidate).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        next_candidate = when(previous_max.isNotNull(), least(candidate, previous_max))
        rows = rows.withColumns(
            {level: greatest(candidate, previous_max), "_contender": next_candidate}
        )
    return rows.withColumn(name, array_compact(array(*levels))).drop(
        "_contender", "_held", *levels
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
