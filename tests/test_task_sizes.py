"""The number of feature rows per task stays bounded, even with few shuffle partitions."""

import pytest
from ratecast.operators import ordering
from ratecast.operators.skew import MIN_HOT_ROWS, WIDE_TASK_ROWS
from ratecast.plans import featurize
from ratecast.queries import features, features_sql
from ratecast.session import get_parallelism
from tests.support import (
    assert_same_rows,
    spy_on,
    max_partition_size,
    run_sql,
    setting,
    make_mean_reverting_quotes,
    write_rows,
)

TASK_ROWS = 200


@pytest.fixture
def history_dir(spark, tmp_path):
    """Write enough short series for three tasks per core, plus one series that exceeds ``TASK_ROWS``."""
    short_series = make_mean_reverting_quotes(
        3 * spark.sparkContext.defaultParallelism * TASK_ROWS // 25, 25
    )
    long_series = [
        (-1 - quote_id, -1, *rest)
        for quote_id, _, *rest in make_mean_reverting_quotes(1, 3 * TASK_ROWS)
    ]
    with setting(spark, WIDE_TASK_ROWS, TASK_ROWS), setting(
        spark, MIN_HOT_ROWS, TASK_ROWS // 2
    ):
        yield write_rows(tmp_path, "rate_history", short_series + long_series)


def test_split_write_has_bounded_partition_size(spark, history_dir, monkeypatch):
    write_calls = spy_on(monkeypatch, featurize, "write_table")
    split_df = features.chronological_split(spark, history_dir)
    assert_same_rows(split_df, run_sql(features_sql.CHRONOLOGICAL_SPLIT, history_dir))
    assert max_partition_size(write_calls[0][0]) < 2 * TASK_ROWS


@pytest.fixture
def small_tasks(spark):
    """Lower the task size and skew thresholds, and yield a row count of ``6 * TASK_ROWS`` per shuffle partition."""
    with setting(spark, WIDE_TASK_ROWS, TASK_ROWS), setting(
        spark, MIN_HOT_ROWS, TASK_ROWS // 2
    ):
        yield 6 * TASK_ROWS * get_parallelism(spark)


@pytest.fixture
def largest_sorting_task(monkeypatch):
    checkpoint_calls = spy_on(monkeypatch, ordering, "pin")
    size_expr = "max(_serial) - min(_serial) + 1"
    return lambda: max(
        max_partition_size(df, size_expr)
        for (df,) in checkpoint_calls
        if "_serial" in df.columns
    )


def test_split_sorts_long_series_with_bounded_partition_size(
    spark, tmp_path, small_tasks, largest_sorting_task
):
    data_dir = write_rows(
        tmp_path, "rate_history", make_mean_reverting_quotes(1, small_tasks)
    )
    assert_same_rows(
        features.chronological_split(spark, data_dir),
        run_sql(features_sql.CHRONOLOGICAL_SPLIT, data_dir),
    )
    assert largest_sorting_task() < 4 * TASK_ROWS
