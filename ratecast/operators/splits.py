"""Deterministic chronological splits, based on each row's position and the length of its series.

All splits use ``feature_pos`` and ``feature_count``, added by ``features.numbered_feature_rows`` per
series or by ``add_global_positions`` across series.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from ratecast.operators.ordering import order_series
from ratecast.session import pin
from ratecast.spec import QUOTES, FeatureSpec

TRAIN_FRACTION = 0.8
HOLDOUT_FRACTION = 0.2
NUM_FOLDS = 5


def floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * count)`` using decimal arithmetic, so that it is exact for any count."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return floor(count * lit(Decimal(str(fraction)))).cast("bigint")


def is_training_row(train_fraction: float = TRAIN_FRACTION) -> Column:
    return col("feature_pos") < floor_fraction(col("feature_count"), train_fraction)


def chronological_split(
    features_df: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split``: 'train' for the earliest ``train_fraction`` of each series, 'test' for the rest."""
    return features_df.withColumn(
        "split", when(is_training_row(train_fraction), "train").otherwise("test")
    )


def tail_holdout(
    features_df: DataFrame, fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Return the latest ``fraction`` of each series, rounded down, so a very short series yields no rows."""
    count = col("feature_count")
    return features_df.where(
        col("feature_pos") >= count - floor_fraction(count, fraction)
    )


def assign_test_fold(num_folds: int = NUM_FOLDS) -> Column:
    """Return each row's test fold number. The row is training data for all later folds.

    The latest rows form ``num_folds`` equal-sized test sets. Earlier rows are training-only and get -1. The
    result is null if the series is too short to give each fold a row.
    """
    fold_size = f"nullif(feature_count div {num_folds + 1}, 0)"
    folds_from_end = f"(feature_count - 1 - feature_pos) div {fold_size}"
    return expr(
        f"int(if({folds_from_end} >= {num_folds}, -1, {num_folds - 1} - {folds_from_end}))"
    )


def expanding_folds(features_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Explode each feature row into one row per fold it belongs to, with ``fold_no`` and its train/test ``role``."""
    test_fold = col("_tested_in")
    return (
        features_df.withColumn("_tested_in", assign_test_fold(num_folds))
        .where(test_fold.isNotNull())
        .withColumn(
            "fold_no",
            explode(sequence(greatest(test_fold, lit(0)), lit(num_folds - 1))),
        )
        .withColumn(
            "role", when(col("fold_no") == test_fold, "test").otherwise("train")
        )
        .drop("_tested_in")
    )


def add_global_positions(
    features_df: DataFrame, spec: FeatureSpec = QUOTES
) -> DataFrame:
    """Number feature rows across all series, so that a split uses a single time cutoff.

    Otherwise, correlated series would leak data from one's test period into another's training set.
    """
    # Pin the input because the range sort reads it twice, first for sampling.
    pinned_df = pin(features_df.drop("feature_pos", "feature_count"))
    row_count = pinned_df.count()
    numbered_df = order_series(
        pinned_df, (), _global_order_columns(spec), "feature_pos", size=row_count
    ).to_frame()
    return numbered_df.withColumn("feature_count", lit(row_count).cast("bigint"))


def assign_global_test_fold(
    features_df: DataFrame, spec: FeatureSpec = QUOTES, num_folds: int = NUM_FOLDS
) -> Column:
    """Apply ``assign_test_fold`` across all series in global time order.

    Only the ordering columns are sorted, to find the start of each fold. The wide feature rows
    are then assigned to folds by comparison with those few boundaries.
    """
    sort_key = struct(*_global_order_columns(spec))
    test_fold = assign_test_fold(num_folds)
    positions_df = add_global_positions(
        features_df.select(*_global_order_columns(spec)), spec
    )
    fold_starts = pin(
        positions_df.agg(
            array(*(F.min(when(test_fold == k, sort_key)) for k in range(num_folds)))
        )
    ).scalar()
    return sum((sort_key >= fold_starts[k]).cast("int") for k in range(num_folds)) - 1


def _global_order_columns(spec: FeatureSpec) -> tuple[str, ...]:
    return tuple(dict.fromkeys((*spec.order_by, "pos", *spec.keys)))
