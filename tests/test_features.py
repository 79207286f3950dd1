"""Tests for features, calendars and splits against hand-computed examples."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ratecast.errors import SchemaError
from ratecast.functions.dates import synthetic_calendar
from ratecast.operators import splits
from ratecast.operators.features import feature_rows, numbered_feature_rows
from ratecast.session import create_small_df
from ratecast.spec import QUOTES, FeatureSpec

SINGLE_MEASURE_SPEC = FeatureSpec(
    keys=(), order_by=("step",), measures=("x",), target="x", calendar=False
)


@pytest.fixture
def series(spark):
    return create_small_df(
        spark,
        enumerate([10.0, 12, 11, 11, 14, 13, 15, 18, 18, 16, 20]),
        "step int, x double",
    )


@pytest.fixture
def ninety_three(spark):
    return numbered_feature_rows(
        spark.range(100).selectExpr("id AS step", "double(id) AS x"),
        SINGLE_MEASURE_SPEC,
    )


def test_model_feature_order():
    assert len(QUOTES.names) == 31
    assert QUOTES.names[:5] == (
        "USD_RUB",
        "EUR_RUB",
        "GBP_RUB",
        "day_of_week",
        "is_weekend",
    )
    assert QUOTES.names[5:9] == (
        "USD_RUB_lag_1",
        "EUR_RUB_lag_1",
        "GBP_RUB_lag_1",
        "USD_RUB_lag_2",
    )
    assert QUOTES.names[-3:] == ("GBP_RUB_MA_7", "USD_RUB_change_1", "USD_RUB_change_3")


def test_features_and_labels(series):
    rows = (
        feature_rows(series, SINGLE_MEASURE_SPEC)
        .select("pos", *SINGLE_MEASURE_SPEC.columns, SINGLE_MEASURE_SPEC.label)
        .orderBy("pos")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        pytest.approx((7, 18, 15, 13, 14, 11, 10, 14, 12.8, 86 / 7, 3, 4, 0)),
        pytest.approx((8, 18, 18, 15, 13, 11, 12, 46 / 3, 14.2, 94 / 7, 0, 5, 0)),
        pytest.approx((9, 16, 18, 18, 15, 14, 11, 17, 15.6, 100 / 7, -2, 1, 1)),
        pytest.approx((10, 20, 16, 18, 18, 13, 11, 52 / 3, 16, 15, 4, 2, 0)),
    ]


def test_drops_unlabelled_rows_when_requested(series):
    features_df = feature_rows(
        series, replace(SINGLE_MEASURE_SPEC, horizon=2), drop_unlabelled=True
    )
    assert sorted(features_df.select("pos", SINGLE_MEASURE_SPEC.label).collect()) == [
        (7, 0),
        (8, 1),
    ]


def test_moving_average_without_lags_requires_one_prior_value(series):
    features_df = feature_rows(
        series, replace(SINGLE_MEASURE_SPEC, lags=(), changes=(), windows=(3,))
    )
    assert features_df.agg(F.min("pos")).first()[0] == 1


def test_schema_error_lists_missing_columns(series):
    with pytest.raises(SchemaError, match="quoted_at.*usd_rub"):
        feature_rows(series)


@pytest.mark.parametrize(
    "change", [{"target": "CHF_RUB"}, {"lags": (0,)}, {"order_by": ()}]
)
def test_rejects_invalid_specs(change):
    with pytest.raises(ValueError):
        replace(QUOTES, **change)


def test_split_and_holdout_sizes(ninety_three):
    split_counts_df = splits.chronological_split(ninety_three).groupBy("split").count()
    assert dict(split_counts_df.collect()) == {"train": 74, "test": 19}
    assert splits.tail_holdout(ninety_three).count() == 18


def test_fold_boundaries(ninety_three):
    test_folds = (
        splits.expanding_folds(ninety_three).where("role = 'test'").groupBy("fold_no")
    )
    assert sorted(test_folds.agg(F.min("feature_pos"), count("*")).collect()) == [
        (k, 18 + 15 * k, 15) for k in range(5)
    ]


def test_floor_fraction_is_exact_for_large_counts(spark):
    large_count = 5 * 10**17 + 5
    assert (
        spark.range(1).select(splits.floor_fraction(lit(large_count), 0.8)).first()[0]
        == large_count * 4 // 5
    )


def test_synthetic_calendar_handles_positions_beyond_year_9999(spark):
    positions_df = create_small_df(
        spark, [(2_914_634,), (2_914_635,), (10**12,)], "pos bigint"
    )
    calendar_df = (
        positions_df.withColumns(synthetic_calendar(col("pos")))
        .orderBy("pos")
        .drop("pos")
    )
    assert calendar_df.collect() == [(dt.date.max, 4, 0), (None, 5, 1), (None, 3, 0)]
