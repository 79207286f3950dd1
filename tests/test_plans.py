"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from ratecast.operators import features
from ratecast.operators.skew import find_hot_keys
from ratecast.queries import cleaning, metrics, profiles, serving
from ratecast.queries import features as feature_queries
from ratecast.sources.tables import load_table
from tests.support import explain_plan


@pytest.mark.parametrize(
    "query",
    [
        feature_queries.tail_holdout,
        feature_queries.label_distribution,
        feature_queries.prepare_features_each_rate,
        cleaning.calendar_value_counts,
        profiles.describe_by_series,
        metrics.roc_auc,
        metrics.roc_curve,
        serving.evaluate_by_series,
        serving.replay_live_forecasts,
    ],
)
def test_unskewed_series_use_one_shuffle_and_no_python_udfs(spark, tiny_dir, query):
    plan = explain_plan(query(spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        feature_queries.prepare_features_one_series,
        feature_queries.sort_series,
        feature_queries.global_time_split,
        profiles.describe_measures,
    ],
)
def test_global_ordering_avoids_single_partition_and_cross_joins(
    spark, tiny_dir, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", explain_plan(query(spark, tiny_dir))
    )


def test_unused_features_and_columns_are_pruned(spark, tiny_dir):
    plan = explain_plan(feature_queries.expanding_folds(spark, tiny_dir), "formatted")
    assert "avg(" not in plan
    assert "received_at" not in plan


def test_hot_key_filter_is_pushed_down(spark, odd_dir, split_hot_keys):
    quotes_df = load_table(spark, odd_dir, "rate_history")
    plan = explain_plan(
        find_hot_keys(quotes_df, ["series_id"]).hot_rows(quotes_df), "formatted"
    )
    assert re.search(r"PushedFilters: .*In\(series_id", plan)


def test_latest_features_apply_window_group_limit_before_shuffle(spark, tiny_dir):
    plan = explain_plan(
        features.get_latest_features(load_table(spark, tiny_dir, "rate_history"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*8, Partial", plan)
