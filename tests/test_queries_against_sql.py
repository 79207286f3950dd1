"""Check each query that has a SQL equivalent against its DuckDB result."""

import pytest

from ratecast.queries import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    metrics,
    metrics_sql,
    profiles,
    profiles_sql,
    serving,
    serving_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    cleaning.parse_decimal_comma: cleaning_sql.PARSE_DECIMAL_COMMA,
    cleaning.preprocess_raw_rates: cleaning_sql.PREPROCESS_RAW_RATES,
    cleaning.preprocess_with_real_dates: cleaning_sql.PREPROCESS_WITH_REAL_DATES,
    cleaning.quarantine_raw_rates: cleaning_sql.QUARANTINE_RAW_RATES,
    cleaning.strict_parse_gate: cleaning_sql.STRICT_PARSE_GATE,
    cleaning.row_audit: cleaning_sql.ROW_AUDIT,
    cleaning.calendar_value_counts: cleaning_sql.CALENDAR_VALUE_COUNTS,
    cleaning.processed_csv_round_trip: cleaning_sql.PROCESSED_CSV_ROUND_TRIP,
    profiles.describe_measures: profiles_sql.DESCRIBE_MEASURES,
    profiles.describe_by_series: profiles_sql.DESCRIBE_BY_SERIES,
    profiles.distinct_weekdays: profiles_sql.DISTINCT_WEEKDAYS,
    features.prepare_features: features_sql.PREPARE_FEATURES,
    features.prepare_features_one_series: features_sql.PREPARE_FEATURES_ONE_SERIES,
    features.prepare_features_each_rate: features_sql.PREPARE_FEATURES_EACH_RATE,
    features.event_value_features: features_sql.EVENT_VALUE_FEATURES,
    features.lags_and_changes: features_sql.LAGS_AND_CHANGES,
    features.trailing_means: features_sql.TRAILING_MEANS,
    features.direction_labels: features_sql.DIRECTION_LABELS,
    features.sort_series: features_sql.SORT_SERIES,
    features.chronological_split: features_sql.CHRONOLOGICAL_SPLIT,
    features.global_time_split: features_sql.GLOBAL_TIME_SPLIT,
    features.tail_holdout: features_sql.TAIL_HOLDOUT,
    features.expanding_folds: features_sql.EXPANDING_FOLDS,
    features.label_distribution: features_sql.LABEL_DISTRIBUTION,
    metrics.confusion_metrics: metrics_sql.CONFUSION_METRICS,
    metrics.classification_report: metrics_sql.CLASSIFICATION_REPORT,
    metrics.threshold_sweep: metrics_sql.THRESHOLD_SWEEP,
    metrics.roc_auc: metrics_sql.ROC_AUC,
    metrics.roc_curve: metrics_sql.ROC_CURVE,
    metrics.cv_summary: metrics_sql.CV_SUMMARY,
    metrics.grade_metrics: metrics_sql.GRADE_METRICS,
    metrics.select_best_model: metrics_sql.SELECT_BEST_MODEL,
    metrics.select_best_by_cv: metrics_sql.SELECT_BEST_BY_CV,
    metrics.run_metrics_table: metrics_sql.RUN_METRICS_TABLE,
    serving.check_bundles: serving_sql.CHECK_BUNDLES,
    serving.score_history: serving_sql.SCORE_HISTORY,
    serving.forecast_next_direction: serving_sql.FORECAST_NEXT_DIRECTION,
    serving.select_available_features: serving_sql.SELECT_AVAILABLE_FEATURES,
    serving.evaluate_by_series: serving_sql.EVALUATE_BY_SERIES,
    serving.compare_bundles: serving_sql.COMPARE_BUNDLES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert expected
    assert_same_rows(query(spark, data_dir), expected)
