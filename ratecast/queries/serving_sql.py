"""DuckDB reference SQL for the queries in ``ratecast.queries.serving`` that do not parse requests."""

from ratecast.queries.features_sql import (
    PREPARE_FEATURES,
    TAIL_HOLDOUT,
    numbered_quotes,
)
from ratecast.queries.metrics_sql import area, confusion_aggregates
from ratecast.spec import QUOTES

_FEATURE_NAMES = str(list(QUOTES.names))
_FEATURE_VALUES = f"[{', '.join(QUOTES.columns)}]::DOUBLE[]"

_BUNDLE_STATUS = f"""
    CASE WHEN weights IS NULL OR intercept IS NULL THEN 'no_model'
         WHEN scaler_means IS NULL OR scaler_scales IS NULL THEN 'no_scaler'
         WHEN feature_names IS NULL THEN 'no_feature_names'
         WHEN len(weights) = 0 OR len(weights) <> len(feature_names) OR len(weights) <> len(scaler_means)
              OR len(weights) <> len(scaler_scales) THEN 'bad_length'
         WHEN len(list_filter(feature_names, lambda name: list_contains({_FEATURE_NAMES}, name))) < len(weights)
              THEN 'unknown_feature'
         WHEN len(list_filter(scaler_means || scaler_scales || weights, lambda x: isfinite(x))) < 3 * len(weights)
              OR NOT isfinite(intercept) OR list_contains(scaler_scales, 0) THEN 'bad_number'
         ELSE 'usable' END"""

_USABLE_BUNDLES = f"SELECT * FROM model_bundles WHERE {_BUNDLE_STATUS} = 'usable'"
_SERVING_BUNDLE = f"{_USABLE_BUNDLES} ORDER BY bundle_id DESC LIMIT 1"


def _score_rows(features_sql: str, bundles_sql: str = _SERVING_BUNDLE) -> str:
    return f"""
        SELECT series_id, pos, quoted_at, usd_rub_target AS outcome, bundle_id,
               1 / (1 + exp(-intercept - list_sum(list_transform(feature_names, lambda name, i:
                   weights[i] * (all_values[list_position({_FEATURE_NAMES}, name)] - scaler_means[i]) / scaler_scales[i]
               )))) AS score
        FROM (SELECT *, {_FEATURE_VALUES} AS all_values FROM ({features_sql})), ({bundles_sql})"""


CHECK_BUNDLES = f"""
    SELECT bundle_id, {_BUNDLE_STATUS} AS status, len(feature_names)::INT AS n_features,
           bundle_id IN (SELECT bundle_id FROM ({_SERVING_BUNDLE})) AS is_serving
    FROM model_bundles"""

SCORE_HISTORY = f"""
    SELECT series_id, pos, quoted_at, outcome AS usd_rub_target, bundle_id, score AS rise_prob,
           (score > 0.5)::INT AS predicted_class
    FROM ({_score_rows(PREPARE_FEATURES)})"""

FORECAST_NEXT_DIRECTION = f"""
    SELECT series_id, quote_id, newest.quoted_at,
           CASE WHEN rise_prob IS NULL THEN 'incomplete' ELSE 'scored' END AS status, rise_prob,
           CASE WHEN rise_prob > 0.5 THEN 'rise' WHEN rise_prob <= 0.5 THEN 'fall' END AS prediction,
           greatest(rise_prob, 1 - rise_prob) AS confidence
    FROM (SELECT * FROM ({numbered_quotes()}) QUALIFY pos = max(pos) OVER (PARTITION BY series_id)) newest
    LEFT JOIN ({SCORE_HISTORY}) USING (series_id, pos)"""

SELECT_AVAILABLE_FEATURES = f"""
    SELECT bundle_id, series_id, pos, used_default, used_names, absent_names,
           list_transform(used_names, lambda name: all_values[list_position({_FEATURE_NAMES}, name)]) AS feature_values
    FROM (
        SELECT series_id, pos, {_FEATURE_VALUES} AS all_values FROM ({PREPARE_FEATURES})
        QUALIFY pos = max(pos) OVER (PARTITION BY series_id)
    ), (
        SELECT bundle_id, feature_names IS NULL AS used_default, coalesce(feature_names, {_FEATURE_NAMES}) AS wanted,
               list_filter(wanted, lambda name: list_contains({_FEATURE_NAMES}, name)) AS used_names,
               list_filter(wanted, lambda name: NOT list_contains({_FEATURE_NAMES}, name)) AS absent_names
        FROM model_bundles
    )"""

EVALUATE_BY_SERIES = f"""
    WITH scored AS ({_score_rows(TAIL_HOLDOUT)})
    SELECT counts.*, roc_auc, negatives / test_set_size AS always_fall_accuracy
    FROM (SELECT series_id, count(*) AS test_set_size, {confusion_aggregates()} FROM scored GROUP BY series_id) counts
    JOIN ({area("SELECT * FROM scored", "series_id")}) USING (series_id)"""

COMPARE_BUNDLES = f"""
    WITH scored AS (
        SELECT *, arg_max(score, bundle_id) OVER (PARTITION BY series_id, pos) AS serving_score
        FROM ({_score_rows(TAIL_HOLDOUT, _USABLE_BUNDLES)})
    ), counts AS (
        SELECT bundle_id, count(score) AS test_set_size, avg(((score > 0.5)::INT = outcome)::INT) AS accuracy,
               count(*) FILTER ((score > 0.5) <> (serving_score > 0.5)) AS changed_predictions
        FROM ({_USABLE_BUNDLES}) LEFT JOIN scored USING (bundle_id) GROUP BY bundle_id
    )
    SELECT bundle_id, test_set_size, accuracy, roc_auc, changed_predictions,
           coalesce(roc_auc > 0, false)
               AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, bundle_id) = 1 AS is_best
    FROM counts LEFT JOIN ({area("SELECT * FROM scored", "bundle_id")}) USING (bundle_id)"""
