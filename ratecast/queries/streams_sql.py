"""DuckDB reference SQL for the final output of the incremental jobs in ``ratecast.queries.streams``."""

from ratecast.queries.features_sql import (
    FINITE_RATES,
    MEASURE_VALUES,
    PREPARE_FEATURES,
    feature_rows,
)
from ratecast.queries.metrics_sql import HOLDOUT, confusion_aggregates
from ratecast.queries.serving_sql import FORECAST_NEXT_DIRECTION

_IS_CURRENT = "row_number() OVER (PARTITION BY series_id, quoted_at ORDER BY received_at DESC, quote_id DESC) = 1"

PREPARE_FEATURES_STREAM = PREPARE_FEATURES

FORECAST_STREAM = FORECAST_NEXT_DIRECTION

DESCRIBE_STREAM = f"""
    SELECT quoted_at::DATE AS quote_day, measure, count(value) AS n, count(*) - count(value) AS n_missing,
           avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
    FROM ({MEASURE_VALUES}) GROUP BY ALL"""

RUNNING_METRICS_STREAM = f"""
    SELECT run_id, date_trunc('month', observed_at)::DATE AS month_start, count(*) AS n, {confusion_aggregates()}
    FROM ({HOLDOUT}) GROUP BY run_id, month_start"""

MERGE_RATE_CORRECTIONS = f"""
    SELECT series_id, quoted_at, quote_id, received_at, {FINITE_RATES},
           CASE WHEN received_at < TIMESTAMP '2024-07-01' THEN 'kept'
                WHEN min(received_at) OVER (PARTITION BY series_id, quoted_at) < TIMESTAMP '2024-07-01' THEN 'updated'
                ELSE 'inserted' END AS merge_action
    FROM rate_history QUALIFY {_IS_CURRENT}"""

REFRESH_FEATURES = f"""
    SELECT series_id, quoted_at, * EXCLUDE (series_id, quoted_at, pos)
    FROM ({feature_rows(f"(SELECT * FROM rate_history QUALIFY {_IS_CURRENT})")})"""
