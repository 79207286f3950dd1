"""DuckDB reference SQL for the queries in ``ratecast.queries.features``."""

RATES = ("usd_rub", "eur_rub", "gbp_rub")
LAGS = (1, 2, 3, 5, 7)


def _lags(measures: tuple[str, ...]) -> str:
    return ", ".join(
        f"lag({m}, {k}) OVER w AS {m}_lag_{k}" for k in LAGS for m in measures
    )


def _moving_averages(measures: tuple[str, ...]) -> str:
    return ", ".join(
        f"avg({m}) OVER (w ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) AS {m}_ma_{k}"
        for k in (3, 5, 7)
        for m in measures
    )


def _changes(target: str) -> str:
    return ", ".join(
        f"{target} - lag({target}, {k}) OVER w AS {target}_change_{k}" for k in (1, 3)
    )


def _derived_columns(measures: tuple[str, ...]) -> str:
    target = measures[0]
    label = f"CASE WHEN lead({target}) OVER w > {target} THEN 1 ELSE 0 END AS {target}_target"
    return (
        f"{_lags(measures)}, {_moving_averages(measures)}, {_changes(target)}, {label}"
    )


FINITE_RATES = ", ".join(
    f"CASE WHEN isfinite({rate}) THEN {rate} END AS {rate}" for rate in RATES
)


def numbered_quotes(
    source: str = "rate_history", partition: str = "PARTITION BY series_id"
) -> str:
    return f"""
        SELECT series_id, row_number() OVER ({partition} ORDER BY quoted_at, quote_id) - 1 AS pos,
               quote_id, quoted_at, {FINITE_RATES}
        FROM {source}"""


def feature_rows(
    source: str = "rate_history", partition: str = "PARTITION BY series_id"
) -> str:
    return f"""
        SELECT * FROM (
            SELECT *, (isodow(quoted_at) - 1)::INT AS day_of_week, (isodow(quoted_at) > 5)::INT AS is_weekend,
                   {_derived_columns(RATES)}
            FROM ({numbered_quotes(source, partition)}) WINDOW w AS ({partition} ORDER BY pos)
        ) WHERE COLUMNS(*) IS NOT NULL"""


PREPARE_FEATURES = feature_rows()

PREPARE_FEATURES_ONE_SERIES = (
    f"SELECT * EXCLUDE (series_id) FROM ({feature_rows(partition='')})"
)

MEASURE_VALUES = f"""
    SELECT series_id, pos, quoted_at, unnest(['USD_RUB', 'EUR_RUB', 'GBP_RUB']) AS measure,
           unnest([usd_rub, eur_rub, gbp_rub]) AS value
    FROM ({numbered_quotes()})"""

PREPARE_FEATURES_EACH_RATE = f"""
    SELECT * FROM (
        SELECT series_id, pos, measure, value, {_derived_columns(("value",))}
        FROM ({MEASURE_VALUES}) WINDOW w AS (PARTITION BY series_id, measure ORDER BY pos)
    ) WHERE COLUMNS(*) IS NOT NULL"""

EVENT_VALUE_FEATURES = f"""
    WITH known AS (
        SELECT user_id, ts, event_id, CASE WHEN isfinite(value) THEN value END AS value
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    ), numbered AS (
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value NULLS LAST) - 1 AS pos,
               event_id, value
        FROM known
    )
    SELECT * FROM (SELECT *, {_derived_columns(("value",))} FROM numbered WINDOW w AS (PARTITION BY user_id ORDER BY pos))
    WHERE COLUMNS(*) IS NOT NULL"""

LAGS_AND_CHANGES = f"""
    SELECT series_id, pos, quote_id, {_lags(RATES)}, {_changes("usd_rub")}
    FROM ({numbered_quotes()}) WINDOW w AS (PARTITION BY series_id ORDER BY pos)"""

TRAILING_MEANS = f"""
    SELECT series_id, pos, quote_id, {_moving_averages(RATES)}
    FROM ({numbered_quotes()}) WINDOW w AS (PARTITION BY series_id ORDER BY pos)"""

DIRECTION_LABELS = f"""
    WITH known AS (SELECT * FROM ({numbered_quotes()}) WHERE usd_rub IS NOT NULL)
    SELECT a.series_id, a.pos, a.horizon, a.usd_rub, b.usd_rub AS future_usd_rub, (b.usd_rub > a.usd_rub)::INT AS label
    FROM (SELECT *, unnest([1, 3, 7]) AS horizon FROM known) a
    JOIN known b ON b.series_id = a.series_id AND b.pos = a.pos + a.horizon"""

SORT_SERIES = f"""
    SELECT row_number() OVER (ORDER BY quoted_at, quote_id, pos) - 1 AS global_pos, series_id, pos, quote_id, quoted_at
    FROM ({numbered_quotes()})"""

SPLIT_FEATURES = f"""
    SELECT *, CASE WHEN feature_pos < n * 4 // 5 THEN 'train' ELSE 'test' END AS split FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY pos) - 1 AS feature_pos,
               count(*) OVER (PARTITION BY series_id) AS n
        FROM ({PREPARE_FEATURES})
    )"""

CHRONOLOGICAL_SPLIT = f"SELECT series_id, pos, feature_pos, quoted_at, usd_rub_target, split FROM ({SPLIT_FEATURES})"

GLOBAL_TIME_SPLIT = f"""
    SELECT series_id, pos, row_number() OVER (ORDER BY quoted_at, quote_id, pos) - 1 AS global_pos, quoted_at,
           CASE WHEN global_pos < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split
    FROM ({PREPARE_FEATURES})"""

TAIL_HOLDOUT = f"""
    SELECT * EXCLUDE (quote_id, feature_pos, n, split) FROM ({SPLIT_FEATURES}) WHERE feature_pos >= n - n // 5"""

EXPANDING_FOLDS = f"""
    SELECT series_id, pos, fold_no, feature_pos,
           CASE WHEN feature_pos < n - (5 - fold_no) * (n // 6) THEN 'train' ELSE 'test' END AS role
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_no FROM ({SPLIT_FEATURES}) WHERE n >= 6)
    WHERE feature_pos < n - (4 - fold_no) * (n // 6)"""

LABEL_DISTRIBUTION = f"""
    SELECT series_id, split, count(*) AS n_rows,
           count(*) FILTER (usd_rub_target = 0) AS class_0_count, count(*) FILTER (usd_rub_target = 1) AS class_1_count,
           class_0_count / n_rows AS class_0_ratio, class_1_count / n_rows AS class_1_ratio
    FROM ({SPLIT_FEATURES}) GROUP BY series_id, split"""
