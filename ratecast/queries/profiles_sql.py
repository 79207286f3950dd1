"""DuckDB reference SQL for the exact queries in ``ratecast.queries.profiles``."""

from ratecast.queries.features_sql import MEASURE_VALUES

_STATISTICS = """
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max_value"""

DESCRIBE_MEASURES = f"""
    SELECT measure, {_STATISTICS}
    FROM (SELECT unnest(['USD_RUB', 'EUR_RUB', 'GBP_RUB']) AS measure) LEFT JOIN ({MEASURE_VALUES}) USING (measure)
    GROUP BY measure"""

DESCRIBE_BY_SERIES = f"SELECT series_id, measure, {_STATISTICS} FROM ({MEASURE_VALUES}) GROUP BY series_id, measure"

DISTINCT_WEEKDAYS = """
    SELECT series_id, list_sort(list_distinct(list((isodow(day) - 1)::INT))) AS weekdays, count(DISTINCT day) AS n_days
    FROM (
        SELECT series_id,
               CASE WHEN isfinite(usd_rub) AND isfinite(eur_rub) AND isfinite(gbp_rub) THEN quoted_at::DATE END AS day
        FROM rate_history
    ) GROUP BY series_id"""
