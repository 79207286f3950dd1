"""DuckDB reference SQL for the queries in ``ratecast.queries.training`` that do not need a fitted classifier."""

from ratecast.queries.features_sql import SPLIT_FEATURES
from ratecast.spec import QUOTES


def _scale(column: str) -> str:
    return f"CASE WHEN stddev_pop({column}) <= 1e-10 * abs(avg({column})) THEN 1 ELSE stddev_pop({column}) END"


_STATISTICS = f"""
    SELECT count(*) AS train_size, [{", ".join(f"avg({column})" for column in QUOTES.columns)}] AS means,
           [{", ".join(map(_scale, QUOTES.columns))}] AS scales
    FROM ({SPLIT_FEATURES}) WHERE split = 'train'"""

FIT_SCALER = f"""
    SELECT unnest({list(QUOTES.names)}) AS feature, unnest(range({len(QUOTES.names)}))::INT AS feature_no, train_size,
           unnest(means) AS mean, unnest(scales) AS scale
    FROM ({_STATISTICS})"""

APPLY_SCALER = f"""
    SELECT series_id, pos, split,
           {", ".join(f"({c} - means[{i}]) / scales[{i}] AS {c}" for i, c in enumerate(QUOTES.columns, 1))},
           usd_rub_target
    FROM ({SPLIT_FEATURES}), ({_STATISTICS})"""
