"""DuckDB SQL equivalents of the ``ratecast.queries.cleaning`` queries that do not decode files."""

from ratecast.functions.numbers import MISSING_MARKERS
from ratecast.queries.features_sql import RATES

_TEXT_COLUMNS = (*RATES, "date_text", "remark")
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _is_missing(column: str) -> str:
    return f"({column} IS NULL OR {column} IN {MISSING_MARKERS})"


def _parse_number(column: str) -> str:
    text = f"trim(replace({column}, ',', '.'), ' ')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def _names_where(conditions: dict[str, str]) -> str:
    names = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_filter([{names}], lambda name: name IS NOT NULL)"


_VALIDATED_ROWS = f"""
    SELECT *, CASE WHEN len(missing) > 0 THEN 'missing' WHEN len(unparsed) > 0 THEN 'garbled' END AS reason FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY row_id) - 1 AS src_pos,
               {", ".join(f"{_parse_number(rate)} AS {rate}_value" for rate in RATES)},
               {_names_where({text: _is_missing(text) for text in _TEXT_COLUMNS})} AS missing,
               {_names_where({rate: f"{_parse_number(rate)} IS NULL" for rate in RATES})} AS unparsed
        FROM raw_rates
    )"""

_VALUES = ", ".join(f"{rate}_value AS {rate}" for rate in RATES)

PARSE_DECIMAL_COMMA = f"""
    SELECT row_id, series_id, {_VALUES}, len(list_intersect(missing, unparsed))::INT AS n_missing,
           len(unparsed)::INT - n_missing AS n_garbled
    FROM ({_VALIDATED_ROWS})"""

PREPROCESS_RAW_RATES = f"""
    SELECT series_id, pos, src_pos, {_VALUES},
           CASE WHEN pos <= DATE '9999-12-31' - DATE '2020-01-01' THEN DATE '2020-01-01' + pos::INT END AS date,
           ((pos + 2) % 7)::INT AS day_of_week, ((pos + 2) % 7 >= 5)::INT AS is_weekend,
           CASE WHEN src_pos % 24 <= 6 THEN 'Night' WHEN src_pos % 24 <= 12 THEN 'Morning'
                WHEN src_pos % 24 <= 18 THEN 'Afternoon' ELSE 'Evening' END AS departure_hour_bucket,
           row_id, date_text, remark
    FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY src_pos) - 1 AS pos
        FROM ({_VALIDATED_ROWS}) WHERE reason IS NULL
    )"""

PREPROCESS_WITH_REAL_DATES = f"""
    SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY date, row_id) - 1 AS pos, row_id, {_VALUES},
           date, (isodow(date) - 1)::INT AS day_of_week, (isodow(date) > 5)::INT AS is_weekend
    FROM (
        SELECT *, TRY_CAST(left(trim(date_text, ' '), 10) AS DATE) AS date FROM ({_VALIDATED_ROWS})
        WHERE len(unparsed) = 0
          AND regexp_full_match(trim(date_text, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?')
    ) WHERE date >= DATE '0001-01-01'"""

QUARANTINE_RAW_RATES = f"""
    SELECT series_id, src_pos, row_id, reason,
           CASE WHEN reason = 'missing' THEN missing ELSE unparsed END AS bad_columns,
           {", ".join(_TEXT_COLUMNS)}
    FROM ({_VALIDATED_ROWS}) WHERE reason IS NOT NULL"""

STRICT_PARSE_GATE = f"""
    WITH checked AS ({_VALIDATED_ROWS}), counts AS (
        SELECT series_id, count(*) FILTER (len(missing) = 0) AS checked_rows,
               count(*) FILTER (reason = 'garbled') AS garbled_rows, garbled_rows = 0 AS passed
        FROM checked GROUP BY series_id
    ), first_offence AS (
        SELECT series_id, bad_column, row_id AS bad_row_id,
               CASE bad_column WHEN 'eur_rub' THEN eur_rub WHEN 'gbp_rub' THEN gbp_rub ELSE usd_rub END AS bad_text
        FROM (SELECT *, unnest(unparsed) AS bad_column FROM checked WHERE reason = 'garbled')
        QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY bad_column, row_id) = 1
    )
    SELECT * FROM counts LEFT JOIN first_offence USING (series_id)"""

ROW_AUDIT = f"""
    SELECT series_id, count(*) AS rows_in, count(*) FILTER (reason = 'missing') AS dropped_missing,
           count(*) FILTER (reason = 'garbled') AS dropped_garbled, count(*) FILTER (reason IS NULL) AS rows_clean,
           greatest(rows_clean - 7, 0) AS feature_rows, feature_rows * 4 // 5 AS train_rows,
           feature_rows - train_rows AS test_rows, feature_rows // 5 AS evaluation_rows
    FROM ({_VALIDATED_ROWS}) GROUP BY series_id"""

CALENDAR_VALUE_COUNTS = f"""
    WITH processed AS ({PREPROCESS_RAW_RATES})
    SELECT series_id, 'is_weekend' AS column_name, is_weekend::VARCHAR AS value, count(*) AS n
    FROM processed GROUP BY ALL
    UNION ALL
    SELECT series_id, 'departure_hour_bucket', value, count(*) FILTER (departure_hour_bucket = value)
    FROM (SELECT *, unnest(['Night', 'Morning', 'Afternoon', 'Evening']) AS value FROM processed) GROUP BY ALL"""

PROCESSED_CSV_ROUND_TRIP = """
    SELECT quote_id, series_id, usd_rub, eur_rub, gbp_rub, quoted_at::DATE AS date,
           (isodow(quoted_at) - 1)::INT AS day_of_week, (isodow(quoted_at) > 5)::INT AS is_weekend
    FROM rate_history WHERE isfinite(usd_rub) AND isfinite(eur_rub) AND isfinite(gbp_rub)"""
