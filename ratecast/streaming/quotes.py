"""Incremental features and forecasts over a stream of quotes. Both jobs accept arbitrarily late data.

Both store the *tail* of each series (its last few rows) in a table. Spark's keyed state would send all
quotes of a hot series to one task, whereas these jobs reduce them to a tail before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit, size
from pyspark.sql.streaming import StreamingQuery

from ratecast.models.bundle import Bundle
from ratecast.models.scoring import forecast
from ratecast.operators import increments
from ratecast.operators.features import is_complete, with_features
from ratecast.operators.ordering import Placement
from ratecast.operators.skew import find_hot_keys
from ratecast.plans.featurize import table_columns
from ratecast.session import broadcast_if_small, pin
from ratecast.sources.keyed_table import BY_POSITION, KeyedTable
from ratecast.spec import QUOTES
from ratecast.streaming.sinks import SeriesLog, Trigger, for_each_batch

SERIES_KEYS = list(QUOTES.keys)

# A quote within roughly this many rows of the end of its series can be processed without reading the log.
TAIL_ROWS = 32

# Maximum number of series for which the per-series offsets are small enough to broadcast.
MAX_BROADCAST_SERIES = 2_000_000


def feature_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/features", [*SERIES_KEYS, "pos"], BY_POSITION, wide=True
    )


def read_forecasts(spark: SparkSession, output_dir: str) -> DataFrame:
    return _forecast_table(spark, output_dir).read().drop("tail")


def start_features(
    quotes: DataFrame, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain ``feature_table`` with the features of all quotes received so far.

    Each micro-batch rewrites an affected series from the row before its earliest new quote, because that row's
    label may change and all later positions shift. Quotes are also logged to handle very late arrivals.
    """
    spark = quotes.sparkSession
    features = feature_table(spark, output_dir)
    tails = KeyedTable(spark, f"{output_dir}/tails", SERIES_KEYS)
    quote_log = SeriesLog(spark, f"{output_dir}/quotes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Tails are committed last, so a replayed batch finds them either fully updated or unchanged.
        if tails.has_batch(batch_id):
            return
        new_quotes = quote_log.append(batch_df.select(*QUOTES.input_columns), batch_id)

        def read_history(series: DataFrame) -> DataFrame:
            return (
                quote_log.read_series(new_quotes.schema, series)
                .where(col("batch") < batch_id)
                .drop("batch")
            )

        affected = pin(
            _summarise_affected_series(
                new_quotes, tails.look_up(new_quotes) if tails.exists() else None
            )
        )
        updates = _recompute_features(
            new_quotes, affected, read_history, features.placement
        )
        features.upsert(updates, delete_where=~is_complete(QUOTES))
        tails.upsert(affected.select(*SERIES_KEYS, "size", "tail"), batch_id=batch_id)

    return for_each_batch(quotes, process_batch, output_dir, trigger)


def start_forecasts(
    quotes: DataFrame, bundle: Bundle, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain a forecast for the latest quote of each series, so callers do not need to compute features."""
    table = _forecast_table(quotes.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        stored_tails = (
            table.look_up(batch_df).select(*SERIES_KEYS, "tail")
            if table.exists()
            else None
        )
        extended_tails = increments.extend_tails(
            stored_tails, batch_df, QUOTES.history + 1
        )
        changed_tails = pin(
            extended_tails.where(col("tail") != col("stored_tail")).drop("stored_tail")
        )
        forecasts = forecast(changed_tails.select(*SERIES_KEYS, inline("tail")), bundle)
        table.upsert(forecasts.join(changed_tails, SERIES_KEYS), batch_id=batch_id)

    return for_each_batch(quotes, process_batch, output_dir, trigger)


def _forecast_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/forecasts", SERIES_KEYS)


def _summarise_affected_series(quotes: DataFrame, tails: DataFrame | None) -> DataFrame:
    """Return ``since``, the stored and updated tails, and the updated ``size`` for each series in the batch."""
    affected = increments.extend_tails(tails, quotes, TAIL_ROWS).join(
        increments.get_earliest_changes(quotes), SERIES_KEYS
    )
    stored_size = lit(0) if tails is None else coalesce("size", lit(0))
    return affected.withColumn("size", stored_size + col("added"))


def _recompute_features(
    new_quotes: DataFrame,
    affected: DataFrame,
    read_history: Callable[[DataFrame], DataFrame],
    placement: Placement,
) -> DataFrame:
    """Recompute all rows, including incomplete ones, whose position, features or label the new quotes may affect."""
    num_preceding = size(
        F.filter("stored_tail", lambda row: row["quoted_at"] < col("since"))
    )
    is_whole_series = size("stored_tail") == col("size") - col("added")
    is_tail_sufficient = is_whole_series | (
        num_preceding >= QUOTES.history + QUOTES.horizon
    )
    history = affected.where(is_tail_sufficient).select(
        *SERIES_KEYS, "since", inline("stored_tail")
    )
    late_series = affected.where(~is_tail_sufficient)
    if not late_series.isEmpty():
        history = history.unionByName(
            increments.get_series_history(read_history(late_series), late_series)
        )
    df = pin(increments.get_rows_to_recompute(history).unionByName(new_quotes))

    # These rows are a suffix of their series, so their offset is the series size minus their count.
    offsets = (
        df.groupBy(*SERIES_KEYS)
        .count()
        .join(affected, SERIES_KEYS)
        .selectExpr(*SERIES_KEYS, "size - count AS skipped")
    )
    hot_keys = find_hot_keys(df, SERIES_KEYS, wide=True)
    with_offsets = hot_keys.join(df, broadcast_if_small(offsets, MAX_BROADCAST_SERIES))
    features = with_features(with_offsets, hot=hot_keys, placement=placement).to_frame()
    has_full_history = (col("skipped") == 0) | (col("pos") >= QUOTES.history)
    return (
        features.where(has_full_history)
        .withColumn("pos", expr("skipped + pos"))
        .select(*table_columns(QUOTES))
    )
