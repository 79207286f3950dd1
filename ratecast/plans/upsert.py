"""Idempotent jobs that update stored tables with new, late-arriving and corrected quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratecast.operators import increments
from ratecast.operators.features import is_complete, with_features
from ratecast.operators.increments import QUOTE_KEY
from ratecast.session import pin
from ratecast.sources.keyed_table import BY_YEAR, KeyedTable
from ratecast.spec import QUOTES

FEATURE_COLUMNS = (*QUOTE_KEY, "quote_id", *QUOTES.columns, QUOTES.label)


def quote_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/quotes", QUOTE_KEY, BY_YEAR)


def feature_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/features", QUOTE_KEY, BY_YEAR, wide=True)


def merge_quotes(quotes_df: DataFrame, output: str) -> KeyedTable:
    """Upsert quotes into the current quotes table, creating it if it does not exist.

    ``merge_action`` records the last operation on a row: 'inserted' or 'updated' by a merge, or 'kept' since
    the initial load. Only new or changed rows are written.
    """
    table = quote_table(quotes_df.sparkSession, output)
    incoming_df = increments.deduplicate_quotes(quotes_df)
    if table.exists():
        table.upsert(increments.get_upserts(incoming_df, table.look_up(quotes_df)))
    else:
        table.upsert(incoming_df.withColumn("merge_action", lit("kept")))
    return table


def refresh_features(quotes_df: DataFrame, output: str) -> KeyedTable:
    """Upsert quotes and incrementally refresh the feature table to match a full rebuild from the current quotes.

    Only buckets containing series with new quotes are read. Those series are sorted from their earliest change
    onward, and only rows whose windows include a new quote are written. These are derived from ``quotes_df``, not
    from what the merge changed, so a rerun recovers from a failure between the two table writes.
    """
    table = feature_table(quotes_df.sparkSession, output)
    current_quotes = merge_quotes(quotes_df, output)
    if table.exists():
        first_changes_df = pin(increments.get_earliest_changes(quotes_df))
        history = increments.get_series_history(
            current_quotes.read_buckets_of(first_changes_df),
            first_changes_df,
            current_quotes.stored_keys(first_changes_df),
        )
        recompute_df = increments.get_rows_to_recompute(history).select(
            *QUOTES.input_columns
        )
        changed_keys_df = quotes_df.select(
            *QUOTE_KEY, lit(True).alias("changed")
        ).distinct()
        flagged_df = pin(recompute_df.join(changed_keys_df, list(QUOTE_KEY), "left"))
        features_df = increments.features_near_changes(
            flagged_df, placement=table.placement
        )
    else:
        features_df = with_features(
            current_quotes.read(), placement=table.placement
        ).to_frame()
    table.upsert(
        features_df.select(*FEATURE_COLUMNS), delete_where=~is_complete(QUOTES)
    )
    return table
