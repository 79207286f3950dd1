"""Compute incremental updates from new rows without reprocessing the full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    sort_array,
    struct,
    when,
)

from ratecast.operators.columns import null_non_finite
from ratecast.operators.features import window_features, with_calendar
from ratecast.operators.ordering import (
    BoundedWindowColumns,
    Placement,
    order_series,
    get_last_rows,
)
from ratecast.operators.skew import find_hot_keys
from ratecast.spec import QUOTES, RATE_COLUMNS, FeatureSpec

QUOTE_KEY = ("series_id", "quoted_at")

# Among quotes with the same key, the one that sorts last by these columns is the current version.
PRECEDENCE = ("received_at", "quote_id")


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the latest quote per series and time. A correction replaces the whole row, even if its rates are missing."""
    projected = quotes.select(*QUOTE_KEY, "quote_id", "received_at", *RATE_COLUMNS)
    return null_non_finite(
        get_last_rows(projected, QUOTE_KEY, PRECEDENCE).drop("recency"), RATE_COLUMNS
    )


def get_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter deduplicated ``incoming`` quotes to those that are new or supersede a stored one; add ``merge_action``."""
    precedence = struct(*PRECEDENCE)
    stored_precedence = col("_stored_rank")
    joined = incoming.join(
        stored.select(*QUOTE_KEY, precedence.alias("_stored_rank")),
        list(QUOTE_KEY),
        "left",
    )
    action = when(stored_precedence.isNull(), "inserted").when(
        precedence > stored_precedence, "updated"
    )
    return (
        joined.withColumn("merge_action", action)
        .where("merge_action IS NOT NULL")
        .drop("_stored_rank")
    )


def get_earliest_changes(new_rows: DataFrame, spec: FeatureSpec = QUOTES) -> DataFrame:
    """Return the earliest time (``since``) and the count (``added``) of the new rows in each series."""
    return new_rows.groupBy(*spec.keys).agg(
        F.min(spec.order_by[0]).alias("since"), count("*").alias("added")
    )


def get_series_history(
    stored: DataFrame, earliest_changes: DataFrame, stored_keys: DataFrame | None = None
) -> DataFrame:
    """Return the stored quotes of the series in ``earliest_changes``, joined to each series' ``since``.

    If given, ``stored_keys`` is used for hot key detection, as a cheaper table to scan than ``stored``.
    """
    hot = find_hot_keys(stored if stored_keys is None else stored_keys, QUOTES.keys)
    return hot.join(stored, earliest_changes.select("series_id", "since"))


def get_rows_to_recompute(history: DataFrame, spec: FeatureSpec = QUOTES) -> DataFrame:
    """Return the rows at or after their ``since`` column, plus the lookback rows needed for recomputation.

    A change affects the labels of the rows just before it, and those rows need their own feature history.
    """
    is_earlier = col(spec.order_by[0]) < col("since")
    lookback = get_last_rows(
        history.where(is_earlier), spec.keys, spec.order_by, spec.history + spec.horizon
    )
    return (
        history.where(~is_earlier).unionByName(lookback.drop("recency")).drop("since")
    )


def features_near_changes(
    df: DataFrame, spec: FeatureSpec = QUOTES, placement: Placement | None = None
) -> DataFrame:
    """Compute features, even if incomplete, for rows whose lookback or label horizon includes a ``changed`` row."""

    def build_columns(series_window: WindowSpec) -> dict[str, Column]:
        is_affected = F.max("changed").over(
            series_window.rowsBetween(-spec.history, spec.horizon)
        )
        return {**window_features(spec, series_window), "_affected": is_affected}

    window_columns = BoundedWindowColumns(
        build_columns, spec.history, spec.horizon, wide=True
    )
    ordered = order_series(
        df, spec.keys, spec.order_by, neighbours=window_columns, placement=placement
    )
    return with_calendar(ordered.to_frame().where("_affected"), spec).drop(
        "_affected", "changed", "pos"
    )


def extend_tails(
    tails: DataFrame | None,
    new_rows: DataFrame,
    length: int,
    spec: FeatureSpec = QUOTES,
) -> DataFrame:
    """For each series with new rows, return its updated ``tail``: an array of its last ``length`` rows, newest first.

    ``tails`` holds the previous tails, if any. Its other columns are passed through, and the previous
    tail is returned as ``stored_tail``.
    """
    row_struct = struct(
        *(column for column in spec.input_columns if column not in spec.keys)
    )
    latest_rows = get_last_rows(new_rows, spec.keys, spec.order_by, length)
    new_tails = latest_rows.groupBy(*spec.keys).agg(
        collect_list(row_struct).alias("tail")
    )
    if tails is None:
        joined = new_tails.withColumn("stored_tail", F.slice("tail", 1, 0))
    else:
        joined = new_tails.join(
            tails.withColumnRenamed("tail", "stored_tail"), list(spec.keys), "left"
        )
        joined = joined.withColumn("stored_tail", coalesce("stored_tail", array()))
    return joined.withColumn(
        "tail", F.slice(sort_array(concat("tail", "stored_tail"), asc=False), 1, length)
    )
