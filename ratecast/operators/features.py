"""Lags, trailing means, changes and direction labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from ratecast.functions.dates import weekday_columns
from ratecast.operators.columns import null_non_finite, require_columns
from ratecast.operators.ordering import (
    BoundedWindowColumns,
    OrderedRows,
    Placement,
    order_series,
    get_last_rows,
)
from ratecast.operators.skew import HotKeys, find_hot_keys
from ratecast.spec import QUOTES, FeatureSpec


def window_features(
    spec: FeatureSpec, series: WindowSpec, drop_unlabelled: bool = False
) -> dict[str, Column]:
    """The features that depend on other rows, and the label.

    Means leave the current row out and need only one value. The label is 0 where the future is unknown,
    or null with ``drop_unlabelled``.
    """
    target = spec.target.lower()
    current = col(target)
    columns = {}
    for k in spec.lags:
        columns |= {
            f"{measure}_lag_{k}": lag(measure, k).over(series)
            for measure in spec.measure_columns
        }
    for k in spec.windows:
        previous = series.rowsBetween(-k, -1)
        columns |= {
            f"{measure}_ma_{k}": avg(measure).over(previous)
            for measure in spec.measure_columns
        }
    for k in spec.changes:
        columns[f"{target}_change_{k}"] = current - lag(target, k).over(series)
    rises = (lead(target, spec.horizon).over(series) > current).cast("int")
    columns[spec.label] = rises if drop_unlabelled else coalesce(rises, lit(0))
    return columns


def is_complete(spec: FeatureSpec) -> Column:
    """Whether a row has every feature and its label.

    A mean that covers one of the lags is present whenever that lag is, and is not tested. A query that
    does not return the means is thus spared computing them.
    """
    nearest_lag = min(spec.lags, default=spec.history + 1)
    implied = {
        f"{measure}_ma_{k}"
        for measure in spec.measure_columns
        for k in spec.windows
        if k >= nearest_lag
    }
    needed = [column for column in (*spec.columns, spec.label) if column not in implied]
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in needed))


def with_calendar(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the weekday features, if the spec derives them from a time column."""
    return (
        rows.withColumns(weekday_columns(spec.time_column))
        if spec.calendar and spec.time_column
        else rows
    )


def validate_series(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``rows``, known to have the columns of the spec, with every missing measure as null."""
    return null_non_finite(
        require_columns(rows, spec.input_columns, "the series table"),
        spec.measure_columns,
    )


def with_features(
    rows: DataFrame,
    spec: FeatureSpec = QUOTES,
    hot: HotKeys | None = None,
    drop_unlabelled: bool = False,
    placement: Placement | None = None,
) -> OrderedRows:
    """Every input row with ``pos``, its features and its label. A feature that lacks history is null."""
    columns = partial(window_features, spec, drop_unlabelled=drop_unlabelled)
    neighbours = BoundedWindowColumns(columns, spec.history, spec.horizon, wide=True)
    series = validate_series(rows, spec)
    ordered = order_series(
        series,
        spec.keys,
        spec.order_by,
        neighbours=neighbours,
        hot=hot,
        placement=placement,
    )
    return ordered.transform(lambda part: with_calendar(part, spec))


def feature_rows(
    rows: DataFrame, spec: FeatureSpec = QUOTES, drop_unlabelled: bool = False
) -> DataFrame:
    """The rows that a model can use: those with every feature. ``pos`` is still the place in the full series."""
    return _get_complete_rows(rows, spec, None, drop_unlabelled).to_frame()


def numbered_feature_rows(
    rows: DataFrame,
    spec: FeatureSpec = QUOTES,
    hot: HotKeys | None = None,
    drop_unlabelled: bool = False,
) -> DataFrame:
    """``feature_rows``, ready to be split: ``feature_pos`` renumbers the ``feature_count`` rows of each series."""
    return (
        _get_complete_rows(rows, spec, hot, drop_unlabelled)
        .renumber("feature_pos", "feature_count")
        .to_frame()
    )


def get_latest_features(rows: DataFrame, spec: FeatureSpec = QUOTES) -> DataFrame:
    """The last row of each series with its features, complete or not. Only its recent history is shuffled."""
    recent = get_last_rows(
        validate_series(rows, spec), spec.keys, spec.order_by, spec.history + 1
    )
    series = Window.partitionBy(*spec.keys).orderBy(desc("recency"))
    newest = recent.withColumns(window_features(spec, series)).where(
        col("recency") == 1
    )
    return with_calendar(newest.drop("recency"), spec)


def point_in_time_features(
    rows: DataFrame, arrival: str, spec: FeatureSpec = QUOTES
) -> DataFrame:
    """Per series and time ``as_of`` in the column ``arrival``, the ``newest_features`` of the rows known by then.

    ``known_rows`` counts those, and the label is that of the whole series. The rows are swept once in their order
    of arrival, keeping the last few in series order, so no row is joined to its past.
    """
    hot = find_hot_keys(rows, spec.keys) if spec.keys else None
    needed = validate_series(rows, spec).select(
        *spec.input_columns, col(arrival).alias("as_of")
    )
    own_columns = [
        column
        for column in (*spec.input_columns, spec.label)
        if column not in spec.keys
    ]
    placed = with_features(needed, spec, hot).to_frame()
    placed = placed.select(
        *spec.keys, "as_of", "pos", struct("pos", *own_columns).alias("row")
    )

    def next_arrival(arrivals: WindowSpec) -> dict[str, Column]:
        return {"next_as_of": lead("as_of").over(arrivals)}

    swept = order_series(
        placed,
        spec.keys,
        ("as_of", "pos"),
        "arrival_no",
        BoundedWindowColumns(next_arrival, ahead=1),
        hot,
        False,
    )
    tails = swept.running_largest("tail", "row", spec.history + 1).to_frame()
    newest = tails.where(~col("next_as_of").eqNullSafe(col("as_of"))).selectExpr(
        *spec.keys,
        "as_of",
        "arrival_no + 1 AS known_rows",
        *(f"tail[0].`{column}` AS `{column}`" for column in own_columns),
        *(f"{sql} AS `{name}`" for name, sql in _tail_features(spec).items()),
    )
    return with_calendar(newest, spec)


def features_per_measure(rows: DataFrame, spec: FeatureSpec = QUOTES) -> DataFrame:
    """Make every measure its own target: one row per input row and ``measure``, with features of ``value``.

    The measures share one sort, and are unpivoted only after the windows.
    """
    alone = {
        name: replace(spec, measures=(name,), target=name, calendar=False)
        for name in spec.measures
    }
    generic = replace(spec, measures=("value",), target="value", calendar=False)

    def columns(series: WindowSpec) -> dict[str, Column]:
        return {
            name: value
            for one in alone.values()
            for name, value in window_features(one, series).items()
        }

    def as_generic(one: FeatureSpec) -> Column:
        renames = zip(
            (*one.columns, one.label), (*generic.columns, generic.label), strict=True
        )
        return struct(
            lit(one.target).alias("measure"),
            *(expr(f"`{old}` AS {new}") for old, new in renames),
        )

    neighbours = BoundedWindowColumns(columns, spec.history, spec.horizon, wide=True)
    series = validate_series(rows, spec).select(*spec.input_columns)
    wide = order_series(
        series, spec.keys, spec.order_by, neighbours=neighbours
    ).to_frame()
    long = wide.select(
        *spec.keys, "pos", inline(array(*map(as_generic, alone.values())))
    )
    return long.where(is_complete(generic))


def direction_labels(
    rows: DataFrame, horizons: Sequence[int], spec: FeatureSpec = QUOTES
) -> DataFrame:
    """One row per input row and ``horizon`` at which the target is known both now and then."""
    target = spec.target.lower()
    future = f"future_{target}"

    def columns(series: WindowSpec) -> dict[str, Column]:
        ahead = (
            struct(lit(k).alias("horizon"), lead(target, k).over(series).alias(future))
            for k in horizons
        )
        return {"ahead": array(*ahead)}

    series = validate_series(rows, spec).select(
        *dict.fromkeys((*spec.keys, *spec.order_by, target))
    )
    ordered = order_series(
        series,
        spec.keys,
        spec.order_by,
        neighbours=BoundedWindowColumns(columns, ahead=max(horizons)),
    )
    pairs = (
        ordered.to_frame()
        .select(*spec.keys, "pos", target, inline("ahead"))
        .dropna(subset=[target, future])
    )
    label = (col(future) > col(target)).cast("int")
    return pairs.select(
        *spec.keys, "pos", "horizon", target, future, label.alias("label")
    )


def feature_array(names: Sequence[str]) -> Column:
    """The named features as one array of doubles."""
    return expr(
        f"CAST(array({', '.join(f'`{name.lower()}`' for name in names)}) AS array<double>)"
    )


def _tail_features(spec: FeatureSpec) -> dict[str, str]:
    """``window_features`` as SQL over ``tail``, an array of a row and those before it, newest first."""

    def back(measure: str, k: int) -> str:
        return f"get(tail, {k}).`{measure}`"

    def mean(measure: str, k: int) -> str:
        values = [back(measure, distance) for distance in range(k, 0, -1)]
        total, count = (
            " + ".join(term.format(value) for value in values)
            for term in ("nvl({}, 0)", "nvl2({}, 1, 0)")
        )
        return f"try_divide({total}, {count})"

    target = spec.target.lower()
    return {
        **{
            f"{measure}_lag_{k}": back(measure, k)
            for k in spec.lags
            for measure in spec.measure_columns
        },
        **{
            f"{measure}_ma_{k}": mean(measure, k)
            for k in spec.windows
            for measure in spec.measure_columns
        },
        **{
            f"{target}_change_{k}": f"{back(target, 0)} - {back(target, k)}"
            for k in spec.changes
        },
    }


def _get_complete_rows(
    rows: DataFrame, spec: FeatureSpec, hot: HotKeys | None, drop_unlabelled: bool
) -> OrderedRows:
    needed = require_columns(rows, spec.input_columns, "the series table").select(
        *spec.input_columns
    )
    return with_features(needed, spec, hot, drop_unlabelled).where(is_complete(spec))
