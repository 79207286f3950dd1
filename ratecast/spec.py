"""Feature definitions shared by training, evaluation and scoring."""

from __future__ import annotations

from dataclasses import dataclass

RATES = ("USD_RUB", "EUR_RUB", "GBP_RUB")
RATE_COLUMNS = tuple(rate.lower() for rate in RATES)
CALENDAR_FEATURES = ("day_of_week", "is_weekend")


@dataclass(frozen=True)
class FeatureSpec:
    """Defines how a table is grouped into series and which features are computed for each.

    A feature has a *name*, such as ``USD_RUB_MA_3``, which requests and saved models use. Its *column* is
    that name in lower case. Lags, windows, changes and the horizon are all measured in rows, not time.

    Attributes:
        keys: Columns that identify a series. If empty, the whole table is one series.
        order_by: Sort columns within a series. Rows that tie on all of them should be exact duplicates.
        measures: Names of the numeric series.
        target: The measure whose direction is predicted.
        lags: Row offsets for the lag features of each measure.
        windows: Window sizes for the moving averages of each measure over the preceding rows.
        changes: Row offsets over which the change in the target is computed.
        horizon: Number of rows the label looks ahead.
        calendar: Whether to include the day of week and the weekend flag as features.
        time_column: Date or timestamp column for the calendar features, or None if the table already has them.
    """

    keys: tuple[str, ...] = ("series_id",)
    order_by: tuple[str, ...] = ("quoted_at", "quote_id")
    measures: tuple[str, ...] = RATES
    target: str = "USD_RUB"
    lags: tuple[int, ...] = (1, 2, 3, 5, 7)
    windows: tuple[int, ...] = (3, 5, 7)
    changes: tuple[int, ...] = (1, 3)
    horizon: int = 1
    calendar: bool = True
    time_column: str | None = "quoted_at"

    def __post_init__(self) -> None:
        if self.target not in self.measures:
            raise ValueError(
                f"the target {self.target!r} is not one of the measures {self.measures}"
            )
        if not self.order_by:
            raise ValueError("a series needs at least one column to be ordered by")
        if min((*self.lags, *self.windows, *self.changes, self.horizon)) < 1:
            raise ValueError(
                "lags, windows, changes and the horizon must be at least one row"
            )

    @property
    def names(self) -> tuple[str, ...]:
        """The feature names in model input order."""
        return (
            *self.measures,
            *(CALENDAR_FEATURES if self.calendar else ()),
            *(f"{measure}_lag_{k}" for k in self.lags for measure in self.measures),
            *(f"{measure}_MA_{k}" for k in self.windows for measure in self.measures),
            *(f"{self.target}_change_{k}" for k in self.changes),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns in model input order."""
        return tuple(name.lower() for name in self.names)

    @property
    def measure_columns(self) -> tuple[str, ...]:
        return tuple(measure.lower() for measure in self.measures)

    @property
    def label(self) -> str:
        """The name of the label column, which is 1 when the target rises."""
        return f"{self.target.lower()}_target"

    @property
    def history(self) -> int:
        """The number of preceding rows needed to compute a row's features."""
        return max((*self.lags, *self.windows, *self.changes), default=0)

    @property
    def input_columns(self) -> tuple[str, ...]:
        """The input columns required to compute these features."""
        time_columns = (self.time_column,) if self.time_column else CALENDAR_FEATURES
        required = (
            *self.keys,
            *self.order_by,
            *(time_columns if self.calendar else ()),
            *self.measure_columns,
        )
        return tuple(dict.fromkeys(required))


# Spec for typed quotes with real timestamps.
QUOTES = FeatureSpec()

# Spec for the output of the cleaning jobs, which already has row positions and calendar columns.
PROCESSED = FeatureSpec(order_by=("pos",), time_column=None)
