"""Standardise features by their mean and population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation and has no handling for near-constant features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ratecast.errors import TrainingError
from ratecast.models.newton import scales_of
from ratecast.operators.columns import require_columns
from ratecast.operators.features import feature_array


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales. ``names`` defines the model's feature order."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    train_size: int | None = None

    def _scaled_sql(self) -> list[str]:
        """Return a SQL expression per standardised feature. SQL is much faster to build than many ``Column`` calls."""
        params = zip(self.names, self.means, self.scales, strict=True)
        return [
            f"(`{name.lower()}` - {mean!r}D) / {scale!r}D"
            for name, mean, scale in params
        ]

    def scaled_array(self) -> Column:
        return expr(f"array({', '.join(self._scaled_sql())})")

    def scaled_vector(self) -> Column:
        """Return the standardised features as an MLlib vector column."""
        return array_to_vector(self.scaled_array())

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every feature column with its standardised values."""
        scaled_cols = {
            name.lower(): expr(sql)
            for name, sql in zip(self.names, self._scaled_sql(), strict=True)
        }
        return require_columns(df, self.names, "the feature table").withColumns(
            scaled_cols
        )


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a group: row count, and per-feature means and sums of squared deviations."""

    size: int
    means: np.ndarray
    squares: np.ndarray


def fit_scaler(train_df: DataFrame, names: Sequence[str]) -> Scaler:
    """Fit a scaler on the named features in a single pass."""
    return scaler_from_moments(
        names, list(feature_moments(train_df, names, [lit(True)]).values())
    )


def feature_moments(
    df: DataFrame, names: Sequence[str], group_cols: Sequence[str | Column]
) -> dict[tuple, Moments]:
    """Compute feature moments per group in a single pass.

    Results are collected to the driver, so the number of groups should be small. They can be merged into a
    scaler for any combination of groups without another scan.
    """
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector(feature_array(names))
    )
    summary_rows = (
        require_columns(df, names, "the feature table")
        .groupBy(*group_cols)
        .agg(summary)
        .collect()
    )
    return {
        tuple(group_key): Moments(
            n_rows, means.toArray(), variances.toArray() * (n_rows - 1)
        )
        for *group_key, (n_rows, means, variances) in summary_rows
    }


def scaler_from_moments(names: Sequence[str], moments: Sequence[Moments]) -> Scaler:
    """Build a scaler by merging per-group ``moments``."""
    n_rows = sum(group.size for group in moments)
    if not n_rows:
        raise TrainingError("there are no training rows to fit a scaler on")
    # Average the offsets from the first group's mean so the mean of a constant feature stays exact.
    means = (
        moments[0].means
        + sum(group.size * (group.means - moments[0].means) for group in moments)
        / n_rows
    )
    stddevs = np.sqrt(
        sum(
            group.squares + group.size * (group.means - means) ** 2 for group in moments
        )
        / n_rows
    )
    return Scaler(
        tuple(names),
        tuple(means.tolist()),
        tuple(scales_of(means, stddevs).tolist()),
        n_rows,
    )
