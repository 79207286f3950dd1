"""Feature engineering job: build the training and evaluation tables from a series table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.operators.features import feature_rows, numbered_feature_rows
from ratecast.operators.splits import chronological_split
from ratecast.sources.tables import write_table
from ratecast.spec import QUOTES, FeatureSpec


def table_columns(spec: FeatureSpec) -> tuple[str, ...]:
    """Return the feature table's columns in order: row identifiers, time, features and label."""
    return tuple(
        dict.fromkeys(
            (*spec.keys, "pos", *reversed(spec.order_by), *spec.columns, spec.label)
        )
    )


def write_features(
    series_df: DataFrame, output: str, spec: FeatureSpec = QUOTES
) -> DataFrame:
    """Overwrite the ``features`` table under ``output``, and return it."""
    return write_table(
        feature_rows(series_df, spec).select(*table_columns(spec)), f"{output}/features"
    )


def write_split(
    series_df: DataFrame, output: str, spec: FeatureSpec = QUOTES
) -> DataFrame:
    """Overwrite the ``split_features`` table, partitioned by ``split`` so that train and test can be read separately."""
    split_df = chronological_split(numbered_feature_rows(series_df, spec))
    output_df = split_df.select(*table_columns(spec), "feature_pos", "split")
    return write_table(output_df, f"{output}/split_features", ["split"])
