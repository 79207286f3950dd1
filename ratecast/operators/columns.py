"""General-purpose schema checks and column transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from ratecast.errors import SchemaError
from ratecast.functions.numbers import finite


def require_columns(
    df: DataFrame, required: Iterable[str], description: str = "the table"
) -> DataFrame:
    """Return ``df`` if it has the required columns, or raise a ``SchemaError`` listing all missing ones."""
    present = {column.lower() for column in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise SchemaError(
            f"{description} lacks the columns {missing}; it has {df.columns}"
        )
    return df


def null_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values in the given columns with null."""
    return df.withColumns({column: finite(column) for column in columns})


def drop_missing_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is null, NaN or infinite."""
    return null_non_finite(df, columns).dropna(subset=list(columns))


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown inlines a projected expression into the filter, which would repeat expensive work
    such as parsing for every reference. Spark does not inline the output of a generator.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
