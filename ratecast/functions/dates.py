"""Date parsing and calendar features for real and synthetic dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    pmod,
    regexp_extract,
    weekday,
    when,
    year,
)

CALENDAR_START = dt.date(2020, 1, 1)
SATURDAY = 5

# Time-of-day buckets, mapped to their last hour (inclusive).
HOUR_BUCKETS = {"Night": 6, "Morning": 12, "Afternoon": 18, "Evening": 23}

_ISO_DATE = r"\A *+(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?: 00:00:00)? *+\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional ``00:00:00`` time. Return null for any other input."""
    return regexp_extract(text, _ISO_DATE, 1).try_cast("date")


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday and 0 for other days, where Monday is day 0."""
    return (day_of_week >= SATURDAY).cast("int")


def weekday_columns(time_col: Column | str) -> dict[str, Column]:
    """Derive ``day_of_week`` and ``is_weekend`` from a date or timestamp."""
    day_of_week = weekday(time_col)
    return {"day_of_week": day_of_week, "is_weekend": is_weekend(day_of_week)}


def synthetic_calendar(
    position: Column, start: dt.date = CALENDAR_START
) -> dict[str, Column]:
    """Derive ``date``, ``day_of_week`` and ``is_weekend``, treating each row position as a day offset from ``start``.

    Dates after year 9999 are null, but weekday features are still computed, so series of any length are supported.
    """
    day_of_week = ((position + start.weekday()) % 7).cast("int")
    date = when(
        position <= (dt.date.max - start).days,
        date_add(lit(start), position.cast("int")),
    )
    return {
        "date": date,
        "day_of_week": day_of_week,
        "is_weekend": is_weekend(day_of_week),
    }


def cyclic_bucket(
    position: Column, buckets: Mapping[str, int] = HOUR_BUCKETS
) -> Column:
    """Bucket a position in a repeating cycle. ``buckets`` maps labels to inclusive upper bounds in ascending order."""
    offset = pmod(position, lit(max(buckets.values()) + 1))
    return coalesce(
        *(when(offset <= upper_bound, label) for label, upper_bound in buckets.items())
    )


def hour_start(time_col: Column | str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour, avoiding the session time zone conversion in ``date_trunc``."""
    return make_timestamp_ntz(
        year(time_col), month(time_col), day(time_col), hour(time_col), lit(0), lit(0)
    )
