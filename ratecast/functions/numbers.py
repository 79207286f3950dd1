"""Missing-value handling and numeric string parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, try_divide, when

# Missing-value markers used by spreadsheets and data tools. Matching is case-sensitive and does not trim whitespace.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain cast would also accept "71.5d", hexadecimal and "inf". Possessive quantifiers ensure linear-time matching.
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def is_missing_text(text: Column) -> Column:
    """Check whether the text is null or a missing-value marker."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null for invalid or non-finite values."""
    value = when(text.rlike(_NUMBER), text).try_cast("double")
    return when(F.abs(value) < math.inf, text.try_cast("double"))


def parse_decimal_comma(text: Column) -> Column:
    """Parse text with ``parse_number``, treating every comma as a decimal point."""
    return parse_number(replace(text, lit(","), lit(".")))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
