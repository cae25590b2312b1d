"""Numeric parsing and arithmetic that handles sentinel values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column

# Values that the source registers use for "unknown" in numeric columns.
SENTINEL_VALUES = (0, -1)

# Stricter than Spark's casts, which also accept "14d", "NaN" and leading or trailing tabs.
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
# Fast path for the common case: these values cannot overflow, so they skip the second cast for the finiteness check.
_SHORT_NUMBER_PATTERN = r"\A\d{1,18}+(?:[.,]\d++)?\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number with a decimal comma or point and no thousands separators. Return null if invalid.

    Values in an already numeric column are preserved.
    """
    text = column(text).cast("string")
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(
        text.rlike(_SHORT_NUMBER_PATTERN)
        | (text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf)),
        number,
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Return null if invalid."""
    return F.when(column(text).rlike(_INTEGER_PATTERN), column(text).try_cast("bigint"))


def positive_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is greater than 0, otherwise null."""
    return F.when(column(number) > 0, column(number))


def nan_as_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark counts NaN as a value and propagates it through sums."""
    return F.when(~F.isnan(column(number)), column(number))


def placeholders_as_null(
    number: ColumnOrName, placeholders: Sequence[float] = SENTINEL_VALUES
) -> Column:
    """Replace sentinel values that mean "unknown" with null."""
    return F.when(~column(number).isin(*placeholders), column(number))


def safe_log1p(number: ColumnOrName) -> Column:
    """Return ln(1 + x), or null if x is NaN or x <= -1."""
    return F.log1p(nan_as_null(number))


def log_scaled(number: ColumnOrName) -> Column:
    """Return ln(1 + x), or null if x is a sentinel value or the logarithm is undefined."""
    return safe_log1p(placeholders_as_null(number))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return F.try_divide(column(numerator), column(denominator))


def total(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column(number)), F.lit(0))


def descending_sort_key(integer: ColumnOrName) -> Column:
    """Return a sort key that reverses integer order and, unlike negation, cannot overflow."""
    return F.bitwise_not(column(integer))
