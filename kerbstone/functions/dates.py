"""Date parsing and date part extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column

_DAY_MONTH_YEAR_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a Gregorian date in d/M/yyyy format, with optional zero padding. Return null if invalid.

    The string is reordered and cast, so the result does not depend on the session's time parser policy.
    """
    text = column(text)
    return F.when(
        text.rlike(_DAY_MONTH_YEAR_PATTERN),
        F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def calendar_date(value: ColumnOrName) -> Column:
    """Cast a timestamp or ISO string to a date, returning null if invalid."""
    return column(value).try_cast("date")


def date_parts(date: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return the day, month and year of a date."""
    return F.dayofmonth(column(date)), F.month(column(date)), F.year(column(date))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds between two wall-clock timestamps, regardless of the session time zone."""
    return (column(end) - column(start)).cast("bigint")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index in which consecutive months differ by one, even across year boundaries."""
    return F.year(column(date)) * 12 + F.month(column(date))
