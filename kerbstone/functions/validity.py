"""Distinguish missing values from unparseable values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column

Parser = Callable[[ColumnOrName], Column]


def unreadable(text: ColumnOrName, parser: Parser) -> Column:
    """Check whether the value is non-null and `parser` fails to parse it. The result is never null."""
    return column(text).isNotNull() & parser(text).isNull()


def parse_strict(column_name: str, parser: Parser) -> Column:
    """Parse a column, failing the query on the first unparseable value. Nulls are preserved."""
    error_message = F.concat(
        F.lit(f"Unreadable value in {column_name}: "),
        column(column_name).cast("string"),
    )
    return F.coalesce(
        parser(column_name),
        F.when(column(column_name).isNotNull(), F.raise_error(error_message)),
    )
