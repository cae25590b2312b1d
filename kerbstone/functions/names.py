"""Refer to columns by their literal names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a top-level column name, which may contain dots or backticks."""
    if isinstance(value, Column):
        return value
    # `F.expr` makes a fifth as many JVM calls as `F.col`, which adds up on wide tables.
    return F.expr("`" + value.replace("`", "``") + "`")
