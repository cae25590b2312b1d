"""Profile column completeness and drop sparse columns."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.names import column
from kerbstone.operators.cleaning import nan_to_null

MIN_FILL_RATE = 0.5


@dataclass(frozen=True)
class CompletenessProfile:
    """A table's row count and the number of non-missing values in each profiled column."""

    n_rows: int
    n_filled: dict[str, int]

    def sparse(self, min_fill_rate: float = MIN_FILL_RATE) -> list[str]:
        """Return the columns with a fill rate below `min_fill_rate`. An empty table has no sparse columns."""
        return [
            name
            for name, n_filled in self.n_filled.items()
            if n_filled < min_fill_rate * self.n_rows
        ]

    def without(self, columns: Collection[str]) -> Self:
        """Return a copy of the profile that excludes `columns`."""
        return replace(
            self,
            n_filled={
                name: n for name, n in self.n_filled.items() if name not in columns
            },
        )


def profile_completeness(
    df: DataFrame, exclude: Collection[str] = ()
) -> CompletenessProfile:
    """Count each column's non-null, non-NaN values in a single pass. Excluded columns are not read."""
    columns = [name for name in df.columns if name not in exclude]
    n_rows, *n_filled = (
        nan_to_null(df)
        .agg(F.count("*"), *(F.count(column(name)) for name in columns))
        .first()
    )
    return CompletenessProfile(n_rows, dict(zip(columns, n_filled, strict=True)))


def drop_sparse(
    df: DataFrame, keep: Collection[str] = (), min_fill_rate: float = MIN_FILL_RATE
) -> DataFrame:
    """Drop the columns with a fill rate below `min_fill_rate`, except those in `keep`."""
    return df.drop(*profile_completeness(df, exclude=keep).sparse(min_fill_rate))
