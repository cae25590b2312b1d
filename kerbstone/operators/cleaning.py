"""Row-level cleaning of DataFrames."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.names import column
from kerbstone.functions.numbers import log_scaled, nan_as_null
from kerbstone.functions.text import as_text, clean
from kerbstone.functions.validity import Parser, unreadable
from kerbstone.operators.columns import (
    FLOAT_TYPES,
    NUMERIC_TYPES,
    STRING,
    TEXT_TYPES,
    columns_of_type,
    transform_columns,
)


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows keep their original values and gain a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def parse_or_reject(rows: DataFrame, col_name: str, parser: Parser) -> ValidationResult:
    """Parse one column and reject the rows that fail to parse. Missing values are accepted."""
    is_malformed = unreadable(col_name, parser)
    return ValidationResult(
        accepted=rows.filter(~is_malformed).withColumn(col_name, parser(col_name)),
        rejected=rows.filter(is_malformed).withColumn(
            "reason", F.lit(f"unreadable {col_name}")
        ),
    )


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return transform_columns(rows, columns_of_type(rows, FLOAT_TYPES), nan_as_null)


def empty_as_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return transform_columns(
        rows,
        columns_of_type(rows, STRING),
        lambda name: F.nullif(column(name), F.lit("")),
    )


def log_scale(rows: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Apply ln(1 + x) to every numeric column, treating sentinel values as missing."""
    return transform_columns(
        rows, columns_of_type(rows, NUMERIC_TYPES, exclude), log_scaled
    )


def normalise_text(
    rows: DataFrame, null_as: str | None = None, exclude: Collection[str] = ()
) -> DataFrame:
    """Serialise arrays, maps and structs to JSON, then clean every string column."""
    text_cols = columns_of_type(rows, TEXT_TYPES, exclude)
    return transform_columns(
        rows,
        text_cols,
        lambda name: clean(as_text(name, rows.schema[name].dataType), null_as),
    )


def select_valid_values(
    rows: DataFrame, col_name: str, sentinel: float = 0
) -> DataFrame:
    """Select one numeric column, filtering out nulls, NaN and the sentinel value."""
    return nan_to_null(rows.select(column(col_name))).filter(
        column(col_name) != sentinel
    )


def impute_mean(rows: DataFrame, col_name: str, sentinel: float = 0) -> DataFrame:
    """Replace a sentinel value with the mean of the valid values, truncated toward zero.

    Nulls stay null, and the sentinel is kept if there are no valid values. The sum uses decimal arithmetic, so
    neither overflow nor summation order can change the truncated result.
    """
    truncated_mean = F.call_function(
        "div",
        F.sum(column(col_name).cast("decimal(38, 6)")),
        F.nullifzero(F.count("*")),
    )
    mean = (
        select_valid_values(rows, col_name, sentinel)
        .agg(F.coalesce(truncated_mean, F.lit(sentinel)))
        .scalar()
    )
    imputed = F.when(
        column(col_name) == sentinel, mean.cast(rows.schema[col_name].dataType)
    ).otherwise(column(col_name))
    return rows.withColumn(col_name, imputed)
