"""Select, validate and reshape columns. Nothing here triggers a Spark job."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from kerbstone.errors import SchemaError
from kerbstone.functions.names import ColumnOrName, column
from kerbstone.functions.text import NESTED_TYPES

FLOAT_TYPES = (DoubleType, FloatType)
NUMERIC_TYPES = (NumericType,)
STRING = (StringType,)
TEXT_TYPES = (StringType, *NESTED_TYPES)


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset: str = "The input"
) -> DataFrame:
    """Return `df` unchanged, or raise a `SchemaError` listing every missing column."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaError(f"{dataset} lacks required columns: {', '.join(missing)}")
    return df


def columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the top-level columns of the given types, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def project(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select and alias columns or expressions, given as {alias: source}."""
    return df.select(*(column(source).alias(name) for name, source in columns.items()))


def transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each given column with `transform(name)`, preserving column order."""
    expressions = {name: transform(name) for name in columns}
    return df.withColumns(expressions) if expressions else df


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimiser inlines a regular column's expression into every filter that references it. It does not inline
    generator output, so the expressions are wrapped in a generator that yields exactly one row.
    """
    computed = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(column(name) for name in df.columns if name not in columns),
        F.inline(F.array(computed)),
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[ColumnOrName],
    value_cols: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Unpivot to one row per input row and entry of `value_cols`, with `id_cols`, `column_name` and `value`."""
    exploded = F.posexplode(F.array(*map(column, value_cols.values()))).alias(
        "column_name", "value"
    )
    names = F.array(*map(F.lit, value_cols))
    return df.select(*map(column, id_cols), exploded).withColumn(
        "column_name", F.get(names, "column_name")
    )
