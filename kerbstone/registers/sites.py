"""Columns shared by the terrace, premises and licence registers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import parse_number
from kerbstone.operators.columns import transform_columns, evaluate_once

# Metadata columns that record where and when a row was ingested.
LINEAGE_COLUMNS = (
    "row_no",
    "source_file",
    "landed_at",
    "snapshot_month",
    "record_no",
    "n_lines",
)

# Sentinel for missing text in the integrated table, the cleaned catalogue and the warehouse.
MISSING_TEXT = "nan"

COORDINATE_COLUMNS = ("coordenada_x_local", "coordenada_y_local")

# Each register has its own copy of these columns, and the values can differ between registers.
COLUMNS = {
    "desc_distrito_local": "string",
    "desc_barrio_local": "string",
    "desc_vial_edificio": "string",
    "num_edificio": "bigint",
    "coordenada_x_local": "string",
    "coordenada_y_local": "string",
    "desc_situacion_local": "string",
    "rotulo": "string",
}


def parse_coordinates(df: DataFrame) -> DataFrame:
    """Parse any coordinate columns as numbers. Unparseable values become null; placeholder values are kept."""
    return transform_columns(
        df, set(COORDINATE_COLUMNS) & set(df.columns), parse_number
    )


def with_point(df: DataFrame) -> DataFrame:
    """Replace the coordinate columns with `x` and `y` in metres. Both are null unless both parse as positive numbers."""
    parsed_df = evaluate_once(
        df, dict(zip("xy", map(parse_number, COORDINATE_COLUMNS), strict=True))
    ).drop(*COORDINATE_COLUMNS)
    return transform_columns(
        parsed_df,
        "xy",
        lambda axis: F.when((F.col("x") > 0) & (F.col("y") > 0), F.col(axis)),
    )


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates, replacing the coordinate columns with `x` and `y`."""
    return with_point(df).filter(F.col("x").isNotNull())
