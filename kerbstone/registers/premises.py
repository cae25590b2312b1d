"""Schema and parsing for the business premises register."""

from pyspark.sql import DataFrame

from kerbstone.functions.numbers import parse_number
from kerbstone.operators.columns import STRING, columns_of_type, transform_columns
from kerbstone.registers import sites

COLUMNS = {
    "id_local": "bigint",
    **sites.COLUMNS,
    "desc_tipo_acceso": "string",
    "seccion_censal": "bigint",
    "planta": "bigint",
    "fachada_m": "string",
}
OPTIONAL = ("nombre_agrupacion", "num_puesto", "escalera", "observaciones")
REQUIRED = ("row_no", *COLUMNS)

# Placeholder for premises without a trade name, in its normalised form.
PLACEHOLDER_NAME = "sin rótulo"


def parse_frontage(raw_df: DataFrame) -> DataFrame:
    """Parse the frontage as a number if it is still a string column, as it is when read directly from a file."""
    return transform_columns(
        raw_df, columns_of_type(raw_df.select("fachada_m"), STRING), parse_number
    )
