"""Schema and transformations for the pavement terrace register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column
from kerbstone.functions.numbers import parse_number, positive_or_null, safe_divide
from kerbstone.functions.text import clean
from kerbstone.operators.cleaning import ValidationResult, parse_or_reject
from kerbstone.operators.duplicates import keep_first
from kerbstone.registers import sites

COLUMNS = {
    "id_terraza": "bigint",
    "id_local": "bigint",
    **sites.COLUMNS,
    "cod_postal": "bigint",
    "desc_nombre": "string",
    "desc_situacion_terraza": "string",
    "desc_periodo_terraza": "string",
    "desc_ubicacion_terraza": "string",
    "superficie_es": "string",
    "mesas_es": "bigint",
    "sillas_es": "bigint",
}
OPTIONAL = ("hora_cierre", "superficie_ra", "mesas_ra", "sillas_ra", "observaciones")
REQUIRED = ("row_no", *COLUMNS)
DERIVED_COLUMNS = ("superficie_to", "ratio_superficie_id")
# Columns tracked for changes between snapshots.
STATE_COLUMNS = (
    "id_local",
    "desc_situacion_terraza",
    "superficie_es",
    "mesas_es",
    "sillas_es",
)
# The `terraces` table has no month column; it is the April 2021 snapshot.
FIRST_MONTH = 202104


def screen(raw_df: DataFrame) -> ValidationResult:
    """Parse the area as a number and reject rows where parsing fails."""
    return parse_or_reject(raw_df, "superficie_es", parse_number)


def known_area() -> Column:
    """Return the area if it parses as a positive number, otherwise null."""
    return positive_or_null(parse_number("superficie_es"))


def total_area(
    first: ColumnOrName = "superficie_es", second: ColumnOrName | None = None
) -> Column:
    """Sum two areas, returning null if either is null. The default doubles the seasonal area, as the register's total does."""
    return column(first) * 2 if second is None else column(first) + column(second)


def prepare(raw_df: DataFrame) -> DataFrame:
    """Return the accepted terraces with numeric area and coordinates, adding the total area and its ratio to the id."""
    return sites.parse_coordinates(screen(raw_df).accepted).withColumns(
        {
            "superficie_to": total_area(),
            "ratio_superficie_id": safe_divide(total_area(), "id_terraza"),
        }
    )


def normalise_state(raw_df: DataFrame) -> DataFrame:
    """Normalise `STATE_COLUMNS` for comparison: clean the status and parse the area (null if unparseable)."""
    status_column = "desc_situacion_terraza"
    return raw_df.withColumns(
        {
            status_column: clean(status_column),
            "superficie_es": parse_number("superficie_es"),
        }
    )


def union_snapshots(
    first_df: DataFrame, first_month: int, later_df: DataFrame
) -> DataFrame:
    """Union the raw state columns of the first and later snapshots, flagging the latter with `is_later`."""
    columns = ["id_terraza", "snapshot_month", "is_later", "row_no", *STATE_COLUMNS]
    first_df = first_df.withColumns(
        {"snapshot_month": F.lit(first_month), "is_later": F.lit(False)}
    ).select(*columns)
    return first_df.unionByName(
        later_df.withColumn("is_later", F.lit(True)).select(*columns)
    )


def get_monthly_state(snapshots_df: DataFrame) -> DataFrame:
    """Return the normalised state from the first row per non-null terrace id and month in `union_snapshots` output."""
    deduped_df = keep_first(
        snapshots_df.dropna(subset="id_terraza"),
        ["id_terraza", "snapshot_month"],
        ["is_later", "row_no"],
    )
    return normalise_state(deduped_df.drop("is_later", "row_no"))


def deduplicate(raw_df: DataFrame) -> DataFrame:
    """Keep the first row in file order for each terrace id. Rows with a null id are dropped."""
    return keep_first(raw_df.dropna(subset="id_terraza"), ["id_terraza"], ["row_no"])
