"""Schema and cleaning rules for the licence register."""

from datetime import date

from pyspark.sql import Column, DataFrame

from kerbstone.functions.dates import parse_date
from kerbstone.functions.text import clean, clean_or_null
from kerbstone.operators.cleaning import (
    ValidationResult,
    normalise_text,
    parse_or_reject,
)
from kerbstone.operators.columns import evaluate_once
from kerbstone.operators.duplicates import keep_first
from kerbstone.registers import sites

COLUMNS = {
    "id_local": "bigint",
    "ref_licencia": "string",
    "desc_tipo_licencia": "string",
    "desc_tipo_situacion_licencia": "string",
    "fecha_dec_lic": "string",
    **sites.COLUMNS,
}
OPTIONAL_COLUMNS = ("aforo", "nombre_agrupacion", "canal_solicitud", "observaciones")
REQUIRED_COLUMNS = ("row_no", *COLUMNS)

# The source tables that hold full snapshots of the register, oldest first.
SNAPSHOTS = ("licences", "licences_next")

# Rows with identical raw values in these columns are duplicates.
DEDUP_KEY = ("id_local", "ref_licencia", "rotulo")
# Identifies a licence across snapshots; see `filter_complete_keys`.
BUSINESS_KEY = ("id_local", "ref_licencia")
STATUS_COLUMN = "desc_tipo_situacion_licencia"
DIMENSION_ATTRIBUTES = ("ref_licencia", "desc_tipo_licencia", STATUS_COLUMN)

# Cleaned status values, and the sentinel date for undecided licences.
GRANTED = "concedida"
REFUSED = "denegada"
UNDECIDED_DATE = date(1900, 1, 1)


def validate_rows(raw_df: DataFrame) -> ValidationResult:
    """Parse the decision date, and reject rows where it is unparseable."""
    return parse_or_reject(raw_df, "fecha_dec_lic", parse_date)


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep the first row in file order for each combination of premises, licence reference and trade name."""
    return keep_first(df, DEDUP_KEY, ["row_no"])


def prepare(raw_df: DataFrame) -> DataFrame:
    """Return valid, deduplicated licences with parsed decision dates and numeric coordinates."""
    return sites.parse_coordinates(deduplicate(validate_rows(raw_df).accepted))


def filter_complete_keys(raw_df: DataFrame) -> DataFrame:
    """Clean the licence reference, and drop rows with a null premises id or licence reference."""
    return evaluate_once(
        raw_df, {"ref_licencia": clean_or_null("ref_licencia")}
    ).dropna(subset=BUSINESS_KEY)


def select_dimension_attributes(
    raw_df: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Select row number, licence reference, type, status and `extra_columns`, normalising text for the warehouse."""
    return normalise_text(
        raw_df.select("row_no", *DIMENSION_ATTRIBUTES, *extra_columns),
        sites.MISSING_TEXT,
    )


def status() -> Column:
    """Return the cleaned licence status column."""
    return clean(STATUS_COLUMN)
