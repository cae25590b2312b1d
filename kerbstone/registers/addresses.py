"""Normalise addresses for comparison."""

from pyspark.sql import Column, DataFrame

from kerbstone.functions.addresses import standardise_street
from kerbstone.functions.numbers import positive_or_null
from kerbstone.functions.text import clean_or_null
from kerbstone.registers import sites

ADDRESS_PARTS = ("district", "neighbourhood", "street", "house_number")
# Difference between adjacent house numbers on the same side of a street.
MAX_HOUSE_NUMBER_GAP = 2


def parse_address(raw_df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select row number, premises id, address parts, coordinates and `extra_columns`.

    Blanks and placeholders in the address become null.
    """
    parsed_df = sites.with_point(raw_df).withColumn(
        "street", clean_or_null("desc_vial_edificio")
    )
    return parsed_df.select(
        "row_no",
        "id_local",
        clean_or_null("desc_distrito_local").alias("district"),
        clean_or_null("desc_barrio_local").alias("neighbourhood"),
        standardise_street("street").alias("street"),
        positive_or_null("num_edificio").alias("house_number"),
        "x",
        "y",
        *extra_columns,
    )
