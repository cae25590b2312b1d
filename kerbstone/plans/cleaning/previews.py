"""Jobs that apply a single cleaning rule to a whole table, to preview its effect before a full run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.dates import calendar_date, date_parts, parse_date
from kerbstone.functions.numbers import safe_log1p, parse_number, placeholders_as_null
from kerbstone.functions.text import as_text, clean
from kerbstone.functions.validity import parse_strict
from kerbstone.operators.cleaning import select_valid_values, log_scale, normalise_text
from kerbstone.operators.columns import (
    NUMERIC_TYPES,
    columns_of_type,
    transform_columns,
    project,
)
from kerbstone.operators.duplicates import distinct_rows, count_duplicates
from kerbstone.operators.numbering import number_rows
from kerbstone.operators.tiling import tiled_join_with_suffixes
from kerbstone.plans.cleaning.datasets import quarantine_terraces
from kerbstone.registers import books, licences, pairs, sites, terraces
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import materialise
from kerbstone.storage.target import Target
from kerbstone.warehouse.model import TERRACE_COLUMN_MAPPING


def numeric_premises_columns(spark: SparkSession, source: str) -> DataFrame:
    """Select the premises columns that have a numeric data type."""
    raw = read_table(spark, source, "premises")
    return raw.select(*columns_of_type(raw, NUMERIC_TYPES))


def terraces_under_warehouse_names(spark: SparkSession, source: str) -> DataFrame:
    """Select and rename the terrace columns in the warehouse mapping, leaving their values unchanged."""
    return project(
        read_table(spark, source, "terraces"),
        {new: old for old, new in TERRACE_COLUMN_MAPPING.items()},
    )


def seating_without_placeholders(spark: SparkSession, source: str) -> DataFrame:
    """Return each terrace's table and chair counts, replacing the placeholders 0 and -1 with null."""
    seating_columns = ("mesas_es", "sillas_es")
    return transform_columns(
        read_table(spark, source, "terraces").select("row_no", *seating_columns),
        seating_columns,
        placeholders_as_null,
    )


def log_scaled_terraces(spark: SparkSession, source: str) -> DataFrame:
    """Log-scale the terrace columns that are numeric in the source schema, excluding lineage columns."""
    return log_scale(
        read_table(spark, source, "terraces"), exclude=sites.LINEAGE_COLUMNS
    )


def log_frontages(spark: SparkSession, source: str) -> DataFrame:
    """Compute ln(1 + x) of each frontage without nulling placeholders, so 0 maps to 0."""
    return read_table(spark, source, "premises").select(
        "row_no", safe_log1p("fachada_m").alias("log_fachada_m")
    )


def total_areas(
    spark: SparkSession, source: str, second_area: str = "superficie_es"
) -> DataFrame:
    """Return each valid terrace's seasonal area and its sum with `second_area`, which defaults to the same column."""
    valid_terraces = terraces.screen(
        read_table(spark, source, "terraces", [second_area])
    ).accepted
    total = terraces.total_area("superficie_es", parse_number(second_area))
    return valid_terraces.select(
        "row_no", "superficie_es", total.alias("superficie_to")
    )


def area_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Return each valid terrace's total area divided by its id, or null if the id is 0."""
    return terraces.prepare(read_table(spark, source, "terraces")).select(
        "row_no", "id_terraza", *terraces.DERIVED_COLUMNS
    )


def mean_page_count(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean and the number of known page counts."""
    known_page_counts = select_valid_values(
        read_table(spark, source, "books"), "page_count", books.UNKNOWN_PAGES
    )
    return known_page_counts.agg(
        F.avg("page_count").alias("mean_page_count"), F.count("*").alias("n_known")
    )


def filled_page_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each book's page count, imputing unknown values with the truncated mean."""
    return books.fill_page_counts(
        read_table(spark, source, "books").select("row_no", "page_count")
    )


def numbered_books(spark: SparkSession, source: str) -> DataFrame:
    """Return each book's new sequential id alongside its source id."""
    return number_rows(
        read_table(spark, source, "books").select("row_no", "source_id"),
        "book_id",
        ["row_no"],
    )


def book_values_as_text(spark: SparkSession, source: str) -> DataFrame:
    """Convert the numeric, array and struct book attributes to strings."""
    columns = ("page_count", "pub_info", "authors", "categories")
    raw = read_table(spark, source, "books").select("row_no", *columns)
    return transform_columns(
        raw, columns, lambda name: as_text(name, raw.schema[name].dataType)
    )


def licences_with_clean_text(spark: SparkSession, source: str) -> DataFrame:
    """Normalise every licence string column and fill missing text with a placeholder."""
    return normalise_text(read_table(spark, source, "licences"), sites.MISSING_TEXT)


def clean_trade_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each licence's trade name before and after cleaning."""
    return read_table(spark, source, "licences").select(
        "row_no", "rotulo", clean("rotulo").alias("cleaned")
    )


def numeric_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Parse premises coordinates as numbers, returning null for unparseable values."""
    return sites.parse_coordinates(
        read_table(spark, source, "premises").select(
            "row_no", *sites.COORDINATE_COLUMNS
        )
    )


def parsed_areas(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse terrace areas as numbers. Unparseable rows are quarantined, or fail the job if `strict` is set."""
    raw = read_table(spark, source, "terraces")
    if strict:
        return materialise(
            raw.select(
                "row_no",
                parse_strict("superficie_es", parse_number).alias("superficie_es"),
            )
        )
    output = Target(spark, target)
    output.log("parsed_areas", n_rejected=quarantine_terraces(raw, output))
    return terraces.screen(raw).accepted.select("row_no", "superficie_es")


def decision_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each licence's raw decision date and its parsed value, which is null if parsing fails."""
    raw = read_table(spark, source, "licences")
    return raw.select(
        "row_no", "fecha_dec_lic", parse_date("fecha_dec_lic").alias("fecha")
    )


def decision_date_parts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the day, month and year from each licence's decision date."""
    return (
        decision_dates(spark, source)
        .select("row_no", *date_parts("fecha"))
        .toDF("row_no", "dia", "mes", "anio")
    )


def arrival_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the landing date of each row in the next licence snapshot."""
    return read_table(spark, source, "licences_next").select(
        "row_no", calendar_date("landed_at").alias("landed_on")
    )


def first_raw_licences(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the raw licences without parsing or validating them first."""
    return licences.deduplicate(read_table(spark, source, "licences"))


def licence_duplicate_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw licence rows, and how many of them deduplication keeps and removes."""
    return count_duplicates(read_table(spark, source, "licences"), licences.DEDUP_KEY)


def distinct_premises(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the premises on all non-lineage columns."""
    return distinct_rows(
        read_table(spark, source, "premises").drop(*sites.LINEAGE_COLUMNS)
    )


def raw_terrace_licence_join(spark: SparkSession, source: str) -> DataFrame:
    """Join raw terraces to raw licences to show which columns get a suffix."""
    return tiled_join_with_suffixes(
        read_table(spark, source, "terraces"),
        read_table(spark, source, "licences"),
        pairs.JOIN_KEY,
    )


def export_raw_terraces(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the raw terraces to CSV, including notes, and return the exported rows."""
    return (
        Target(spark, target)
        .export("terraces")
        .store(read_table(spark, source, "terraces"))
    )
