"""Profile the files in a landing area before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.joins import null_safe_join
from kerbstone.operators.snapshots import union_all
from kerbstone.session import map_concurrently, session_settings
from kerbstone.sources.families import (
    BOOKS,
    FAMILIES,
    REGISTER_FAMILIES,
    RegisterFamily,
    family_of_file,
    month_of_file,
)
from kerbstone.sources.json_lines import JSON_SETTINGS, field_types
from kerbstone.sources.landing import open_landing
from kerbstone.storage.scratch import ScratchSpace, materialise


def source_files_by_family(spark: SparkSession, source: str) -> DataFrame:
    """List every source file with its family, month and size. The family is null for unrecognised files."""
    line_length = F.length("raw_line")
    lines_by_file = open_landing(spark, source).unnumbered_lines().groupBy("file_name")
    stats = lines_by_file.agg(
        F.count("*").alias("n_lines"),
        F.count_if(line_length == 0).alias("n_empty"),
        F.sum(line_length).alias("n_bytes"),
    )
    return stats.select(
        "file_name",
        family_of_file().alias("file_family"),
        month_of_file().alias("snapshot_month"),
        *stats.columns[1:]
    )


def infer_csv_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer the type (integer, numeric or text) of each column in each CSV family from all of its values."""
    landing = open_landing(spark, source)

    def infer_family_types(family: RegisterFamily) -> DataFrame:
        types = family.file_format.column_types(landing.lines(family.prefix))
        return types.select(F.lit(family.prefix).alias("file_family"), "*")

    return union_all(map_concurrently(spark, infer_family_types, REGISTER_FAMILIES))


def infer_json_field_types(spark: SparkSession, source: str) -> DataFrame:
    """Count lines and files per catalogue field and JSON type, to detect mixed-type and sparse fields."""
    with session_settings(spark, JSON_SETTINGS):
        fields = field_types(open_landing(spark, source).lines(BOOKS.prefix)).groupBy(
            "field_name", "json_type"
        )
        return materialise(
            fields.agg(
                F.count("*").alias("n_lines"),
                F.count_distinct("file_name").alias("n_files"),
            )
        )


def count_rejected_lines_by_reason(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines that a load would reject, per file and reason, so suppliers know what to fix."""
    with session_settings(spark, JSON_SETTINGS), ScratchSpace(spark) as scratch:
        landing = open_landing(spark, source, scratch)
        parsed = map_concurrently(
            spark,
            lambda family: family.parse(family.lines(landing, scratch), scratch),
            FAMILIES,
        )
        reasons = union_all(lines.rejected for lines in parsed).groupBy(
            "file_name", "reason"
        )
        return materialise(
            reasons.agg(
                F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
            )
        )


def detect_header_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report added, missing and reordered columns in each CSV file, relative to its family's first file.

    Column names are compared case-insensitively. `reordered` considers only the columns present in both headers.
    """
    landing = open_landing(spark, source)
    headers = union_all(
        family.file_format.header_lines(landing.first_lines(family.prefix)).select(
            "file_name",
            F.lit(family.prefix).alias("file_family"),
            F.split("header", family.file_format.separator).alias("names"),
        )
        for family in REGISTER_FAMILIES
    )
    baselines = headers.groupBy("file_family").agg(
        F.min_by("names", "file_name").alias("baseline")
    )
    return null_safe_join(headers, baselines, ["file_family"]).select(
        "file_name",
        "file_family",
        F.size("names").alias("n_columns"),
        F.sort_array(F.array_except("names", "baseline")).alias("added_columns"),
        F.sort_array(F.array_except("baseline", "names")).alias("missing_columns"),
        (
            F.array_intersect("names", "baseline")
            != F.array_intersect("baseline", "names")
        ).alias("reordered"),
    )
