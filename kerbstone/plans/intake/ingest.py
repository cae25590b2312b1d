"""Ingest each file family into a typed table and quarantine malformed lines.

The jobs return the declared columns. The stored tables also include optional columns and any extra source columns.
With `multiline`, quoted fields may contain line breaks; without it, a line with an unclosed quote is rejected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.plans.intake.loader import FamilyLoader, line_number
from kerbstone.sources.families import BOOKS, LICENCES, PREMISES, TERRACES, FileFamily
from kerbstone.sources.landing import open_landing
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target


def ingest_terraces_csv(
    spark: SparkSession, source: str, target: str | None = None, multiline: bool = False
) -> DataFrame:
    """Load the Latin-1 terrace files, regardless of column order, and return one row per accepted line.

    Areas and coordinates remain strings, since the cleaning jobs decide which values are valid. Rows are written to
    the `terraces` table and malformed lines to the `terraces_lines` quarantine.
    """
    return _load(spark, source, target, TERRACES.with_line_breaks(multiline)).select(
        *_place(), *TERRACES.columns
    )


def ingest_premises_csv(
    spark: SparkSession, source: str, target: str | None = None, multiline: bool = False
) -> DataFrame:
    """Incrementally load new Latin-1 premises files and return the full stored table.

    Files are tracked by name, so the result does not depend on how they are batched across runs.
    """
    stored = _load(
        spark,
        source,
        target,
        PREMISES.with_line_breaks(multiline),
        FamilyLoader.load_new,
    )
    return stored.select(*_place(), *PREMISES.columns)


def ingest_licences_csv(
    spark: SparkSession, source: str, target: str | None = None, multiline: bool = False
) -> DataFrame:
    """Load the UTF-8 licence files for all months into one table, with one row per accepted line.

    A line in another encoding is quarantined rather than loaded with garbled names.
    """
    return _load(spark, source, target, LICENCES.with_line_breaks(multiline)).select(
        *_place(), *LICENCES.columns
    )


def ingest_licence_notes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load licence files with multiline quoted fields and return each record's source position and free text.

    `record_no` is the 1-based record index within the file, `line_no` is the record's first line, and `n_lines` is
    the number of lines it spans. Records with an unclosed quote are quarantined.
    """
    stored = _load(spark, source, target, LICENCES.with_line_breaks(True))
    value_columns = (
        "id_local",
        "ref_licencia",
        "observaciones",
        "rotulo",
        "fecha_dec_lic",
    )
    return stored.select(
        "source_file", "record_no", line_number(), "n_lines", *value_columns
    )


def ingest_books_jsonl(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the catalogue's JSON Lines files. On a type mismatch, the field is set to null and the record is kept."""
    published = F.col("pub_info.date_text").alias("published_text")
    summary = F.col("long_description").alias("summary")
    return _load(spark, source, target, BOOKS).select(
        *_place(),
        "source_id",
        "title",
        "isbn",
        "page_count",
        published,
        summary,
        "pub_status",
        "authors",
        "categories"
    )


def _load(
    spark: SparkSession,
    source: str,
    target: str | None,
    family: FileFamily,
    load_fn: Callable[[FamilyLoader], DataFrame] = FamilyLoader.load_all,
) -> DataFrame:
    with ScratchSpace(spark) as scratch:
        return load_fn(
            FamilyLoader(
                open_landing(spark, source, scratch), family, Target(spark, target)
            )
        )


def _place() -> tuple[Column, Column]:
    return F.col("source_file").alias("file_name"), line_number()
