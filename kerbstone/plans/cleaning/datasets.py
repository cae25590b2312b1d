"""Clean terraces, licences and books, and export the results as CSV."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.cleaning import empty_as_null
from kerbstone.operators.sparsity import profile_completeness
from kerbstone.plans.cleaning.sparse_columns import drop_and_log_sparse_columns
from kerbstone.registers import books, licences, sites, terraces
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

PREPARED_TERRACES = "terraces_prepared"
DEDUPLICATED_LICENCES = "licences_deduplicated"
CLEAN_BOOKS = "books_clean"

EXPORTED_LICENCE_COLUMNS = (
    "row_no",
    "id_local",
    *licences.DIMENSION_ATTRIBUTES,
    "rotulo",
    "fecha_dec_lic",
    "desc_barrio_local",
    *sites.COORDINATE_COLUMNS,
    "observaciones",
)


def prepare_terraces(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse terrace areas and coordinates, and derive the total area and area ratio. Unparseable areas are rejected.

    The `terraces_prepared` export also includes every optional column that is at least 50% populated. Returns the
    core columns read back from the export.
    """
    raw = read_table(spark, source, "terraces", terraces.REQUIRED)
    output = Target(spark, target)
    store_prepared_terraces(
        terraces.prepare(
            drop_and_log_sparse_columns(raw, "terraces", terraces.REQUIRED, output)
        ),
        raw,
        output,
    )
    return (
        output.export(PREPARED_TERRACES)
        .read()
        .select(*terraces.REQUIRED, *terraces.DERIVED_COLUMNS)
    )


def dedup_licences(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate licences by premises, reference and trade name, keeping the first row.

    Rows with unparseable dates are rejected first, so an invalid row is never kept over a valid duplicate. The
    result is exported as `licences_deduplicated`, and the duplicate count is logged.
    """
    raw = read_table(spark, source, "licences", licences.REQUIRED_COLUMNS)
    output = Target(spark, target)
    profile = profile_completeness(
        raw, exclude={*licences.REQUIRED_COLUMNS, *sites.LINEAGE_COLUMNS}
    )
    dense = drop_and_log_sparse_columns(
        raw, "licences", licences.REQUIRED_COLUMNS, output, profile
    )
    store_deduplicated_licences(licences.prepare(dense), raw, profile.n_rows, output)
    return (
        output.export(DEDUPLICATED_LICENCES).read().select(*licences.REQUIRED_COLUMNS)
    )


def clean_books(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign sequential book ids, impute unknown page counts with the mean and normalise all text.

    Arrays and structs are serialised as compact JSON so that `books_clean` can be exported as plain CSV. Duplicate
    books are retained.
    """
    raw = read_table(spark, source, "books", ("row_no", *books.COLUMNS))
    output = Target(spark, target)
    store_clean_books(
        drop_and_log_sparse_columns(raw, "books", books.COLUMNS, output), output
    )
    return output.export(CLEAN_BOOKS).read().select("book_id", "row_no", *books.COLUMNS)


def export_licences_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the deduplicated licences with their free-text notes, and return the exported rows.

    Few CSV readers distinguish empty strings from nulls, so both are exported as an empty field.
    """
    raw = read_table(spark, source, "licences", EXPORTED_LICENCE_COLUMNS).select(
        *EXPORTED_LICENCE_COLUMNS
    )
    return (
        Target(spark, target)
        .export("licences")
        .store(empty_as_null(licences.prepare(raw)))
    )


def store_prepared_terraces(prepared: DataFrame, raw: DataFrame, target: Target) -> int:
    """Export the prepared terraces, quarantine the rejected raw rows and return the exported row count."""
    export = target.export(PREPARED_TERRACES)
    return run_concurrently(
        target.spark,
        lambda: export.replace(prepared),
        lambda: quarantine_terraces(raw, target),
    )[0]


def store_deduplicated_licences(
    prepared: DataFrame, raw: DataFrame, n_raw: int, target: Target
) -> int:
    """Export the prepared licences, quarantine rejects, log the duplicate count and return the exported row count."""
    export = target.export(DEDUPLICATED_LICENCES)
    n_exported, n_rejected = run_concurrently(
        target.spark,
        lambda: export.replace(prepared),
        lambda: quarantine_licences(raw, target),
    )
    target.log(
        "dedup_licences",
        n_rows=n_raw,
        n_rejected=n_rejected,
        duplicates_removed=n_raw - n_rejected - n_exported,
    )
    return n_exported


def store_clean_books(dense: DataFrame, target: Target) -> int:
    """Clean and export the books, and return the exported row count."""
    with ScratchSpace(target.spark) as scratch:
        return target.export(CLEAN_BOOKS).replace(books.prepare(dense, scratch))


def quarantine_terraces(raw: DataFrame, target: Target) -> int:
    """Set aside the terraces with an unreadable area, and return their number."""
    return target.quarantine("terraces").replace(terraces.screen(raw).rejected)


def quarantine_licences(
    raw: DataFrame, target: Target, dataset: str = "licences"
) -> int:
    """Quarantine licences with an unparseable date, and return the rejected row count."""
    return target.quarantine(dataset).replace(licences.validate_rows(raw).rejected)
