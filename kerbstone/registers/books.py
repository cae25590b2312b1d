"""Columns and cleaning rules for the book catalogue."""

from pyspark.sql import DataFrame

from kerbstone.operators.cleaning import impute_mean, normalise_text
from kerbstone.operators.numbering import number_rows
from kerbstone.registers import sites
from kerbstone.storage.scratch import ScratchSpace

# Columns kept in the cleaned catalogue regardless of sparsity, if present in the source.
COLUMNS = (
    "title",
    "isbn",
    "page_count",
    "pub_info",
    "pub_status",
    "authors",
    "categories",
    "long_description",
)
UNKNOWN_PAGES = 0


def fill_page_counts(books: DataFrame) -> DataFrame:
    """Impute unknown page counts with the truncated mean of the known values."""
    return impute_mean(books, "page_count", UNKNOWN_PAGES)


def prepare(raw_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replace source ids with surrogate keys numbered from 1 in file order, impute page counts and normalise text."""
    numbered_df = number_rows(
        raw_df.drop("source_id", "source_file"), "book_id", ["row_no"], scratch=scratch
    )
    return normalise_text(fill_page_counts(numbered_df), sites.MISSING_TEXT)
