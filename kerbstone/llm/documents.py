"""Shared helpers for corpus operators: text expressions, document keys and scratch space for intermediate tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.session import session_settings
from kerbstone.storage.scratch import ScratchSpace

WHITESPACE = " \t\n\v\f\r"
# Matches the type read back from Parquet exactly, so joins need no cast and can reuse partitioning on the key.
KEY_TYPE = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"

# A step's shuffle files are never read again once its output is written, so they are safe to delete.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column_name: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. The pattern skips existing single spaces for performance."""
    return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def count_words(normalised_text: Column) -> Column:
    """Count the words in text already processed by `normalise_whitespace`."""
    n_spaces = F.octet_length(normalised_text) - F.octet_length(
        F.replace(normalised_text, F.lit(" "))
    )
    return n_spaces + (normalised_text != "").cast("bigint")


def document_key() -> Column:
    """Build a non-null `key` for joining results back to input rows, even with null or duplicate ids. Sorts by id."""
    return (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
        .cast(KEY_TYPE)
        .alias("key")
    )


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return each row's `key`, with the original columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus, so the same spillable plan runs at any size."""
    return df.hint("merge")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield shared scratch space for an operator. Shuffle files are deleted after each step, and tables on exit."""
    with ScratchSpace(spark) as scratch, session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        yield scratch
