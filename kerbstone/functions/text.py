"""Text normalisation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from kerbstone.functions.names import ColumnOrName, column

# Unicode whitespace and the four ASCII separator control characters.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
NESTED_TYPES = (ArrayType, MapType, StructType)

_PRINTABLE_LATIN_1_PATTERN = r"\A[ -~\xa1-\xff]*+\z"


def clean(text: ColumnOrName, null_as: str | None = None) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim. Replace null with `null_as`."""
    trimmed = F.trim(column(text))
    # Most values only need trimming, and checking for that is much cheaper than the regex replacement.
    has_normalised_whitespace = F.rlike(
        trimmed, F.lit(_PRINTABLE_LATIN_1_PATTERN)
    ) & ~F.contains(trimmed, F.lit("  "))
    cleaned = F.lower(
        F.when(has_normalised_whitespace, trimmed).otherwise(
            F.trim(F.regexp_replace(trimmed, WHITESPACE_PATTERN + "+", " "))
        )
    )
    return cleaned if null_as is None else F.coalesce(cleaned, F.lit(null_as))


def clean_or_null(text: ColumnOrName) -> Column:
    """Apply `clean`, returning null for blank text."""
    return F.nullif(clean(text), F.lit(""))


def clean_elements(texts: ColumnOrName) -> Column:
    """Clean and deduplicate array elements, dropping blanks. Return an empty array for null input."""
    return F.array_except(
        F.transform(F.coalesce(column(texts), F.array()), lambda t: clean(t, "")),
        F.lit([""]),
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return column(text).rlike(rf"\A{WHITESPACE_PATTERN}*+\z")


def words(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase alphanumeric words. Return an empty array for null input."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(column(text), F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def as_text(value: ColumnOrName, data_type: DataType) -> Column:
    """Convert a value to a string, serialising arrays, maps and structs as compact JSON and casting other types."""
    return (
        F.to_json(column(value))
        if isinstance(data_type, NESTED_TYPES)
        else column(value).cast("string")
    )


def map_values(value: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up the value in a small mapping, returning null if there is no match."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))[
        column(value)
    ]


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_remove(
        F.array(
            *(
                F.when(conditions[name], name).otherwise("")
                for name in sorted(conditions)
            )
        ),
        "",
    )
