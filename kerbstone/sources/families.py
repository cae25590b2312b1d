"""Definitions and readers for the four source file families."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.errors import ConfigurationError
from kerbstone.registers import licences, premises, terraces
from kerbstone.sources import json_lines
from kerbstone.sources.delimited import DelimitedFormat, collect_inferred_schema
from kerbstone.sources.json_lines import (
    digits_field,
    integer_field,
    other_fields,
    string_field,
    string_list_field,
)
from kerbstone.sources.landing import LATIN_1, UTF_8, Landing
from kerbstone.sources.multiline import assemble_records
from kerbstone.sources.parsed import ParsedLines
from kerbstone.storage.scratch import ScratchSpace

# Catalogue fields that map to dedicated columns.
_BOOK_FIELDS = (
    "_id",
    "title",
    "isbn",
    "pageCount",
    "published",
    "summary",
    "status",
    "authors",
    "categories",
)


@dataclass(frozen=True)
class FileFamily(ABC):
    """The source files of one dataset, identified by file name prefix. Apply `settings` while reading them.

    Lines can be read with `parse`, `infer` or `as_delivered`. None of these drops a source column or a line.
    """

    dataset: str
    prefix: str
    settings: ClassVar[Mapping[str, str]] = {}

    def with_line_breaks(self, multiline: bool) -> Self:
        """Return this family with multiline quoted fields enabled or disabled, if its format supports them."""
        return self

    def lines(
        self, landing: Landing, scratch: ScratchSpace, only: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the family's files as one row per raw record, optionally restricted to the file names in `only`."""
        return landing.lines(self.prefix, only)

    @abstractmethod
    def parse(
        self, lines: DataFrame, scratch: ScratchSpace | None = None
    ) -> ParsedLines:
        """Parse lines with the declared schema, keeping any extra source columns as strings."""

    @abstractmethod
    def infer(self, lines: DataFrame, scratch: ScratchSpace) -> ParsedLines:
        """Parse lines with an inferred schema, using the narrowest type that fits all values of each column."""

    @abstractmethod
    def as_delivered(
        self,
        lines: DataFrame,
        scratch: ScratchSpace,
        existing_columns: Collection[str] = (),
    ) -> ParsedLines:
        """Read every column as a raw string, using names compatible with a table's `existing_columns`."""

    @abstractmethod
    def as_json(self, value: Column) -> Column:
        """Convert a value returned by `as_delivered` to a JSON string."""


@dataclass(frozen=True)
class RegisterFamily(FileFamily):
    """The delimited files of a register. Optional columns are read as strings and never cause a line to be rejected."""

    file_format: DelimitedFormat
    columns: Mapping[str, str]
    optional: Sequence[str]

    def with_line_breaks(self, multiline: bool) -> Self:
        return replace(self, file_format=replace(self.file_format, multiline=multiline))

    def lines(
        self, landing: Landing, scratch: ScratchSpace, only: Sequence[str] | None = None
    ) -> DataFrame:
        lines = landing.lines(
            self.prefix, only, line_feeds_only=self.file_format.multiline
        )
        return (
            assemble_records(lines, self.file_format.separator, scratch)
            if self.file_format.multiline
            else lines
        )

    def parse(
        self, lines: DataFrame, scratch: ScratchSpace | None = None
    ) -> ParsedLines:
        return self.file_format.parse(
            lines, {**self.columns, **dict.fromkeys(self.optional, "string")}, scratch
        )

    def infer(self, lines: DataFrame, scratch: ScratchSpace) -> ParsedLines:
        return self.file_format.parse(
            lines,
            collect_inferred_schema(self.file_format.column_types(lines, scratch)),
            scratch,
        )

    def as_delivered(
        self,
        lines: DataFrame,
        scratch: ScratchSpace,
        existing_columns: Collection[str] = (),
    ) -> ParsedLines:
        return self.file_format.parse(lines, {}, scratch)

    def as_json(self, value: Column) -> Column:
        return F.to_json(value.cast("variant"))


class CatalogueFamily(FileFamily):
    """The JSON Lines files of the book catalogue. Records have no edition field and only one description field."""

    settings = json_lines.JSON_SETTINGS

    def parse(
        self, lines: DataFrame, scratch: ScratchSpace | None = None
    ) -> ParsedLines:
        edition = F.lit(None).cast("bigint").alias("edition")
        published = string_field("published", "$date").alias("date_text")
        columns = {
            "source_id": F.coalesce(
                digits_field("_id"), string_field("_id"), string_field("_id", "$oid")
            ),
            "title": string_field("title"),
            "isbn": string_field("isbn"),
            "page_count": integer_field("pageCount"),
            "pub_info": F.when(published.isNotNull(), F.struct(published, edition)),
            "pub_status": string_field("status"),
            "authors": string_list_field("authors"),
            "categories": string_list_field("categories"),
            "short_description": F.lit(None).cast("string"),
            "long_description": string_field("summary"),
            "other_fields": other_fields(_BOOK_FIELDS),
        }
        return json_lines.parse_json_lines(lines, columns)

    def infer(self, lines: DataFrame, scratch: ScratchSpace) -> ParsedLines:
        return json_lines.parse_json_lines(lines, json_lines.infer_columns(lines))

    def as_delivered(
        self,
        lines: DataFrame,
        scratch: ScratchSpace,
        existing_columns: Collection[str] = (),
    ) -> ParsedLines:
        return json_lines.parse_json_lines(
            lines, json_lines.build_json_text_columns(lines, existing_columns)
        )

    def as_json(self, value: Column) -> Column:
        return value


TERRACES = RegisterFamily(
    "terraces",
    "Terrazas",
    DelimitedFormat(LATIN_1),
    terraces.COLUMNS,
    terraces.OPTIONAL,
)
PREMISES = RegisterFamily(
    "premises", "Locales", DelimitedFormat(LATIN_1), premises.COLUMNS, premises.OPTIONAL
)
LICENCES = RegisterFamily(
    "licences",
    "Licencias_Locales",
    DelimitedFormat(UTF_8),
    licences.COLUMNS,
    licences.OPTIONAL_COLUMNS,
)
BOOKS = CatalogueFamily("books", "books")

REGISTER_FAMILIES = (TERRACES, PREMISES, LICENCES)
FAMILIES = (*REGISTER_FAMILIES, BOOKS)


def get_family_by_prefix(prefix: str) -> FileFamily:
    """Return the family with the given file name prefix."""
    families_by_prefix = {family.prefix: family for family in FAMILIES}
    if prefix not in families_by_prefix:
        raise ConfigurationError(
            f"{prefix} is not one of the prefixes {', '.join(families_by_prefix)}"
        )
    return families_by_prefix[prefix]


def family_of_file() -> Column:
    """Return the family prefix that matches `file_name`, or null for an unrecognised file."""
    return F.coalesce(
        *(
            F.when(F.col("file_name").startswith(family.prefix), family.prefix)
            for family in FAMILIES
        )
    )


def month_of_file() -> Column:
    """Extract the snapshot month (YYYYMM) from the first sequence of exactly six digits in `file_name`."""
    return F.regexp_substr("file_name", F.lit(r"(?<!\d)\d{6}(?!\d)")).cast("int")
