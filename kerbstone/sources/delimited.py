"""Parse the lines of delimited files into typed rows, resolving columns by name from each file's header.

Spark's CSV source resolves columns by position in a multi-file scan, supports only one null token, and cannot report
which line was malformed. Column order varies between these files, so fields are split with column expressions instead.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbstone.functions.numbers import parse_integer, parse_number
from kerbstone.operators.columns import evaluate_once
from kerbstone.operators.joins import attach, broadcast_if_small
from kerbstone.sources.landing import BYTES_PER_FILE, UTF_8, decode_bytes
from kerbstone.sources.multiline import OPEN_QUOTE_PATTERN, ends_inside_quotes
from kerbstone.sources.parsed import ParsedLines, column_names
from kerbstone.storage.scratch import ScratchSpace

# Values read as null, quoted or not: the empty string and the null markers that spreadsheets and databases export.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_PARSERS = {"bigint": parse_integer, "double": parse_number}
_BYTE_ORDER_MARK = r"\A(?:\x{feff}|\xef\xbb\xbf)"
_QUOTED_FIELD_PATTERN = OPEN_QUOTE_PATTERN + '"'


@dataclass(frozen=True)
class DelimitedFormat:
    """A delimited format with a header on line 1. Fields may be double-quoted, with inner quotes escaped by doubling.

    With `multiline`, quoted fields may contain line breaks, and lines must first be merged by `assemble_records`.
    """

    encoding: str = UTF_8
    separator: str = ";"
    multiline: bool = False

    def header_lines(self, lines: DataFrame) -> DataFrame:
        """Return each file's `header`, lower-cased and with any byte order mark removed."""
        raw_line = F.col("raw_line")
        # Fall back to lossy decoding so that one badly encoded column name does not invalidate the whole header.
        text = F.coalesce(
            decode_bytes(raw_line, self.encoding),
            F.make_valid_utf8(raw_line.cast("string")),
        )
        header = F.lower(F.regexp_replace(text, _BYTE_ORDER_MARK, ""))
        # The extra filter on record_no lets Spark skip assembling all the other records.
        candidates_df = (
            lines.filter(F.col("record_no") == 0) if self.multiline else lines
        )
        return candidates_df.filter(F.col("line_no") == 1).select(
            "file_name", header.alias("header")
        )

    def parse(
        self,
        lines: DataFrame,
        declared_schema: Mapping[str, str],
        scratch: ScratchSpace | None = None,
    ) -> ParsedLines:
        """Parse each data line into the declared columns, followed by all other columns from any header as strings.

        `declared_schema` maps lower-case names to 'string', 'bigint' or 'double'. Missing columns and missing trailing
        fields are null, and empty lines are skipped. A line is rejected if its file has no header, if it cannot be
        decoded, or if it has an unclosed quote, more fields than the header, or an unparseable numeric field.
        """
        observation = Observation()
        headers = self._headers(lines).observe(
            observation, F.flatten(F.collect_set("names")).alias("names")
        )
        headers, n_files = (scratch or ScratchSpace(lines.sparkSession)).keep_counted(
            headers
        )
        schema = {
            **declared_schema,
            **dict.fromkeys(
                sorted(set(observation.get["names"]) - set(declared_schema)), "string"
            ),
        }

        target_names = F.lit(list(schema)).cast("array<string>")
        positions = F.transform(
            target_names, lambda name: (F.array_position("names", name) - 1).cast("int")
        )
        layouts = headers.select(
            "file_name", F.size("names").alias("width"), positions.alias("positions")
        )
        records = self._with_fields(
            lines,
            broadcast_if_small(layouts, n_files * (BYTES_PER_FILE + 4 * len(schema))),
        )

        reject_reason = self._flaw()
        values = []
        aliases = column_names(schema)
        for index, (name, data_type) in enumerate(schema.items()):
            value = F.get("fields", F.get("positions", index))
            if data_type != "string":
                text, value = value, _PARSERS[data_type](value)
                reject_reason = reject_reason.when(
                    F.isnotnull(text) & F.isnull(value), f"unreadable {name}"
                )
            values.append(value.alias(aliases[name]))
        return ParsedLines.of(
            records.withColumn("reason", reject_reason),
            lines.drop("raw_line").columns,
            values,
        )

    def column_types(
        self, lines: DataFrame, scratch: ScratchSpace | None = None
    ) -> DataFrame:
        """Return the non-null count (`n_values`) and `inferred_type` for each `column_name` found in any header.

        A column containing a decimal comma is inferred as string, since interpreting the comma needs a cleaning rule.
        Lines that `parse` would reject regardless of column types are skipped.
        """
        headers, n_files = (scratch or ScratchSpace(lines.sparkSession)).keep_counted(
            self._headers(lines)
        )
        widths = headers.select("file_name", F.size("names").alias("width"))
        records = self._with_fields(
            lines, broadcast_if_small(widths, n_files * BYTES_PER_FILE)
        )
        cells = records.filter(self._flaw().isNull()).select(
            "file_name", F.posexplode("fields")
        )

        data_types = ["bigint", "double", "string"]
        is_plain_number = ~F.col("col").contains(",") & parse_number("col").isNotNull()
        type_index = (
            F.when(parse_integer("col").isNotNull(), 0)
            .when(is_plain_number, 1)
            .otherwise(2)
        )
        grouped_cells = cells.dropna(subset="col").groupBy("file_name", "pos")
        file_stats_df = grouped_cells.agg(
            F.count("*").alias("n_values"), F.max(type_index).alias("kind")
        )
        header_columns_df = headers.select(
            "file_name", F.posexplode("names").alias("pos", "column_name")
        )
        return (
            attach(header_columns_df, file_stats_df, ["file_name", "pos"])
            .groupBy("column_name")
            .agg(
                F.coalesce(F.sum("n_values"), F.lit(0)).alias("n_values"),
                F.coalesce(
                    F.get(F.lit(data_types), F.max("kind")), F.lit("double")
                ).alias("inferred_type"),
            )
        )

    def _headers(self, lines: DataFrame) -> DataFrame:
        return self.header_lines(lines).select(
            "file_name", self._split(F.col("header")).alias("names")
        )

    def _with_fields(self, lines: DataFrame, layouts: DataFrame) -> DataFrame:
        """Join data lines to their file's layout and add decoded `text` and split `fields`, with missing values as null."""
        data_lines = lines.filter((F.col("line_no") != 1) & (F.length("raw_line") > 0))
        decoded_df = attach(data_lines, layouts, ["file_name"]).withColumn(
            "text", decode_bytes(F.col("raw_line"), self.encoding)
        )
        return evaluate_once(
            decoded_df, {"fields": F.transform(self._split(F.col("text")), _present)}
        )

    def _flaw(self) -> Column:
        has_unclosed_quote = (
            F.isnull("record_no")
            if self.multiline
            else ends_inside_quotes(F.col("text"), self.separator)
        )
        return (
            F.when(F.isnull("width"), "file has no header")
            .when(F.isnull("fields"), f"not valid {self.encoding}")
            .when(has_unclosed_quote, "unclosed quote")
            .when(F.size("fields") > F.col("width"), "more fields than the header")
        )

    def _split(self, text: Column) -> Column:
        separator = re.escape(self.separator)
        pattern = F.lit(f"({_QUOTED_FIELD_PATTERN}|[^{separator}]*+){separator}")
        unquoted_fields = F.transform(
            F.regexp_extract_all(F.concat(text, F.lit(self.separator)), pattern, 1),
            _unquote,
        )
        return F.when(text.contains('"'), unquoted_fields).otherwise(
            F.split(text, separator)
        )


def collect_inferred_schema(types_df: DataFrame) -> dict[str, str]:
    """Collect `column_name` and `inferred_type` rows into a schema mapping, sorted by name."""
    return dict(sorted(types_df.select("column_name", "inferred_type").collect()))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)


def _present(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_TOKENS), field)
