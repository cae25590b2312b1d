"""Assemble delimited records whose quoted fields span multiple lines, without reading a whole file in one task.

Whether a line ends inside quotes depends on whether it starts inside them. The end state is computed for both
start states of every line. These state transitions are composed within blocks of lines, then across each file's
blocks, to determine the actual start state of every block.
"""

import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbstone.operators.joins import attach
from kerbstone.sources.landing import LATIN_1
from kerbstone.storage.scratch import ScratchSpace

LINES_PER_BLOCK = 100_000
OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'

# Possible start states of a line or block. The column named after each state is true if it then ends inside quotes.
_QUOTE_STATES = ("outside", "inside")


def ends_inside_quotes(text: Column, separator: str) -> Column:
    """Return whether the last field has an unclosed quote. Quotes within an unquoted field are treated as literals."""
    separator = re.escape(separator)
    closed_field_pattern = (
        rf'(?:{OPEN_QUOTE_PATTERN}"|(?!"))[^{separator}]*+{separator}'
    )
    return text.contains('"') & text.rlike(
        rf"\A(?:{closed_field_pattern})*+{OPEN_QUOTE_PATTERN}\z"
    )


def assemble_records(
    lines: DataFrame,
    separator: str,
    scratch: ScratchSpace,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Return one row per record: `file_name`, `record_no` (0 for the header), first `line_no`, `n_lines` and `raw_line`.

    `lines` must be split on line feeds only. A record's trailing carriage return is stripped, and empty lines between
    records are dropped. The lines of an unterminated record are returned individually with a null `record_no`.
    """
    numbered_df = _with_record_numbers(lines, separator, scratch, lines_per_block)
    sorted_lines = F.sort_array(
        F.collect_list(
            F.struct("line_no", F.col("raw_line").cast("string").alias("text"))
        )
    )
    records = numbered_df.groupBy(
        "file_name", "record_no", F.when(F.isnull("record_no"), F.col("line_no"))
    ).agg(
        F.min("line_no").alias("line_no"),
        F.count("*").alias("n_lines"),
        F.array_join(sorted_lines["text"], "\n").cast("binary").alias("raw_line"),
    )
    raw_line = F.col("raw_line")
    trimmed = F.substring(
        raw_line, 1, F.length(raw_line) - F.endswith(raw_line, F.lit(b"\r")).cast("int")
    )
    return records.select(
        "file_name", "record_no", "line_no", "n_lines", trimmed.alias("raw_line")
    )


def _with_record_numbers(
    lines: DataFrame, separator: str, scratch: ScratchSpace, lines_per_block: int
) -> DataFrame:
    text = F.decode("raw_line", LATIN_1)
    transitions_df = lines.withColumns(
        {
            "block": F.floor(F.col("line_no") / lines_per_block),
            "is_empty": text.isin("", "\r"),
            "outside": ends_inside_quotes(text, separator),
            "inside": ends_inside_quotes(F.concat(F.lit('"'), text), separator),
        }
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    record_counts = {
        f"n_{state}": F.count_if(~F.col(state) & ~F.col("is_empty")).over(block_window)
        for state in _QUOTE_STATES
    }
    composed_df = scratch.keep(
        _compose_transitions(transitions_df, block_window).withColumns(record_counts)
    )

    file_window = Window.partitionBy("file_name").orderBy("block")
    n_completed = F.when(F.col("starts_inside"), F.col("n_inside")).otherwise(
        F.col("n_outside")
    )
    last_line_aggs = [
        F.max_by(name, "line_no").alias(name)
        for name in (*_QUOTE_STATES, *record_counts)
    ]
    blocks = _compose_transitions(
        composed_df.groupBy("file_name", "block").agg(*last_line_aggs), file_window
    )
    blocks = blocks.withColumn(
        "starts_inside", F.lag("outside", 1, False).over(file_window)
    ).select(
        "file_name",
        "block",
        "starts_inside",
        (F.sum(n_completed).over(file_window) - n_completed).alias("n_before"),
        F.sum(n_completed).over(Window.partitionBy("file_name")).alias("n_records"),
    )

    has_open_quote = F.when(F.col("starts_inside"), F.col("inside")).otherwise(
        F.col("outside")
    )
    record_no = F.col("n_before") + n_completed - (~has_open_quote).cast("int")
    record_lines = attach(composed_df, blocks, ["file_name", "block"]).filter(
        has_open_quote | ~F.col("is_empty")
    )
    return record_lines.select(
        *lines.columns,
        F.when(record_no < F.col("n_records"), record_no).alias("record_no"),
    )


def _compose_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition with the cumulative transition up to and including that row.

    A transition preserves, flips or resets the quote state. The result is therefore the value of the last reset
    (or the initial state if there was none), toggled once for each subsequent flip.
    """
    outside, inside = map(F.col, _QUOTE_STATES)
    flip_counts_df = transitions_df.withColumn(
        "n_flips", F.count_if(outside & ~inside).over(window)
    )
    last_reset = F.last(
        F.when(outside == inside, outside.cast("int") + F.col("n_flips")),
        ignorenulls=True,
    ).over(window)
    states = {
        name: (F.coalesce(last_reset, F.lit(initial)) + F.col("n_flips")) % 2
        for initial, name in enumerate(_QUOTE_STATES)
    }
    return flip_counts_df.withColumns(
        {name: state == 1 for name, state in states.items()}
    ).drop("n_flips")
