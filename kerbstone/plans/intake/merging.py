"""Merge a family's raw files into one deduplicated table with the union of their columns.

Values are not cleaned or cast: CSV fields remain strings, and JSON fields are serialised as canonical JSON. The
`<dataset>_delivered` table holds each distinct record with the `file_name` and `line_no` of its first occurrence and
its occurrence count, `n_copies`. The quarantine of the same name holds the rejected lines, and
`<dataset>_delivered_sources` holds the accepted and rejected line counts per file.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.names import column
from kerbstone.operators.aggregates import count_per_table
from kerbstone.operators.snapshots import union_all
from kerbstone.session import (
    map_concurrently,
    session_settings,
    create_small_dataframe,
    run_concurrently,
)
from kerbstone.sources.families import (
    FAMILIES,
    LICENCES,
    FileFamily,
    get_family_by_prefix,
)
from kerbstone.sources.landing import LINE_ID, Landing, open_landing
from kerbstone.sources.parsed import ParsedLines, delivered_name
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

_METADATA_COLUMNS = (*LINE_ID, "n_copies")
_RECORD_SCHEMA = (
    "file_family string, file_name string, line_no bigint, n_copies bigint, column_names array<string>, "
    "record_json string"
)


def merge_landing_families(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    prefix: str | None = None,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Merge all four families, or only the one matching `prefix`, and return each distinct record as a JSON object.

    A family with no files is logged and its table is left unchanged. With `strict`, a family with no files or any
    rejected line fails the job before anything is written.
    """
    selected = [get_family_by_prefix(prefix)] if prefix else FAMILIES
    families = [family.with_line_breaks(multiline) for family in selected]
    merged = merge_families(source, families, Target(spark, target), strict)
    return union_all(
        [
            create_small_dataframe(spark, [], _RECORD_SCHEMA),
            *(_to_json_records(family, df) for family, df in merged),
        ]
    )


def merge_family_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    prefix: str = LICENCES.prefix,
    strict: bool = False,
) -> DataFrame:
    """Merge one family (licences by default) and return its distinct rows. Fail if it has no files."""
    family = get_family_by_prefix(prefix)
    open_landing(spark, source).require_files(prefix)
    ((_, merged),) = merge_families(source, [family], Target(spark, target), strict)
    return merged.drop(*_METADATA_COLUMNS)


def merge_families(
    source: str, families: Sequence[FileFamily], target: Target, strict: bool
) -> list[tuple[FileFamily, DataFrame]]:
    """Write a merged table for each family that has files, and return the (family, DataFrame) pairs."""
    spark = target.spark
    with ScratchSpace(spark) as scratch:
        landing = open_landing(spark, source, scratch)

        def read_family(family: FileFamily) -> ParsedLines | None:
            if strict:
                landing.require_files(family.prefix)
            elif landing.file_names(family.prefix).isEmpty():
                target.log("merge_files", dataset=family.dataset, n_sources=0)
                return None
            with session_settings(spark, family.settings):
                parsed = ParsedLines(
                    scratch.keep(
                        family.as_delivered(
                            family.lines(landing, scratch), scratch
                        ).lines
                    )
                )
            return parsed.require_sound() if strict else parsed

        inputs = [
            pair
            for pair in zip(
                families, map_concurrently(spark, read_family, families), strict=True
            )
            if pair[1]
        ]
        return map_concurrently(
            spark,
            lambda pair: (pair[0], _write_merged_table(*pair, landing, target)),
            inputs,
        )


def _write_merged_table(
    family: FileFamily, parsed: ParsedLines, landing: Landing, target: Target
) -> DataFrame:
    name = f"{family.dataset}_delivered"
    columns = list(map(column, parsed.values.columns))
    first_line = [F.min(F.struct(*LINE_ID))[field].alias(field) for field in LINE_ID]
    deduped = (
        parsed.accepted.groupBy(*columns)
        .agg(*first_line, F.count("*").alias("n_copies"))
        .filter("n_copies > 0")
    )
    to_count = {
        "n_lines": parsed.accepted,
        "n_rejected": parsed.rejected,
        "listed": landing.file_names(family.prefix),
    }
    n_rows, n_rejected, n_sources = run_concurrently(
        target.spark,
        lambda: target.table(name).replace(
            deduped.select(*_METADATA_COLUMNS, *columns)
        ),
        lambda: target.quarantine(name).replace(parsed.rejected),
        lambda: target.table(f"{name}_sources").replace(
            count_per_table(to_count, ["file_name"]).drop("listed")
        ),
    )
    target.log(
        "merge_files",
        dataset=family.dataset,
        n_sources=n_sources,
        n_rows=n_rows,
        n_rejected=n_rejected,
    )
    return target.table(name).read()


def _to_json_records(family: FileFamily, merged: DataFrame) -> DataFrame:
    names = dict(
        sorted(
            (delivered_name(name), name)
            for name in merged.drop(*_METADATA_COLUMNS).columns
        )
    )

    def to_non_null_array(values: Sequence[Column]) -> Column:
        return F.array_compact(F.array(*values).cast("array<string>"))

    populated_fields = [
        F.when(column(name).isNotNull(), field) for field, name in names.items()
    ]
    entries = [
        F.concat(F.lit(f"{json.dumps(field)}:"), family.as_json(column(name)))
        for field, name in names.items()
    ]
    return merged.select(
        F.lit(family.prefix).alias("file_family"),
        *_METADATA_COLUMNS,
        to_non_null_array(populated_fields).alias("column_names"),
        F.concat(
            F.lit("{"), F.array_join(to_non_null_array(entries), ","), F.lit("}")
        ).alias("record_json"),
    )
