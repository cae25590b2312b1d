"""Parser output. Every line is either parsed into a row or rejected with a reason, so no input is silently dropped."""

import zlib
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbstone.errors import UnparseableValuesError
from kerbstone.registers.sites import LINEAGE_COLUMNS
from kerbstone.sources.landing import LINE_ID
from kerbstone.storage.folder import TempFolder
from kerbstone.storage.keyed_table import ROW_HASH
from kerbstone.storage.table import StagedPart, Table

_RESERVED_NAMES = {
    "",
    *LINE_ID,
    *LINEAGE_COLUMNS,
    "raw_line",
    "reason",
    "file_no",
    "n_copies",
    "_outcome",
    ROW_HASH,
}


@dataclass(frozen=True)
class ParsedLines:
    """Lines with their source location and parsed values. Rejected lines also have a `raw_line` and a `reason`."""

    lines: DataFrame

    @classmethod
    def of(
        cls,
        validated_df: DataFrame,
        location_cols: Sequence[str],
        value_cols: Iterable[Column],
    ) -> Self:
        """Select the location and value columns from validated lines, where a null `reason` marks a valid line."""
        raw_line = F.when(F.isnotnull("reason"), F.col("raw_line")).alias("raw_line")
        return cls(validated_df.select(*location_cols, *value_cols, raw_line, "reason"))

    @property
    def accepted(self) -> DataFrame:
        """The source location and parsed values of each valid line."""
        return self.lines.filter(F.isnull("reason")).drop("raw_line", "reason")

    @property
    def values(self) -> DataFrame:
        """The valid lines without their line ID and lineage columns."""
        return self.accepted.drop(*LINE_ID, *LINEAGE_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """The file name, line number, raw bytes and rejection reason of each invalid line."""
        return self.lines.filter(F.isnotnull("reason")).select(
            *LINE_ID, "raw_line", "reason"
        )

    def require_sound(self) -> Self:
        """Raise `UnparseableValuesError` identifying a rejected line if there is one; otherwise return `self`."""
        if line := self.rejected.drop("raw_line").first():
            raise UnparseableValuesError(
                f"Line {line.line_no} of {line.file_name} is rejected: {line.reason}"
            )
        return self

    def stage(
        self, table: Table, quarantine: Table, omit: Collection[str] = ()
    ) -> tuple[StagedPart, StagedPart]:
        """In one pass, stage valid lines in `table` without the `omit` columns, and rejected lines in `quarantine`."""
        staging_dir = TempFolder(table.spark, table.path)
        observation = Observation()
        outputs = {
            "accepted": (table, self.accepted.drop(*omit)),
            "rejected": (quarantine, self.rejected),
        }
        outcome = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
        observed_df = self.lines.observe(
            observation, *(F.count_if(outcome == name).alias(name) for name in outputs)
        )
        try:
            observed_df.withColumn("_outcome", outcome).write.partitionBy(
                "_outcome"
            ).parquet(staging_dir.path)
            return tuple(
                output_table.adopt(
                    staging_dir / f"_outcome={name}", df.schema, observation.get[name]
                )
                for name, (output_table, df) in outputs.items()
            )
        finally:
            staging_dir.remove()


def column_names(
    source_names: Iterable[str], existing: Collection[str] = ()
) -> dict[str, str]:
    """Map source column names to output column names, sorted by source name.

    A name is unchanged unless it is reserved by the library or differs only in case from an `existing` column or
    another source name, which would be ambiguous in Spark. Conflicting names get a deterministic hash suffix.
    """
    used_names = _RESERVED_NAMES | {name.lower() for name in existing}
    mapping = {}
    # Sort in reverse so that lowercase names take precedence in a collision.
    for name in sorted(source_names, reverse=True):
        mapping[name] = (
            _add_hash_suffix(name)
            if name.lower() in used_names and name not in existing
            else name
        )
        used_names.add(name.lower())
    return dict(sorted(mapping.items()))


def delivered_name(column_name: str) -> str:
    """Return the source name of a column by removing any hash suffix added by `column_names`."""
    base_name = column_name.rpartition("#")[0]
    return base_name if _add_hash_suffix(base_name) == column_name else column_name


def _add_hash_suffix(name: str) -> str:
    return f"{name}#{zlib.crc32(name.encode()):08x}"
