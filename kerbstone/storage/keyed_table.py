"""Upserts and deduplicating appends whose cost scales with batch size rather than table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column
from kerbstone.operators.duplicates import keep_first, find_new_rows
from kerbstone.operators.joins import matching
from kerbstone.operators.snapshots import union_by_name
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.table import Table

ROW_HASH = "row_hash"
# Once a batch reaches this fraction of the table's row count, a full table scan is proportionate to the batch size.
LARGE_BATCH_SHARE = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key: the first by `order_by` among all rows ever upserted for that key.

    This makes upserts idempotent and order-independent. Each batch is stored as a separate part, and `read`
    deduplicates keys across parts. Once the other parts together have as many rows as the largest one, the next
    upsert compacts them all into a single part, which keeps write amplification low.
    Each part is sorted by `cluster_by`, a column whose value must never change for a given key.
    """

    table: Table
    keys: Sequence[str]
    order_by: Sequence[ColumnOrName]
    cluster_by: str | None = None

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys, and replace an existing row when an incoming row sorts before it by `order_by`."""
        *other_sizes, largest_size = sorted(self.table.version().parts.values()) or [0]
        if other_sizes and sum(other_sizes) >= largest_size:
            self.table.replace(self._as_part(self.table.read().unionByName(df)))
        else:
            self.table.append(self._as_part(df))
            self.table.compact(self._as_part)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        version = self.table.version()
        df = self.table.read(version)
        return self._settle(df) if len(version.parts) > 1 else df

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose non-null `cluster_by` value appears in `lookup_df`."""
        return self._settle(_find_rows_by_key(self.table, lookup_df, self.cluster_by))

    def _settle(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self.keys, self.order_by)

    def _as_part(self, df: DataFrame) -> DataFrame:
        return (
            self._settle(df).orderBy(self.cluster_by, *self.keys)
            if self.cluster_by
            else self._settle(df)
        )


@dataclass(frozen=True)
class DistinctTable:
    """A table of distinct rows. Each is stored with its hash, so duplicates are found without reading all the data."""

    table: Table

    def replace(self, distinct_df: DataFrame) -> int:
        """Overwrite the table with already deduplicated rows and return the row count."""
        return self.table.replace(_with_hash(distinct_df))

    def add(self, df: DataFrame) -> None:
        """Append the distinct rows not yet in the table. New columns are added to the schema, null in existing rows.

        Rows are not clustered, so a large batch with duplicates touches every file and file skipping does not help.
        """
        exists = self.table.exists()
        existing_df = self.read() if exists else df
        with ScratchSpace(self.table.spark) as scratch:
            batch_df, batch_size = scratch.keep_counted(
                _with_hash(union_by_name([existing_df.limit(0), df]))
            )
            skip_files = batch_size < LARGE_BATCH_SHARE * self.table.version().n_rows
            matched_df = (
                _find_rows_by_key(self.table, batch_df, ROW_HASH, skip_files)
                if exists
                else batch_df.limit(0)
            )
            self.table.commit(
                self.table.stage(find_new_rows(batch_df, matched_df)), widen=True
            )
        self.table.compact()

    def read(self) -> DataFrame:
        """Read the table without the row hash column."""
        return self.table.read().drop(ROW_HASH)


def _with_hash(df: DataFrame) -> DataFrame:
    """Add a row hash column. Nulls do not affect the hash, so it stays stable when a column is added to the table."""
    return df.withColumn(
        ROW_HASH, F.xxhash64(F.lit(0), *map(column, sorted(df.columns)))
    )


def _find_rows_by_key(
    table: Table, lookup_df: DataFrame, key: str, skip_files: bool = True
) -> DataFrame:
    """Return the rows whose key is in `lookup_df`. Pruning with `skip_files` costs an extra pass over both sides."""
    df = table.read()
    return matching(
        _scan_matching_files(df, lookup_df, key) if skip_files else df, lookup_df, [key]
    )


def _scan_matching_files(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Prune files by min/max statistics and a key-only scan, so full rows are read only from files with a match."""
    min_key, max_key = lookup_df.agg(F.min(key), F.max(key)).first()
    in_range_df = df.filter(F.col(key).between(min_key, max_key))
    file_name = F.col("_metadata.file_name")
    files_df = (
        matching(in_range_df.select(key, file_name.alias("file")), lookup_df, [key])
        .select("file")
        .distinct()
    )
    return in_range_df.filter(file_name.isin([row.file for row in files_df.collect()]))
