"""Ingest raw snapshot files as they arrive in a landing folder."""

from pyspark.sql import DataFrame

from kerbstone.functions.names import column
from kerbstone.session import session_settings, run_concurrently
from kerbstone.sources.families import FileFamily
from kerbstone.sources.landing import LINE_ID, LandedFiles
from kerbstone.sources.parsed import ParsedLines, delivered_name
from kerbstone.storage.keyed_table import DistinctTable, KeyedTable
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target
from kerbstone.streaming.job import StreamJob


class SnapshotIngestJob(StreamJob):
    """Appends new records from each incoming file of a family to a table, adding any new columns to its schema.

    The result is the same as merging all files at once with `merge_family_files`. Start the job with `arrivals()`.
    That stream contains only file names, which the checkpoint tracks so that each file is read once. Files must
    be added to the folder atomically, for example by a rename.
    """

    def __init__(self, target: Target, folder: str, family: FileFamily):
        super().__init__(target, f"{family.dataset}_arrivals")
        self.rejected = KeyedTable(
            target.quarantine(f"{family.dataset}_arrivals"), LINE_ID, LINE_ID
        )
        self._records = DistinctTable(self.table)
        self._folder = folder
        self._family = family

    def arrivals(self) -> DataFrame:
        """Return a streaming DataFrame of new file names."""
        return LandedFiles(self.target.spark, self._folder).arriving_file_names(
            self._family.prefix
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.target.spark
        file_names = [row.file_name for row in batch_df.collect()]
        existing_cols = self._records.read().columns if self.table.exists() else ()
        with ScratchSpace(spark) as scratch, session_settings(
            spark, self._family.settings
        ):
            lines = self._family.lines(
                LandedFiles(spark, self._folder, scratch), scratch, file_names
            )
            parsed = ParsedLines(
                scratch.keep(
                    self._family.as_delivered(lines, scratch, existing_cols).lines
                )
            )
            run_concurrently(
                spark,
                lambda: self._records.add(parsed.values),
                lambda: self.rejected.upsert(parsed.rejected),
            )

    def read(self) -> DataFrame:
        df = self._records.read()
        return df.select(*map(column, sorted(df.columns, key=delivered_name)))
