"""Keep a file family's table and quarantine in sync with its source files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators.joins import (
    broadcast_if_small,
    matching,
    null_safe_join,
    unmatched,
)
from kerbstone.session import session_settings
from kerbstone.sources.families import FileFamily
from kerbstone.sources.landing import BYTES_PER_FILE, FILES_PER_INTAKE, LINE_ID, Landing
from kerbstone.sources.parsed import ParsedLines
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.table import CommitMarkers, StagedPart, Table
from kerbstone.storage.target import Target

# Leaves room for 900 million files of ten billion lines each.
ROW_NUMBERS_PER_FILE = 10**10

# Ledger commit markers: the full reload count, and the counts of registered files and removal commits since the last.
_GENERATION = "generation"
_N_FILES = "n_files"
_WITHDRAWALS = "withdrawals"


def line_number() -> Column:
    """Derive a stored row's `line_no` within its `source_file` from `row_no`."""
    return (F.col("row_no") % ROW_NUMBERS_PER_FILE).alias("line_no")


class FamilyLoader:
    """Loads one family's accepted lines into its table and its rejected lines into its quarantine.

    The table starts with `row_no` and `source_file`, like a source table, so any job can read it. Row numbers follow
    file load order; within a run, files are ordered by name.

    Each run first registers its files in a ledger table. The table and the quarantine each commit their rows together
    with the ledger's commit markers as a checkpoint, and resume from that checkpoint. Each file is therefore loaded
    exactly once, even if a run fails partway through.
    """

    def __init__(self, landing: Landing, family: FileFamily, target: Target):
        self.family = family
        self._landing = landing
        self._target = target
        self._table = target.table(family.dataset)
        self._quarantine = target.quarantine(f"{family.dataset}_lines")
        self._ledger = target.table(f"{family.dataset}_files")

    def require_files_for_stored_rows(self) -> None:
        """Fail if the table has rows but there are no source files, which usually means the source path is wrong."""
        if self._table.version().n_rows:
            self._landing.require_files(self.family.prefix)

    def require_sound_files(self) -> None:
        """Fail if there are no source files or any line would be rejected."""
        self._landing.require_files(self.family.prefix)
        with session_settings(self._target.spark, self.family.settings), ScratchSpace(
            self._target.spark
        ) as scratch:
            self.family.parse(
                self.family.lines(self._landing, scratch), scratch
            ).require_sound()

    def load_all(self) -> DataFrame:
        """Overwrite the stored data with a full reload of the current files, and return the table."""
        self.require_files_for_stored_rows()
        initial_markers = {
            _GENERATION: self.progress().get(_GENERATION, 0) + 1,
            _N_FILES: 0,
            _WITHDRAWALS: 0,
        }
        part = self._numbered(self._present(), initial_markers[_N_FILES])
        self._ledger.commit(
            part, replace=True, marks=initial_markers | {_N_FILES: part.n_rows}
        )
        for output, part in self._stage(self._ledger.read(), None).items():
            output.commit(part, replace=True, marks=self.progress())
        return self._report()

    def load_new(self, withdraw: bool = False) -> DataFrame:
        """Incrementally load new files and return the table. With `withdraw`, also delete rows from removed files."""
        generation = self.progress().get(_GENERATION)
        if not generation or any(
            markers.get(_GENERATION) != generation
            for markers in self._reached().values()
        ):
            return self.load_all()

        removed_files = unmatched(self._ledger.read(), self._present(), ["file_name"])
        if withdraw and not removed_files.isEmpty():
            self.require_files_for_stored_rows()
            retained_files = matching(
                self._ledger.read(), self._present(), ["file_name"]
            )
            self._ledger.replace(
                retained_files, {_WITHDRAWALS: self.progress()[_WITHDRAWALS] + 1}
            )
        new_files = unmatched(self._present(), self._ledger.read(), ["file_name"])
        if not new_files.isEmpty():
            part = self._numbered(new_files, self.progress()[_N_FILES])
            self._ledger.commit(
                part, marks={_N_FILES: self.progress()[_N_FILES] + part.n_rows}
            )
            self._ledger.compact()
        self._catch_up()
        return self._report()

    def progress(self) -> CommitMarkers:
        """Return commit markers that change with the set of loaded files, for derived tables to use as a checkpoint."""
        return self._ledger.version().marks

    def rows_since(self, checkpoint: CommitMarkers) -> DataFrame:
        """Return the rows loaded after `checkpoint`, an earlier result of `progress`."""
        return self._table.read().filter(
            F.col("row_no") >= self._n_files_at(checkpoint) * ROW_NUMBERS_PER_FILE
        )

    def files_kept_since(self, checkpoint: CommitMarkers) -> DataFrame:
        """Return the `file_name` of each file loaded as of `checkpoint` and not removed or reloaded since."""
        return (
            self._ledger.read()
            .filter(F.col("file_no") < self._n_files_at(checkpoint))
            .select("file_name")
        )

    def _n_files_at(self, checkpoint: CommitMarkers) -> int:
        return (
            checkpoint[_N_FILES]
            if checkpoint.get(_GENERATION) == self.progress()[_GENERATION]
            else 0
        )

    def _present(self) -> DataFrame:
        return self._landing.file_names(self.family.prefix)

    def _reached(self) -> dict[Table, CommitMarkers]:
        return {
            output: output.version().marks for output in (self._table, self._quarantine)
        }

    def _numbered(self, files: DataFrame, first_file_no: int) -> StagedPart:
        """Number and stage the files. A single partition is fine: Spark lists files on the driver for any scan."""
        file_no = F.row_number().over(Window.orderBy("file_name")).cast("bigint") + (
            first_file_no - 1
        )
        return self._ledger.stage(files.withColumn("file_no", file_no))

    def _catch_up(self) -> None:
        ledger_markers = self.progress()
        for output, markers in self._reached().items():
            if markers[_WITHDRAWALS] != ledger_markers[_WITHDRAWALS]:
                join_key = "source_file" if output is self._table else "file_name"
                retained_rows = matching(
                    output.read(),
                    self.files_kept_since(markers).toDF(join_key),
                    [join_key],
                )
                output.replace(
                    retained_rows, {_WITHDRAWALS: ledger_markers[_WITHDRAWALS]}
                )

        while True:
            offsets = {
                output: markers[_N_FILES] for output, markers in self._reached().items()
            }
            start = min(offsets.values())
            max_offset = max(offsets.values())
            if start == ledger_markers[_N_FILES]:
                return
            end = (
                max_offset
                if max_offset > start
                else min(start + FILES_PER_INTAKE, ledger_markers[_N_FILES])
            )
            files = self._ledger.read().filter(F.col("file_no").between(start, end - 1))
            for output, part in self._stage(
                files, [row.file_name for row in files.collect()]
            ).items():
                if offsets[output] == start:
                    output.commit(part, marks={_N_FILES: end}, widen=True)
                    output.compact()
                else:
                    part.folder.remove()

    def _stage(
        self, files: DataFrame, only: Sequence[str] | None
    ) -> dict[Table, StagedPart]:
        """Parse and stage the given ledger files. `only` prunes the scan to the named files."""
        spark = self._target.spark
        files = broadcast_if_small(
            files,
            (len(only) if only else self._ledger.version().n_rows) * BYTES_PER_FILE,
        )
        row_no = (F.col("file_no") * ROW_NUMBERS_PER_FILE + F.col("line_no")).alias(
            "row_no"
        )
        with session_settings(spark, self.family.settings), ScratchSpace(
            spark
        ) as scratch:
            parsed = self.family.parse(
                self.family.lines(self._landing, scratch, only), scratch
            )
            joined = null_safe_join(parsed.lines, files, ["file_name"])
            numbered = joined.select(
                row_no, F.col("file_name").alias("source_file"), "*"
            ).drop("file_no")
            outputs = self._table, self._quarantine
            return dict(
                zip(
                    outputs,
                    ParsedLines(numbered).stage(*outputs, omit=LINE_ID),
                    strict=True,
                )
            )

    def _report(self) -> DataFrame:
        n_rows = self._table.version().n_rows
        n_rejected = self._quarantine.version().n_rows
        self._target.log(
            "ingest", dataset=self.family.dataset, n_rows=n_rows, n_rejected=n_rejected
        )
        return self._table.read()
