"""Read landing zone files as undecoded lines (`file_name`, 1-based `line_no`, `raw_line`).

Reading by line lets multiple tasks process a large file in parallel, tracks each record's position in its file,
and preserves the exact bytes of malformed lines for quarantine.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbstone.errors import MissingInputError
from kerbstone.operators.joins import broadcast_if_small, null_safe_join
from kerbstone.sources.tables import read_table
from kerbstone.storage.folder import Folder
from kerbstone.storage.scratch import ScratchSpace

LINE_ID = ("file_name", "line_no")
UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Conservative upper bound on the row size of a per-file table: a file name and a few dozen numbers.
BYTES_PER_FILE = 1024
# Maximum number of new files per ingestion batch. Each batch is selected by name so the scan opens no other files.
FILES_PER_INTAKE = 10_000

_LINES_TABLE = "landing_lines"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Landing(ABC):
    """A collection of source files. A file's family is identified by its case-sensitive name prefix."""

    @abstractmethod
    def file_names(self, prefix: str = "") -> DataFrame:
        """Return one `file_name` row per file matching `prefix`."""

    @abstractmethod
    def lines(
        self,
        prefix: str = "",
        only: Sequence[str] | None = None,
        line_feeds_only: bool = False,
    ) -> DataFrame:
        """Return the lines of files matching `prefix`, optionally restricted to the file names in `only`.

        A carriage return also terminates a line unless `line_feeds_only` is set.
        """

    @abstractmethod
    def first_lines(self, prefix: str = "") -> DataFrame:
        """Return the first line of each file matching `prefix`, without numbering the remaining lines."""

    @abstractmethod
    def unnumbered_lines(self) -> DataFrame:
        """Return `file_name` and `raw_line` for all lines, directly from the scan."""

    def require_files(self, prefix: str) -> None:
        """Raise `MissingInputError` if no file matches `prefix`."""
        if self.file_names(prefix).isEmpty():
            raise MissingInputError(f"There is no file whose name starts with {prefix}")


class LandedLines(Landing):
    """A landing zone backed by a table with one row per source line."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    def file_names(self, prefix: str = "") -> DataFrame:
        return self.lines(prefix).select("file_name").distinct()

    def lines(
        self,
        prefix: str = "",
        only: Sequence[str] | None = None,
        line_feeds_only: bool = False,
    ) -> DataFrame:
        return _filter_by_file_names(
            self._lines.filter(F.col("file_name").startswith(prefix)), only
        ).select(*LINE_ID, "raw_line")

    def first_lines(self, prefix: str = "") -> DataFrame:
        return self.lines(prefix).filter(F.col("line_no") == 1)

    def unnumbered_lines(self) -> DataFrame:
        return self.lines().drop("line_no")


class LandedFiles(Landing):
    """A landing zone backed by the top-level files of a folder. Numbered lines are materialised in `scratch`."""

    def __init__(
        self, spark: SparkSession, folder: str, scratch: ScratchSpace | None = None
    ):
        self._spark = spark
        self._folder = str(folder)
        self._scratch = scratch or ScratchSpace(spark)

    def file_names(self, prefix: str = "") -> DataFrame:
        reader = self._spark.read.format("binaryFile")
        return reader.load(self._folder, pathGlobFilter=prefix + "*").select(
            _file_name()
        )

    def arriving_file_names(self, prefix: str = "") -> DataFrame:
        """Stream one row per new file matching `prefix`, in micro-batches of at most `FILES_PER_INTAKE` files."""
        reader = self._spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        options = {
            "pathGlobFilter": prefix + "*",
            "maxFilesPerTrigger": FILES_PER_INTAKE,
        }
        return reader.load(self._folder, **options).select(_file_name())

    def lines(
        self,
        prefix: str = "",
        only: Sequence[str] | None = None,
        line_feeds_only: bool = False,
    ) -> DataFrame:
        """Scan the files once and number each split's lines, offset by the line count of the file's preceding splits."""
        scanned_df = _filter_by_file_names(
            self._scan(prefix, "\n" if line_feeds_only else None), only
        )
        indexed_df = self._scratch.keep(
            scanned_df.withColumn("place", F.monotonically_increasing_id())
        )
        split_stats_df = indexed_df.groupBy("file_name", "split").agg(
            F.count("*").alias("n_lines"), F.max("place").alias("last")
        )
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy("file_name").orderBy("split")
        )
        offset = (cumulative_lines - F.col("last")).alias("shift")
        offsets_df, n_splits = self._scratch.keep_counted(
            split_stats_df.select("file_name", "split", offset)
        )
        joined_df = null_safe_join(
            indexed_df,
            broadcast_if_small(offsets_df, n_splits * BYTES_PER_FILE),
            ["file_name", "split"],
        )
        return joined_df.select(
            "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "raw_line"
        )

    def first_lines(self, prefix: str = "") -> DataFrame:
        indexed_df = (
            self._scan(prefix)
            .filter(F.col("split") == 0)
            .withColumn("place", F.monotonically_increasing_id())
        )
        first_line = F.min_by("raw_line", "place").alias("raw_line")
        return indexed_df.groupBy("file_name").agg(
            F.lit(1).cast("bigint").alias("line_no"), first_line
        )

    def unnumbered_lines(self) -> DataFrame:
        return self._scan("").drop("split")

    def _scan(self, prefix: str, line_separator: str | None = None) -> DataFrame:
        return self._spark.read.text(
            self._folder, lineSep=line_separator, pathGlobFilter=prefix + "*"
        ).select(
            _file_name(),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").cast("binary").alias("raw_line"),
        )


def open_landing(
    spark: SparkSession, source: str, scratch: ScratchSpace | None = None
) -> Landing:
    """Open the `source` folder as a landing zone, using `landing_lines.parquet` if present and its raw files otherwise."""
    if Folder(spark, source).has(f"{_LINES_TABLE}.parquet"):
        return LandedLines(
            read_table(spark, source, _LINES_TABLE, (*LINE_ID, "raw_line"))
        )
    return LandedFiles(spark, source, scratch)


def decode_bytes(raw_bytes: Column, encoding: str) -> Column:
    """Bytes as text, or null if they are not valid UTF-8 but should be."""
    return (
        F.try_validate_utf8(raw_bytes.cast("string"))
        if encoding == UTF_8
        else F.decode(raw_bytes, encoding)
    )


def _file_name() -> Column:
    """Return the decoded name of the scanned file. Spark percent-encodes it but leaves plus signs unescaped."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def _filter_by_file_names(lines: DataFrame, only: Sequence[str] | None) -> DataFrame:
    return lines if only is None else lines.filter(F.col("file_name").isin(list(only)))
