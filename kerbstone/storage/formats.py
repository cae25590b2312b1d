"""File formats for stored results. Both round-trip data losslessly."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from kerbstone.functions.names import column


class FileFormat(ABC):
    """Base class for reading and writing DataFrames in a file format."""

    def write(self, df: DataFrame, path: str) -> int:
        """Write `df` to a folder that must not exist yet, and return the row count observed during the write."""
        observation = Observation()
        self._save(df.observe(observation, F.count("*").alias("n_rows")), path)
        return observation.get["n_rows"]

    @abstractmethod
    def _save(self, df: DataFrame, path: str) -> None: ...

    @abstractmethod
    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read folders in this format with an explicit schema."""


class Parquet(FileFormat):
    """Parquet format, used for tables that downstream jobs read."""

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths)


class Csv(FileFormat):
    """UTF-8 CSV with a header in every file, quotes escaped by doubling and ISO dates.

    Null is written as an empty field, and an empty string as a pair of quotes.
    """

    DIALECT = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    # Files with multiline fields are not splittable, so limit the file size to preserve read parallelism.
    ROWS_PER_FILE = 1_000_000
    FIELDS_PER_FILE = 2_000_000

    def _save(self, df: DataFrame, path: str) -> None:
        max_records = min(
            self.ROWS_PER_FILE, self.FIELDS_PER_FILE // max(len(df.columns), 1)
        )
        df.write.options(**self.DIALECT, maxRecordsPerFile=max_records).csv(path)

    def splittable(self, df: DataFrame) -> Column:
        """Return an aggregate expression that is true if `df` can be read back correctly without `multiLine`."""
        text_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, StringType | BinaryType)
        ]
        record = F.concat_ws("", *(column(name).cast("string") for name in text_cols))
        is_line_safe = _plain_line(F.lit("".join(df.columns))) & (
            F.count_if(~_plain_line(record)) == 0
        )
        # A single-column row can produce a blank line, which the line-based reader would skip.
        return is_line_safe & F.lit(len(df.columns) > 1)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        split: bool = False,
    ) -> DataFrame:
        """Read folders of CSV files. `split` allows splitting files across tasks and requires `splittable` data."""
        # Use a null marker that never occurs in the data, so only unquoted empty fields are read as null.
        options = {
            **self.DIALECT,
            "multiLine": not split,
            "mode": "FAILFAST",
            "nullValue": uuid4().hex,
        }
        return spark.read.schema(schema).options(**options).csv(list(paths))


def _plain_line(text: Column) -> Column:
    """Check that text has no line breaks, NUL or leading byte order mark, which the line-based reader corrupts."""
    return ~(
        text.contains("\n")
        | text.contains("\r")
        | text.contains("\0")
        | text.startswith("\ufeff")
    )


PARQUET = Parquet()
CSV = Csv()
