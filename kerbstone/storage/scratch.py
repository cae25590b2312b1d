"""Materialise intermediate results in the cluster's shared checkpoint folder.

A materialised table truncates lineage, survives executor loss, and gives the optimiser accurate size statistics.
"""

import tempfile
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from kerbstone.errors import ConfigurationError
from kerbstone.session import is_single_process
from kerbstone.storage.folder import TempFolder
from kerbstone.storage.formats import PARQUET


def get_scratch_root(spark: SparkSession) -> str:
    """The library's corner of `spark.checkpoint.dir`. Only a local session may leave that setting unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_single_process(spark):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{(root or _get_local_temp_dir()).rstrip('/')}/kerbstone"


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="kerbstone-")


class CountedRows(NamedTuple):
    """A materialised DataFrame and its row count."""

    rows: DataFrame
    n_rows: int


class ScratchSpace:
    """Temporary storage for intermediate results, deleted when its `with` block ends or on application exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = TempFolder(spark, f"{get_scratch_root(spark)}/scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.free()

    def free(self) -> None:
        """Delete all data in this scratch space."""
        self._folder.remove()

    def keep_counted(self, rows: DataFrame) -> CountedRows:
        """Materialise `rows` as Parquet and return the resulting DataFrame with its row count."""
        path = TempFolder(self.spark, self._folder.path).path
        try:
            n_rows = PARQUET.write(rows, path)
        finally:
            self._folder.remove_at_exit()
        return CountedRows(PARQUET.read(self.spark, [path], rows.schema), n_rows)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise `rows` as Parquet and return the resulting DataFrame."""
        return self.keep_counted(rows).rows


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in scratch space that is retained until the application exits."""
    return ScratchSpace(rows.sparkSession).keep(rows)
