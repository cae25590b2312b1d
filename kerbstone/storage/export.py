"""CSV exports for users and external tools, published at a stable path.

A new export is written to a staging folder and swapped in with two renames, so a failure leaves the previous
export intact. The replaced export is not deleted but moved to `retired`, for a retention job to clean up.
"""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from kerbstone.storage.folder import Folder, TempFolder
from kerbstone.storage.formats import CSV

_SCHEMA_FILE = "_schema.json"
# Marker file for a dataset whose files can be split at any line boundary.
_SPLITTABLE_FILE = "_SPLITTABLE"


class Export:
    """The `exports/<name>` folder of a target. It holds either a single dataset or one subfolder per dataset."""

    def __init__(self, target: Folder, name: str):
        self.path = target / f"exports/{name}"
        self._target = target
        self._name = name

    def replace(self, df: DataFrame) -> int:
        """Overwrite the export with `df` and return the row count."""
        return self.replace_all([("", df)])[""]

    def replace_all(self, datasets: Iterable[tuple[str, DataFrame]]) -> dict[str, int]:
        """Overwrite the export with the named datasets, all or nothing, and return the row count of each."""
        spark, row_counts = self._target.spark, {}
        staging_dir = TempFolder(spark, self._target / "drafts")
        try:
            for dataset, df in datasets:
                row_counts[dataset] = _write_dataset(
                    df, Folder(spark, staging_dir / dataset)
                )
            self._swap_in(staging_dir)
        finally:
            staging_dir.remove()
        return row_counts

    def read(self, dataset: str = "") -> DataFrame:
        """Read an exported dataset using the schema it was written with."""
        folder = Folder(self._target.spark, f"{self.path}/{dataset}")
        schema = StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE)))
        return CSV.read(
            folder.spark, [folder.path], schema, split=folder.has(_SPLITTABLE_FILE)
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the export with `df` and read it back."""
        self.replace(df)
        return self.read()

    def _swap_in(self, staging_dir: TempFolder) -> None:
        exports_dir, retired_dir = (
            Folder(staging_dir.spark, self._target / name)
            for name in ("exports", "retired")
        )
        backup_name = f"{self._name}-{staging_dir.name}"
        if exports_dir.has(self._name):
            retired_dir.move_in(self.path, backup_name)
        try:
            exports_dir.move_in(staging_dir.path, self._name)
        finally:
            if retired_dir.has(backup_name) and not exports_dir.has(self._name):
                exports_dir.move_in(retired_dir / backup_name, self._name)


def _write_dataset(df: DataFrame, folder: Folder) -> int:
    """Write a dataset and the metadata needed to read it in a single pass, and return the row count."""
    observation = Observation()
    n_rows = CSV.write(
        df.observe(observation, CSV.splittable(df).alias("splittable")), folder.path
    )
    folder.create_text(_SCHEMA_FILE, df.schema.json())
    if observation.get["splittable"]:
        folder.create_text(_SPLITTABLE_FILE, "")
    return n_rows
