"""Versioned Parquet tables with atomic commits.

Spark writes each batch to a new subfolder, called a *part*. A part becomes visible once a small numbered
version file references it, so readers see either the old rows or the new ones, never a partial write. Committed
data is never renamed or overwritten, which also makes this safe on object stores. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from dataclasses import replace as changed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.errors import SchemaError, StorageError
from kerbstone.storage.folder import Folder, TempFolder
from kerbstone.storage.formats import PARQUET

MAX_PARTS = 64

CommitMarkers = Mapping[str, int]


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 is the table before its first commit.

    `parts` maps each visible part to its row count, oldest first. `marks` holds progress markers that writers
    commit atomically with their data, so a restarted job can tell which work is complete.
    """

    number: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None

    @property
    def n_rows(self) -> int:
        return sum(self.parts.values())


@dataclass(frozen=True)
class StagedPart:
    """A written but uncommitted part, with its base version (`follows`) and commit markers."""

    folder: TempFolder
    schema: StructType
    n_rows: int
    follows: Version
    marks: CommitMarkers = field(default_factory=dict)


class Table:
    """A folder of parts, with version files that record which parts are active."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")

    def version(self) -> Version:
        """Return the latest committed version, using exponential search to avoid listing a long history."""
        latest, step = 0, 1
        while self._versions.has(_version_file_name(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self._versions.has(_version_file_name(latest + step)):
                latest += step
        return (
            Version(**json.loads(self._versions.read_text(_version_file_name(latest))))
            if latest
            else Version()
        )

    def exists(self) -> bool:
        """Whether anything has been committed, even if it was no rows."""
        return self._versions.has(_version_file_name(1))

    def folders(self) -> list[str]:
        """List the data folders of the latest version, for tools that read the files directly."""
        return self._folders(self.version())

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted parts. They are safe to delete once no running job is old enough to use them."""
        parts = set(Folder(self.spark, self.path).names(TempFolder.NAME_PATTERN)) - set(
            self.version().parts
        )
        return [f"{self.path}/{name}" for name in sorted(parts)]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version of the table, by default the latest. Later commits do not affect the returned DataFrame."""
        version = version or self.version()
        if not version.number:
            raise StorageError(f"Nothing has been committed to {self.path}")
        return PARQUET.read(
            self.spark, self._folders(version), StructType.fromJson(version.schema)
        )

    def append(self, df: DataFrame, marks: CommitMarkers | None = None) -> int:
        """Append `df` atomically and return the number of rows written."""
        return self.commit(self.stage(df), marks=marks)

    def replace(self, df: DataFrame, marks: CommitMarkers | None = None) -> int:
        """Overwrite the table with `df` and return the row count. `df` may be derived from this table."""
        return self.commit(self.stage(df), replace=True, marks=marks)

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back."""
        self.replace(df)
        return self.read()

    def compact(self, merge: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Compact small parts into one using `merge` when there are more than `MAX_PARTS`, to keep file listing fast.

        A part larger than all smaller parts combined is skipped, so each rewrite doubles the size of a row's part.
        """
        version = self.version()
        if len(version.parts) <= MAX_PARTS:
            return
        small_parts = dict(sorted(version.parts.items(), key=lambda part: part[1]))
        large_parts = {}
        while small_parts and 2 * max(small_parts.values()) > sum(small_parts.values()):
            large_parts.update([small_parts.popitem()])
        if len(small_parts) > 1:
            merged_part = self.stage(
                merge(self.read(changed(version, parts=small_parts)))
            )
            self.commit(
                changed(merged_part, follows=changed(version, parts=large_parts))
            )

    def stage(self, df: DataFrame) -> StagedPart:
        """Write `df` as an uncommitted part that is not visible to readers."""
        base_version = self.version()
        folder = TempFolder(self.spark, self.path)
        return StagedPart(
            folder, df.schema, PARQUET.write(df, folder.path), base_version
        )

    def adopt(self, path: str, schema: StructType, n_rows: int) -> StagedPart:
        """Stage the Parquet files this run has just written to `path`. The path may be missing if `n_rows` is 0."""
        folder = TempFolder(self.spark, self.path)
        if n_rows:
            Folder(self.spark, self.path).move_in(path, folder.name)
        else:
            folder.create()
        return StagedPart(folder, schema, n_rows, self.version())

    def commit(
        self,
        part: StagedPart,
        replace: bool = False,
        marks: CommitMarkers | None = None,
        widen: bool = False,
    ) -> int:
        """Commit a staged part and return its row count. Fails if the table has changed since the part was staged.

        `widen` enables schema evolution: the part may add or omit columns. Columns missing from a part read as null.
        """
        base_version = part.follows
        retained_parts = {} if replace else base_version.parts
        include_part = bool(part.n_rows or not retained_parts)
        new_version = Version(
            number=base_version.number + 1,
            parts=(
                {**retained_parts, part.folder.name: part.n_rows}
                if include_part
                else retained_parts
            ),
            marks={**base_version.marks, **part.marks, **(marks or {})},
            schema=(
                self._joint_schema(part, widen) if retained_parts else part.schema
            ).jsonValue(),
        )
        self._versions.create_text(
            _version_file_name(new_version.number), json.dumps(asdict(new_version))
        )
        if not include_part:
            part.folder.remove()
        return part.n_rows

    def _joint_schema(self, part: StagedPart, widen: bool) -> StructType:
        schemas = StructType.fromJson(part.follows.schema), part.schema
        old_types, new_types = (
            {col.name: col.dataType.simpleString() for col in schema}
            for schema in schemas
        )
        if (
            (old_types | new_types != new_types | old_types)
            if widen
            else (old_types != new_types)
        ):
            raise SchemaError(
                f"{part.schema.simpleString()} does not fit the schema of {self.path}"
            )
        return StructType(
            [*schemas[0], *(col for col in part.schema if col.name not in old_types)]
        )

    def _folders(self, version: Version) -> list[str]:
        return [f"{self.path}/{name}" for name in version.parts]


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
