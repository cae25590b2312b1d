"""Manage small metadata files on any file system that Spark can access."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from kerbstone.errors import StorageError


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._to_path(self / name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self / f".{uuid4().hex}.draft"
        stream = self._files.create(self._to_path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(temp_path, name)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def move_in(self, source_path: str, name: str) -> None:
        """Move a file or folder on the same file system into this folder. Fails if `name` already exists."""
        self.create()
        if self.has(name) or not self._files.rename(
            self._to_path(source_path), self._to_path(self / name)
        ):
            raise StorageError(
                f"Could not create {self / name}; another writer may have been first"
            )

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._to_path(self / pattern)) or ()


class TempFolder(Folder):
    """A new folder with a random name. Only this folder type supports deletion, because the current run owns it."""

    NAME_PATTERN = "[0-9a-f]" * 32

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.cancelDeleteOnExit(self._to_path(self.path))
        self._files.delete(self._to_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        self._files.deleteOnExit(self._to_path(self.path))
