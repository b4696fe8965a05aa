"""Path utilities for any file system configured in Spark: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Metadata and staging entries that completed or partial Spark writes leave in a table folder.
_METADATA_FILE_PATTERN = "_SUCCESS|_temporary|spark-staging-.*|_(common_)?metadata"


class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._handle = self._hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._handle)

    def require(self, description: str) -> None:
        """Raise ``FileNotFoundError``, mentioning ``description``, if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found at {self.path}")

    def require_replaceable(self, description: str, entry_pattern: str) -> None:
        """Raise ``FileExistsError`` if an overwrite would delete files unrelated to the table.

        ``entry_pattern`` is a regular expression matching the table's file and folder names.
        """
        allowed = re.compile(rf"\.?({entry_pattern}|{_METADATA_FILE_PATTERN})(\.crc)?")
        if not all(
            allowed.fullmatch(entry._handle.getName()) for entry in self.children()
        ):
            raise FileExistsError(
                f"{self.path} holds something other than {description}"
            )

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def find(self, pattern: str) -> list[str]:
        """List the paths matching a glob. Passing the glob directly to Spark logs an error."""
        return [entry.getPath().toString() for entry in self._glob(pattern)]

    def children(self) -> list["Location"]:
        """Return this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            self / entry.getPath().getName()
            for entry in self._files.listStatus(self._handle)
        ]

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._handle)

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of this file or folder, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._handle).getLength()
            if self.exists()
            else 0
        )

    def session_folder(self, prefix: str) -> "OwnFolder":
        """Create a unique subfolder that is deleted when the application exits."""
        folder = OwnFolder(self, prefix)
        self._files.deleteOnExit(folder._handle)
        return folder

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator["Location"]:
        """Create a unique subfolder and delete it if the context exits without an error."""
        folder = OwnFolder(self, prefix)
        yield folder
        folder.remove()

    @contextmanager
    def marked(self, name: str) -> Iterator[None]:
        """Create a marker file in this folder and delete it if the context exits successfully."""
        marker = self / name
        if not self._files.createNewFile(marker._handle):
            raise FileExistsError(marker.path)
        yield
        self._files.delete(marker._handle, False)

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._files.globStatus(self._hadoop.fs.Path(f"{self.path}/{pattern}")) or []
        )


class OwnFolder(Location):
    """A uniquely named folder created by the current run, and therefore safe to delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._handle, True)
        self._files.cancelDeleteOnExit(self._handle)
