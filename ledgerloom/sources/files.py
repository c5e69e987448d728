"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read and write."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, for use by other libraries and machines."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """List the names of a directory's immediate children, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def make_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(directory))

    def make_application_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        directory = self._new_folder(parent, prefix)
        self._system.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the ``with`` block exits."""
        directory = self._new_folder(parent, prefix)
        try:
            yield directory
        finally:
            self._system.delete(self._path(directory), True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a small UTF-8 file. The path must not already exist."""
        temp_path = f"{path}.{uuid4().hex}.partial"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def _new_folder(self, parent: str, prefix: str) -> str:
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(directory)
        return directory
