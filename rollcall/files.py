"""Utilities for small control files and folders on any Hadoop file system (local, HDFS, s3a, abfs, gs)."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Paths generated by this run for its own writes. These are the only paths the library deletes.
_MADE_IN_THIS_RUN: set[str] = set()


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class Folder:
    """File system operations relative to a base folder. Data files are handled by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        base_path = self._path_class(str(uri))
        self._fs = base_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(base_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _path(self, name: str):
        return self._path_class(self / name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._path(name))

    def subfolders(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._path(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def usage(self, names: Iterable[str]) -> StorageUsage:
        """Return the total file count and size in bytes under the given folders."""
        summaries = [self._fs.getContentSummary(self._path(name)) for name in names]
        return StorageUsage(
            sum(summary.getFileCount() for summary in summaries),
            sum(summary.getLength() for summary in summaries),
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if the path already exists."""
        with self.temporary(f"{name}.draft-") as temp_name:
            stream = self._fs.create(self._path(temp_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`. The target must not exist, but its parent folder must."""
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {self / source} to {self / target}")

    def new_name(self, prefix: str) -> str:
        """Generate a unique random name and register it so that `take_back` can delete it."""
        name = prefix + uuid.uuid4().hex
        _MADE_IN_THIS_RUN.add(self / name)
        return name

    def is_own(self, name: str) -> bool:
        """Return whether `name` was generated by `new_name` in this run."""
        return self / name in _MADE_IN_THIS_RUN

    def take_back(self, name: str) -> None:
        """Recursively delete a path generated by `new_name`. The library never deletes any other path."""
        _MADE_IN_THIS_RUN.remove(self / name)
        self._fs.delete(self._path(name), True)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a temporary name and delete anything left at that path on exit."""
        name = self.new_name(prefix)
        try:
            yield name
        finally:
            self.take_back(name)
