"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, in the form Spark reports for input files."""
        return self._system.makeQualified(self._path(path)).toString()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def size(self, folder: str) -> int:
        """Return the size of a directory in bytes, or 0 if it does not exist."""
        path = self._path(folder)
        return (
            self._system.getContentSummary(path).getLength()
            if self._system.exists(path)
            else 0
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        staging_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            staging_path, target_path
        ):
            raise FileExistsError(f"{path} was written by another job in the meantime")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they created in this run."""
        self._system.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        """Delete ``path`` when the application exits. The same restriction applies as for ``remove``."""
        self._system.deleteOnExit(self._path(path))
