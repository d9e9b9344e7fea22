"""Read and write small marker files through Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for tools that do not know Spark's default file system."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a subdirectory's non-hidden entries in sorted order. The list is empty if it does not exist."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith("."))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Atomically create a file containing ``text``. Return False if it already exists.

        Not every file system supports an atomic rename-if-absent, so concurrent writers must hold a lock.
        """
        temp_path = self._at(f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(name) and self._system.rename(temp_path, self._at(name)):
            return True
        self._system.delete(temp_path, False)
        return False

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._system.create(self._at(name), False).close()

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Callers only pass names they generated and wrote in this run."""
        self._system.delete(self._at(name), True)

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
