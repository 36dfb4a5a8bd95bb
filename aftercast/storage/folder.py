"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def absolute(self) -> str:
        """Return the fully qualified path, which other jobs can resolve."""
        return self._files.makeQualified(self._hadoop_path(self.root)).toString()

    def uri(self) -> str:
        """Return the directory's URI, including its scheme, for libraries other than Spark."""
        return self._hadoop_path(self.absolute()).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        statuses = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else ()
        )
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small text file atomically. Return False if it already exists."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        target = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target) and self._files.rename(temp_path, target)

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return self.path(name)

    @contextmanager
    def borrow(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        path = self.create_temporary(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)
            self._files.cancelDeleteOnExit(self._hadoop_path(path))

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
