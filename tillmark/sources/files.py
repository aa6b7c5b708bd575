"""Read and write small files through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. This class never deletes files."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class: JavaClass = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._hadoop_path(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        statuses = self._system.globStatus(self._hadoop_path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """List the names of the files and folders matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._hadoop_path(pattern)) or ()
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._hadoop_path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(name))

    def _hadoop_path(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
