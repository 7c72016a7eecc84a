"""File utilities for any file system that Spark can write to. These do not read table data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def unique_suffix() -> str:
    """Return a random suffix to avoid name collisions between writes."""
    return uuid4().hex[:12]


class Files:
    """A wrapper around the session's Hadoop FileSystem API that accepts paths or URIs."""

    def __init__(self, spark: SparkSession):
        self._uri = getattr(spark._jvm, "java.net.URI")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _open(self, path):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.isFile(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{unique_suffix()}"
        fs, hadoop_path = self._open(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the ``with`` block exits."""
        path = self.make_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            fs, hadoop_path = self._open(path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted, non-hidden names in ``directory``, or an empty list if it is missing."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def partitions(self, directory: str) -> dict[str, str]:
        """Map partition values to subdirectory names, using an empty string as the key for null."""
        values = {
            name: unquote(name.partition("=")[2]) for name in self.names(directory)
        }
        return {
            "" if value == _NULL_PARTITION_VALUE else value: name
            for name, value in values.items()
        }

    def folder_bytes(self, directory: str) -> int:
        fs, hadoop_path = self._open(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def file_bytes(self, uri: str) -> int:
        """Return a file's size in bytes, given a URI as returned by ``DataFrame.inputFiles``."""
        fs, hadoop_path = self._open(self._uri(uri))
        return fs.getFileStatus(hadoop_path).getLen()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, directory: str, name: str, text: str) -> None:
        self.publish_bytes(directory, name, text.encode())

    def publish_bytes(self, directory: str, name: str, content: bytes) -> None:
        """Write a small file atomically, raising ``FileExistsError`` if it already exists."""
        fs, target_path = self._open(f"{directory}/{name}")
        if fs.exists(target_path):
            raise FileExistsError(f"{directory}/{name}")
        temp_path = self._path(f"{directory}/.draft-{unique_suffix()}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            raise OSError(f"could not publish {directory}/{name}")
