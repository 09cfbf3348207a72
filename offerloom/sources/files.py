"""Utilities for small control files on any file system accessible to Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem client and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._hadoop_class("Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop_path("").getFileSystem(self._configuration)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def has_any(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath() for status in self._glob(pattern))
        return sorted("/".join(path.toString().split("/")[-depth:]) for path in paths)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a file by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = self._hadoop_class("FileContext")
        file_context = file_context_class.getFileContext(
            self._fs.getUri(), self._configuration
        )
        file_context.rename(temp_path, self._hadoop_path(name), options)

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not already exist."""
        self._fs.mkdirs(self._hadoop_path(new_name).getParent())
        if not self._fs.rename(self._hadoop_path(name), self._hadoop_path(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def application_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = self._make_subfolder(prefix)
        self._fs.deleteOnExit(self._hadoop_path(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = self._make_subfolder(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._hadoop_path(name), True)

    def _make_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        return name

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(pattern)) or ()

    def _hadoop_path(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")
