"""Hadoop file system operations that the DataFrame API doesn't provide."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._to_path(path)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._folder)

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._folder).toString()

    def names(self, pattern: str) -> Iterator[str]:
        """Yield names matching a glob in descending order, or none if the directory is missing."""
        for entry in reversed(
            self._fs.globStatus(self._to_path(self._folder, pattern)) or []
        ):
            yield entry.getPath().getName()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._to_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._to_path(self._folder, name)
        temp_path = self._to_path(self._folder, f".{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent`` that is deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.cancelDeleteOnExit(self._folder)
        self._fs.delete(self._folder, True)
