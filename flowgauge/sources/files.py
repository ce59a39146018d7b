"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path or glob pattern, resolved the way Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Return the names matching the glob pattern, in path order."""
        return [
            entry.getPath().getName() for entry in self._fs.globStatus(self._path) or ()
        ]

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a small file atomically. The path must not already exist."""
        temp_path = self._hadoop_path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename the file or directory. The target must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class TemporaryFolder(HadoopPath):
    """A randomly named temporary directory, deleted on application exit or on request.

    This is the only thing the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        super().__init__(spark, f"{parent_dir.rstrip('/')}/flowgauge-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
