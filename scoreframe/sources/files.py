"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


class Folder:
    """A directory at a Hadoop path or URI, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(location)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._path_class(self._root, name)

    def names(self, pattern: str) -> list[str]:
        """List the names of entries matching a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._fs.exists(self._path(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{name}.part")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(name)):
            raise OSError(f"Cannot create {self._path(name).toString()}")

    def reserve_temporary(self, name: str) -> None:
        """Create a new subdirectory that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(self._path(name).toString())
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a digest of the paths, sizes and modification times of a location's data files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return f"{location}: {files_df.agg(digest).first()[0]}"
