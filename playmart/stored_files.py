"""Read and write small text files and list directories on any Hadoop file system. Never deletes files."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoredPath:
    """A Hadoop file system path that supports joining with the ``/`` operator."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._file_system.makeQualified(unqualified_path)

    def __truediv__(self, name: str) -> StoredPath:
        return StoredPath(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self._file_system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        entries = self._file_system.globStatus((self / pattern)._path) or []
        return [
            entry.getPath().toString().removeprefix(f"{self}/") for entry in entries
        ]

    def read_text(self) -> str:
        """Return the file's contents, or an empty string if it does not exist."""
        if not self._file_system.exists(self._path):
            return ""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
