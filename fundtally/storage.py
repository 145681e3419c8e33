"""Helpers for marker files and other small files on any Hadoop-compatible file system."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def find_first_missing_index(exists: Callable[[int], bool], start: int = 0) -> int:
    """Find the first missing index in a contiguous file sequence, using exponential search to avoid a full listing."""
    index, stride = start, 1
    while stride:
        if exists(index + stride - 1):
            index, stride = index + stride, 2 * stride
        else:
            stride //= 2
    return index


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class OwnFolder(HadoopPath):
    """A directory created by this run, and the only kind of path the library deletes. It must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path, self.name = path, self._path.getName()
        self._files.mkdirs(self._path)

    @classmethod
    def unique(cls, spark: SparkSession, parent: str, prefix: str) -> "OwnFolder":
        return cls(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
