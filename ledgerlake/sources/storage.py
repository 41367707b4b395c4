"""Paths on any file system the session can access: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop ``FileSystem`` wrapper for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        folder = self._path.getParent().toString()
        name = self._path.getName()
        temp_path = StoragePath(self._spark, f"{folder}/_{name}")._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"Could not create {self}.")


class TemporaryFolder(StoragePath):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
