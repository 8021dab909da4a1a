"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

import uuid

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class Location:
    """A file or folder, identified by any path or URI that Spark's readers and writers accept."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename this file or folder within the same file system. The target must not exist."""
        target = Location(self.spark, path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"{self.path} can't be moved to {path}")

    def publish_text(self, text: str) -> None:
        """Atomically create this file with the given text. The file must not already exist."""
        temp_path = self._path.suffix(f".{unique_name('draft')}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has created {self.path}")


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{unique_name('scratch')}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
