"""Small-file I/O and directory listings through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._locate(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self, name: str) -> None:
        self._system.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, chunks: Iterable[str]) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        parent, _, file_name = name.rpartition("/")
        temp_name = f"{parent}/.{file_name}.{uuid.uuid4().hex}"
        with closing(self._system.create(self._locate(temp_name), False)) as stream:
            for chunk in chunks:
                stream.write(chunk.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        source = self._locate(name)
        target = self._locate(new_name)
        if self._system.exists(target) or not self._system.rename(source, target):
            raise FileExistsError(self.path(new_name))

    def remove(self, name: str) -> None:
        self._system.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
