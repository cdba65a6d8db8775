"""Folder operations on any file system Spark is configured for: local, HDFS or an object store."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper with file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(str(path))
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def absolute(self) -> "Folder":
        """Return this folder with a fully qualified URI, as required by a catalog."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._location)
        return self

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size_of(self, name: str = "") -> int:
        """Return the total size in bytes of an entry, or of the whole path by default."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_name = f"_draft_{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed file or folder to its final name, which must not already exist."""
        if self.has(name) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A temporary subfolder, deleted when its ``with`` block or the application exits."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/segmentry_{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._location, True)
