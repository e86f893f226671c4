"""Directory listing and small JSON file I/O on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory, which need not exist, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_of(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.isDirectory(self._location)

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = [
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        ]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Atomically create a JSON file by writing a temporary file and renaming it."""
        temp_path = self._entry(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if name in self or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} already exists")

    def _entry(self, name: str):
        return self._path_of(self._location, name)


class TemporaryFolder(Folder):
    """A new subdirectory of `parent` that is deleted when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/duecast-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self, subpath: str | None = None) -> None:
        """Delete the directory immediately, or only `subpath` within it if given."""
        location = self._location if subpath is None else self._entry(subpath)
        self._fs.delete(location, True)
        self._fs.cancelDeleteOnExit(location)
