"""File operations missing from the DataFrame API, for any file system the session can access."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme, for use by other libraries."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern` under this directory."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, raising an error if the target already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Atomically create a small JSON file. The path must not already exist."""
        temp_path = SharedPath(self._spark, f"{self._location}.{uuid4().hex}.tmp")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        temp_path.move_to(self)


class ManagedFolder(SharedPath):
    """A new directory with a random name. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
