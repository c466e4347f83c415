"""File listings and small JSON metadata files on any file system Spark is configured for."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from lanternway.errors import JobError


class StorageDirectory:
    """A directory on local disk, HDFS or an object store. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def full_location(self) -> str:
        """Return the fully qualified location, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.location)).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._path(pattern)) or ()
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self) -> int:
        """Return the total size in bytes of the location, which may also be a single file."""
        return self._files.getContentSummary(
            self._hadoop_path(self.location)
        ).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file, returning None if it doesn't exist."""
        path = self._path(name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Write a new JSON metadata file atomically by renaming a temporary file into place."""
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise JobError(f"another run has already written {self.location}/{name}")

    def _path(self, relative_path: str) -> Any:
        return self._hadoop_path(f"{self.location}/{relative_path}")
