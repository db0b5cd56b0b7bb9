"""Small metadata files on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop FileSystem API, which PySpark does not wrap."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_file(self) -> bool:
        """Return whether the location is a single file."""
        return self._files.isFile(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def address(self) -> str:
        """Return the fully qualified URI, which includes the scheme and is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def byte_count(self) -> int:
        """Return the recursive size of the directory in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._root).getLength()
            if self._files.exists(self._root)
            else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._path(self._root, f".draft-{uuid.uuid4().hex}")
        target_path = self._path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name} was written by someone else")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries that the caller created."""
        self._files.delete(self._path(self._root, name), True)

    def new_child(self, prefix: str) -> str:
        """Create an empty subdirectory and return its unique name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(self._root, name))
        return name

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        name = self.new_child(prefix)
        self._files.deleteOnExit(self._path(self._root, name))
        return f"{self.location}/{name}"


class DefinitionStore:
    """Named definitions persisted across runs. Each change writes a full snapshot to a new versioned file."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = HadoopDirectory(spark, location)
        versions = [name for name in self._folder.names() if name.endswith(".json")]
        self._version = len(versions)
        self.definitions: dict[str, Any] = (
            json.loads(self._folder.read_text(versions[-1])) if versions else {}
        )

    def define(self, name: str, definition: Any) -> None:
        self._publish({**self.definitions, name: definition})

    def drop(self, name: str) -> None:
        self._publish(
            {
                key: definition
                for key, definition in self.definitions.items()
                if key != name
            }
        )

    def _publish(self, definitions: dict[str, Any]) -> None:
        self._folder.publish_text(
            f"{self._version + 1:012d}.json", json.dumps(definitions)
        )
        self._version, self.definitions = self._version + 1, definitions
