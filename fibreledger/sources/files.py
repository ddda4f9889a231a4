"""File listing and small metadata files on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import json
import re
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first, so this write was not applied."""


def glob_literal(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves identically on every node."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def uri(self) -> str:
        return self._new_path(self.full_path()).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return (
            self._files.getContentSummary(self._at(".")).getLength()
            if self.has(".")
            else 0
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [
            self._relative(file_status, pattern)
            for file_status in self._matches(pattern)
        ]

    def find_last(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1], pattern) if matches else None

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, document: Any) -> None:
        self.create_file(name, json.dumps(document, indent=1).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by someone else"
            )

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Intended only for folders that the caller created in this run."""
        self._files.delete(self._at(name), True)

    def _at(self, name: str) -> Any:
        return self._new_path(f"{self.path}/{name}")

    def _matches(self, pattern: str) -> Any:
        return (
            self._files.globStatus(
                self._new_path(f"{glob_literal(self.path)}/{pattern}")
            )
            or []
        )

    @staticmethod
    def _relative(file_status: Any, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(file_status.getPath().toString().split("/")[-depth:])


class Journal:
    """An append-only log of versioned JSON documents in a subfolder. The highest version is the current one."""

    def __init__(self, root: Folder, name: str) -> None:
        self._root = root
        self._name = name
        self._seen = 0

    def latest(self) -> tuple[int, Any]:
        """Return the latest version and document, or ``(0, None)``. Skips the listing once a version is cached."""
        version = self._seen
        if not (version and self._root.has(self._file(version))):
            latest_path = self._root.find_last(f"{self._name}/*.json")
            if latest_path is None:
                return 0, None
            version = int(latest_path.rpartition("/")[2].removesuffix(".json"))
        else:
            while self._root.has(self._file(version + 1)):
                version += 1
        self._seen = version
        return version, self._root.read_json(self._file(version))

    def add(self, version: int, document: Any) -> None:
        self._root.create_json(self._file(version), document)

    def append(self, document: Any) -> None:
        self.add(self.latest()[0] + 1, document)

    def _file(self, version: int) -> str:
        return f"{self._name}/{version:010d}.json"
