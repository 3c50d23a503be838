"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory, which need not exist yet, on the file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._published: set[str] = set()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def move(self, name: str, destination: str, new_name: str | None = None) -> None:
        """Move an entry to another existing directory on the same file system."""
        source = self._as_path(self._path, name)
        target = self._as_path(destination, new_name or name)
        if not self._system.rename(source, target):
            raise OSError(f"could not move {name} to {destination}")

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._system.exists(self._as_path(self._path, name))

    def names(self) -> list[str]:
        """List the entry names, or return an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def find(self, pattern: str) -> list[str]:
        """Return paths matching a glob pattern. Both are relative to this directory."""
        statuses = self._system.globStatus(self._as_path(self._path, pattern)) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(
            self._as_path(self._path, name)
        ).getLength()

    def read(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._as_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a file atomically by renaming a temporary file. ``name`` must not exist yet."""
        if self.has(name):
            raise FileExistsError(f"another writer has published {name}")
        temp_path = self._as_path(self._path, f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._as_path(self._path, name)):
            raise OSError(f"could not publish {name}")
        self._published.add(name)

    def withdraw(self, name: str) -> None:
        """Delete a file only if this instance published it."""
        if name in self._published:
            self._published.remove(name)
            self._system.delete(self._as_path(self._path, name), False)


class ManagedFolders:
    """Uniquely named directories that this run owns exclusively and can safely delete."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def new(self, parent: str) -> str:
        """Register and return a unique path under ``parent`` without creating the directory."""
        path = f"{parent}/{uuid4().hex}"
        self._paths.add(path)
        return path

    def remove(self, path: str) -> bool:
        """Delete a managed directory or a direct child of one. Return False for any other path."""
        if path not in self._paths and path.rpartition("/")[0] not in self._paths:
            return False
        folder = Folder(self._spark, path)
        return folder._system.delete(folder._path, True)


class TemporaryFolder(Folder):
    """A uniquely named temporary directory that is deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/tmp-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def fingerprint(spark: SparkSession, *patterns: str) -> str:
    """Return a short hash of the names, sizes and modification times of the matching paths."""
    file_metadata = []
    for pattern in patterns:
        path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        for status in fs.globStatus(path) or ():
            matched_path = status.getPath()
            size = fs.getContentSummary(matched_path).getLength()
            file_metadata.append(
                (matched_path.getName(), size, status.getModificationTime())
            )
    return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()[:16]
