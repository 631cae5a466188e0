"""Paths on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import SparkSession

# A local rename overwrites its target, so lock to prevent a race between the existence check and the rename.
_RENAME_LOCK = threading.Lock()


class Location:
    """A file or folder path, used for listings and small metadata files. Data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child._system, child._path_class = self._system, self._path_class
        return child

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of this location, including everything under it."""
        return self._system.getContentSummary(self._handle).getLength()

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding hidden entries as Spark does."""
        return [entry.getPath().getName() for entry in self._entries()]

    def last_name(self) -> str | None:
        """Return the last entry of `names()` without fetching the other names."""
        entries = self._entries()
        return entries[-1].getPath().getName() if entries else None

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield the path, size and modification time of every non-hidden file at or under this location."""
        stack = list(self._system.listStatus(self._handle))
        while stack:
            entry = stack.pop()
            path = entry.getPath().toString()
            if path.rpartition("/")[2].startswith((".", "_")):
                continue
            if entry.isDirectory():
                stack += self._system.listStatus(entry.getPath())
            else:
                yield path, entry.getLen(), entry.getModificationTime()

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically so that readers never see a partial write. It must not already exist."""
        temp_file = (
            Location(self.spark, self._handle.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to `target`, raising `FileExistsError` if it already exists or the rename fails."""
        with _RENAME_LOCK:
            is_moved = not target.exists() and self._system.rename(
                self._handle, target._handle
            )
        if not is_moved:
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def _entries(self):
        return self._system.globStatus((self / "[^._]*")._handle) or []

    @cached_property
    def _handle(self):
        return self._path_class(self.path)

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())
