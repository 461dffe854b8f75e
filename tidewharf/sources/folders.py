"""Folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder accessed with the Spark session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matching(pattern))

    def holds(self, name: str) -> bool:
        if self._on_disk:
            return (self._on_disk / name).exists()
        return self._fs.exists((self / name)._location)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._location).getLength()

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each empty file's path and modification time in epoch milliseconds."""
        files = self._fs.listFiles(self._location, True)
        while files.hasNext():
            if not (status := files.next()).getLen():
                yield status.getPath().toString(), status.getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._fs.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising FileExistsError if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        self._write(temp_name, text.encode())
        self._rename(self / temp_name, self / name)

    def publish_as(self, target: Folder) -> None:
        """Rename a completed staging folder, raising FileExistsError if `target` exists."""
        self._rename(self, target)

    def _write(self, name: str, content: bytes) -> None:
        # Bypass Hadoop on local file systems: it may spawn a process per file to set permissions.
        if self._on_disk:
            self._on_disk.mkdir(parents=True, exist_ok=True)
            (self._on_disk / name).write_bytes(content)
            return
        stream = self._fs.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _rename(self, source: Folder, target: Folder) -> None:
        if self._fs.exists(target._location) or not self._fs.rename(
            source._location, target._location
        ):
            raise FileExistsError(target.path)

    def _matching(self, pattern: str):
        return self._fs.globStatus((self / pattern)._location) or []

    @cached_property
    def _on_disk(self) -> Path | None:
        """The local path if Hadoop resolves the folder to the `file` scheme, otherwise None."""
        uri = self._fs.makeQualified(self._location).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid4().hex}").path)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
