"""Paths on any file system that Spark is configured for. Used for metadata only, not for table data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop file systems and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._handle).isDirectory()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves the same in every session."""
        return self._files.makeQualified(self._handle).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._handle).getLength()

    def make_folder(self, private: bool = False) -> None:
        """Create the directory. ``private`` sets owner-only permissions, which object stores ignore."""
        self._files.mkdirs(self._handle)
        if private:
            permission_cls = getattr(
                self.spark._jvm, "org.apache.hadoop.fs.permission.FsPermission"
            )
            self._files.setPermission(self._handle, permission_cls("700"))

    def read_json(self) -> dict[str, Any]:
        stream = self._files.open(self._handle)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: Mapping[str, Any]) -> None:
        """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()
        try:
            temp_file.move_to(self)
        except FileExistsError:
            temp_file.remove()
            raise

    def move_to(self, target: Location) -> None:
        """Rename to ``target`` without overwriting an existing path."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise FileExistsError(target.path)

    def remove(self) -> None:
        """Delete recursively. Use only on locations created by the running job."""
        self._files.delete(self._handle, True)

    @cached_property
    def _handle(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())
