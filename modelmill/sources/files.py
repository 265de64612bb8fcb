"""Helpers for folders and small JSON files on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_CREATED_BY_THIS_PROCESS: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a local disk. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        """Return the child path for ``name``, URL-encoded to prevent path traversal."""
        if not name.strip("."):
            raise ValueError(f"{name!r} cannot name a stored object")
        return Folder(self.spark, f"{self.path.rstrip('/')}/{quote(name, safe='=')}")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically in every process."""
        return self._file_system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's children, excluding hidden ones."""
        if not self.exists():
            return []
        child_names = (
            unquote(status.getPath().getName())
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in child_names if not name.startswith("."))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def stamp(self) -> list[int]:
        """Return this file's size and modification time, used to detect whether it was overwritten."""
        status = self._file_system.getFileStatus(self._location)
        return [status.getLen(), status.getModificationTime()]

    def move_to(self, target: Folder) -> None:
        """Rename this file or folder; the target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def make(self) -> None:
        self._file_system.mkdirs(self._location)

    def new_child(self, prefix: str) -> Folder:
        """Return a unique child path and mark it as owned by this process, so that it can be deleted later."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        _CREATED_BY_THIS_PROCESS.add(child.qualified())
        return child

    def remove_if_own(self) -> bool:
        """Delete this folder and return True if this process created it with ``new_child``; otherwise return False."""
        if is_owned := self.qualified() in _CREATED_BY_THIS_PROCESS:
            self._file_system.delete(self._location, True)
            _CREATED_BY_THIS_PROCESS.discard(self.qualified())
        return is_owned

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named child folder and delete it when the ``with`` block exits."""
        temp_folder = self.new_child(f"{prefix}-")
        temp_folder.make()
        try:
            yield temp_folder
        finally:
            temp_folder.remove_if_own()

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: Any) -> None:
        """Atomically write a new JSON file. Raises ``FileExistsError`` if it already exists."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(bytearray(json.dumps(document).encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
