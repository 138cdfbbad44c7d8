"""Folder operations on any file system Spark supports: local, HDFS or an object store.

This module handles only paths and small metadata files. Table data is read and written by Spark.
"""

from __future__ import annotations

import os
import re
import uuid
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


def escape_glob_path(uri: str) -> str:
    """Escape glob characters in a path so that Spark's readers do not expand them."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", uri)


@dataclass(frozen=True)
class Folder:
    """A fully qualified folder path, which may not exist yet."""

    uri: str
    _fs: Any = field(repr=False, compare=False)
    _hadoop_path: Any = field(repr=False, compare=False)

    @classmethod
    def at(cls, spark: SparkSession, path: str | os.PathLike) -> Folder:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = path_class(os.fspath(path))
        fs = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        return cls(fs.makeQualified(location).toString(), fs, path_class)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def __truediv__(self, name: str) -> Folder:
        return replace(self, uri=f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def create(self) -> Folder:
        self._fs.mkdirs(self._path())
        return self

    def children(self) -> list[Folder]:
        if not self.exists():
            return []
        return [
            self / entry.getPath().getName()
            for entry in self._fs.listStatus(self._path())
        ]

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subfolders."""
        if not self.exists():
            return 0, 0
        summary = self._fs.getContentSummary(self._path())
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, content: str | bytes) -> bool:
        """Atomically write the file ``name``, or return False if it already exists."""
        temp_file = self.fresh(".draft-")
        try:
            stream = self._fs.create(temp_file._path(), False)
            try:
                stream.write(content.encode() if isinstance(content, str) else content)
            finally:
                stream.close()
            if self.uri.startswith("file:"):
                return _link_if_absent(temp_file.uri, f"{self.uri}/{name}")
            if not self.exists(name) and temp_file.move_to(self / name):
                return True
            if not self.exists(name):
                raise OSError(f"could not write {self.uri}/{name}")
            return False
        finally:
            temp_file.discard()

    def move_to(self, destination: Folder) -> bool:
        return self._fs.rename(self._path(), destination._path())

    def fresh(self, prefix: str) -> Folder:
        """Return a new child path with a random suffix. Only these paths can be deleted with ``discard``."""
        child = self / f"{prefix}{uuid.uuid4().hex[-12:]}"
        _made_in_this_run.add(child.uri)
        return child

    @property
    def made_in_this_run(self) -> bool:
        return self.uri in _made_in_this_run

    def discard(self, name: str = "") -> None:
        """Delete a folder returned by ``fresh`` in this process, or a single file inside it."""
        if not self.made_in_this_run or ".." in name.split("/"):
            raise PermissionError(f"{self.uri}/{name} was not made by this run")
        self._fs.delete(self._path(name), True)
        if not name:
            _made_in_this_run.discard(self.uri)

    def _path(self, name: str = "") -> Any:
        return self._hadoop_path(f"{self.uri}/{name}" if name else self.uri)


def _link_if_absent(source_uri: str, destination_uri: str) -> bool:
    """Atomically create a hard link, or return False if the destination exists. A POSIX rename would overwrite it."""
    try:
        os.link(source_uri.removeprefix("file:"), destination_uri.removeprefix("file:"))
    except FileExistsError:
        return False
    return True
