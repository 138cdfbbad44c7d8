"""File I/O from Spark tasks through Arrow filesystems, for formats that Spark has no writer for."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tierhouse.errors import TableExists, TierhouseError
from tierhouse.storage import Folder

BUFFER_BYTES = 2**20


class DamagedFile(TierhouseError):
    """Raised when a file is truncated, fails its checksum or is not in the expected format."""


def require_empty_folder(spark: SparkSession, path: str | os.PathLike) -> Folder:
    """Create and return a job's output folder. Raise ``TableExists`` if it is not empty."""
    folder = Folder.at(spark, path)
    if folder.children():
        raise TableExists(f"{folder.uri} is not empty")
    return folder.create()


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task leaves no visible partial file."""
    fs, path = _resolve_uri(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_stream(path, compression=None, buffer_size=BUFFER_BYTES)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
