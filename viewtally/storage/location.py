"""Files and folders on storage shared by all cluster nodes.

Spark reads and writes tables itself but cannot copy a file or control its name. Those operations
use Arrow's file systems, which also work inside tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A fully qualified path in Spark's URI format: ``file:/data``, ``s3a://bucket/key``."""

    uri: str

    @classmethod
    def resolve(cls, spark: SparkSession, path: object) -> Location:
        """Qualify a path as Spark would, so Spark and Arrow resolve it to the same location."""
        if isinstance(path, cls):
            return path
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(filesystem.makeQualified(hadoop_path).toString())

    def __truediv__(self, name: str) -> Location:
        return Location(f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark's readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        filesystem, path = self._connect()
        return filesystem.get_file_info(path).type != fs.FileType.NotFound

    def version(self) -> str | None:
        """Return a sortable version from the file's mtime and size, or ``None`` if missing."""
        filesystem, path = self._connect()
        info = filesystem.get_file_info(path)
        return f"{info.mtime_ns:020d}-{info.size}" if info.is_file else None

    def make_folder(self) -> Location:
        """Create the folder and its parents if they do not exist."""
        filesystem, path = self._connect()
        filesystem.create_dir(path)
        return self

    def entries(self) -> list[fs.FileInfo]:
        """List the folder's direct children, or return an empty list if it does not exist."""
        filesystem, path = self._connect()
        return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def open(self) -> pa.NativeFile:
        """Open the file as a byte stream without decompressing it."""
        filesystem, path = self._connect()
        return filesystem.open_input_stream(path, compression=None)

    @contextmanager
    def create(self) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and move it into place on success.

        Each task attempt gets a unique temporary name, so retries are safe.
        """
        filesystem, path = self._connect()
        folder = path.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid4().hex}.tmp"
        filesystem.create_dir(folder)
        stream = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
            filesystem.move(temp_path, path)
        except BaseException:
            filesystem.delete_file(temp_path)
            raise

    def read_text(self) -> str:
        with self.open() as stream:
            return stream.read().decode()

    def write_text(self, text: str) -> None:
        with self.create() as stream:
            stream.write(text.encode())

    def touch(self) -> None:
        """Write an empty marker file."""
        self.write_text("")

    @contextmanager
    def temporary_file(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named empty file and delete only that file on exit."""
        file = self / f"{prefix}-{uuid4().hex}"
        file.touch()
        try:
            yield file
        finally:
            filesystem, path = file._connect()
            filesystem.delete_file(path)

    @contextmanager
    def temporary_folder(
        self, prefix: str, keep_on_error: bool = False
    ) -> Iterator[Location]:
        """Create a uniquely named subfolder and delete only that subfolder on exit."""
        folder = (self / f"{prefix}-{uuid4().hex}").make_folder()
        keep = keep_on_error
        try:
            yield folder
            keep = False
        finally:
            if not keep:
                filesystem, path = folder._connect()
                filesystem.delete_dir(path)

    def _connect(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", self.uri)
        return fs.FileSystem.from_uri(
            quote(re.sub(r"\As3[an]:", "s3:", self.uri), safe="/:@=")
        )
