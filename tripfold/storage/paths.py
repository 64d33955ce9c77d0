"""Path utilities for any Hadoop-compatible file system configured in the Spark session."""

from __future__ import annotations

import uuid
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API, as in Spark's readers."""

    def __init__(
        self, spark: SparkSession, path: str, parent: HadoopPath | None = None
    ):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._hadoop_path = (
            parent._hadoop_path if parent else spark._jvm.org.apache.hadoop.fs.Path
        )
        if parent:
            self._fs = parent._fs
        else:
            self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self._text}/{name}", self)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers without access to the Hadoop configuration."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @cached_property
    def _path(self):
        return self._hadoop_path(self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def move_to(self, target: HadoopPath) -> None:
        """Rename to ``target``, creating parent directories. Raises ``OSError`` on any failure."""
        move_error = OSError(f"could not move {self} to {target}")
        try:
            self._fs.mkdirs(target._path.getParent())
            moved = self._fs.rename(self._path, target._path)
        except Py4JJavaError as error:
            raise move_error from error
        if not moved:
            raise move_error

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def put_text(self, name: str, text: str) -> None:
        self.put_bytes(name, text.encode())

    def put_bytes(self, name: str, content: bytes) -> None:
        """Atomically create the file ``name`` in this directory."""
        staging_file = self.new_draft()
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_file.move_to(self / name)

    def new_draft(self) -> StagingPath:
        """Return a unique staging path in this directory that is hidden from readers."""
        return StagingPath(self.spark, f"{self._text}/_draft-{uuid.uuid4().hex}", self)


class StagingPath(HadoopPath):
    """A uniquely named path created by the current run. Only these paths can be deleted."""

    def publish_as(self, target: HadoopPath) -> StagingPath:
        self.move_to(target)
        return StagingPath(self.spark, str(target), self)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
