"""Paths on any file system that Spark can write to."""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through Hadoop's FileSystem to support HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def fresh(self, prefix: str) -> Location:
        """Return a unique child path whose name starts with `prefix`."""
        return self / f"{prefix}-{uuid4().hex}"

    def qualified(self) -> Location:
        """Return the fully qualified location, which is independent of the working directory."""
        return Location(self.spark, self._system.makeQualified(self._handle))

    def uri(self) -> str:
        """Return the qualified path as a percent-encoded URI, as Spark reports file paths."""
        return self._system.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def matches(self) -> list[Location]:
        """Expand this path as a glob pattern and return the matches sorted by path."""
        statuses = self._system.globStatus(self._handle) or ()
        return sorted(
            (Location(self.spark, status.getPath()) for status in statuses), key=str
        )

    def last_match(self) -> Location | None:
        """Return the last glob match, if any, without fetching the other paths from the JVM."""
        statuses = self._system.globStatus(self._handle) or ()
        return (
            Location(self.spark, statuses[len(statuses) - 1].getPath())
            if len(statuses)
            else None
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def size(self) -> int:
        return self._system.getContentSummary(self._handle).getLength()

    def fingerprint(self) -> str:
        """Return a metadata hash that detects changes to a file or a folder's direct children."""
        statuses = self._system.listStatus(self._handle)
        entries = sorted(
            f"{status.getPath()}:{status.getModificationTime()}" for status in statuses
        )
        return sha256(f"{entries}:{self.size()}".encode()).hexdigest()

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: str | bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = temp_file._system.create(temp_file._handle, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._handle)
