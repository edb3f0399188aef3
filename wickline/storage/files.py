"""Small-file operations on any file system that Spark can access."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_own = False

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that default to the local file system."""
        return self._system.makeQualified(self._path).toUri().toString()

    @property
    def mounted_path(self) -> str | None:
        """The absolute local path, or None if the location is not on the local file system."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def fresh(self, prefix: str) -> Location:
        """Return a uniquely named child location."""
        child = self / f"{prefix}-{uuid4().hex}"
        child._is_own = True
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(self._path)
        )

    def fingerprint(self) -> str:
        """Return a string that changes when the content is rewritten or appended to."""
        size_bytes = self._system.getContentSummary(self._path).getLength()
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return f"{self.path}:{size_bytes}:{modified_at}"

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. Fails if it already exists."""
        staging_file = Location(self.spark, self.path.rpartition("/")[0]).fresh(
            "_draft"
        )
        stream = self._system.create(staging_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Fails if the target exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this location. Fails unless it was returned by ``fresh``."""
        if not self._is_own:
            raise PermissionError(f"{self} was not made by this application")
        self._system.delete(self._path, True)

    def temporary_folder(self, prefix: str) -> Location:
        """Create a subdirectory that is deleted when the Spark application exits."""
        temp_dir = self.fresh(prefix)
        temp_dir.make_folder()
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir
