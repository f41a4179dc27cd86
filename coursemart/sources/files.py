"""Small metadata files on any Hadoop-compatible file system: HDFS, object store or local disk."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Location:
    """A file or folder, addressed by a path or URI. `location / "name"` returns a child."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def full_uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the file or folder exists."""
        return self._file_system.exists(self._path)

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last child, by name, that matches a glob, or None if nothing matches."""
        statuses = self._file_system.globStatus((self / pattern)._path)
        return self / statuses[-1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the URIs under this folder that match a glob, sorted by name."""
        statuses = self._file_system.globStatus((self / pattern)._path)
        return [status.getPath().toString() for status in statuses or ()]

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file under this folder that matches a glob."""
        statuses = self._file_system.globStatus((self / pattern)._path)
        return [status.getLen() for status in statuses or ()]

    def read_text(self) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._file_system.mkdirs(self._path)

    def move_to(self, destination: "Location") -> None:
        """Move this file or folder to `destination`, which must not already exist."""
        if destination.exists():
            raise FileExistsError(destination.uri)
        if not self._file_system.rename(self._path, destination._path):
            raise OSError(f"could not move {self.uri} to {destination.uri}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, _HADOOP_PATH)(self.uri)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder:
    """A uniquely named folder owned by this run. A run may only delete folders it created.

    Unless `lasting` is set, the folder is deleted automatically when the Spark application exits.
    """

    def __init__(self, parent: Location, prefix: str, lasting: bool = False) -> None:
        self.location = parent / f"{prefix}-{uuid4().hex}"
        self.location.create_folder()
        if not lasting:
            self.location._file_system.deleteOnExit(self.location._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self.location._file_system.delete(self.location._path, True)
