"""Small-file I/O and directory listings on any Hadoop file system that Spark writes to."""

from __future__ import annotations

import uuid
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Written last, as Spark's own writers do; a folder without it is treated as incomplete.
SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A path on a Hadoop file system. Pre-existing data is never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI. A path without a scheme uses the default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def unique_child(self, prefix: str = "") -> Location:
        """Return a unique path in this folder that will not collide with other writers."""
        return self / f"{prefix}{uuid.uuid4().hex}"

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[Location]:
        """List this folder's non-hidden entries, sorted by name; empty if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def expire(self) -> None:
        """Mark this folder for deletion on exit. Use only on folders the application created."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def is_complete(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        fs, marker_path = (self / SUCCESS_MARKER)._resolve()
        fs.createNewFile(marker_path)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            raise OSError(f"Could not read {self.path} to its end") from error
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file via a hidden temporary file, so readers never see a partial write."""
        temp_file = self.parent.unique_child(".draft-")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.publish_as(self)

    def publish_as(self, target: Location) -> None:
        """Rename a newly written file or folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        fs, source = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"Could not publish {self.path} as {target.path}")

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class ScratchFolder(Location):
    """A uniquely named temporary folder, created on construction and deleted on application exit.

    When used as a context manager, it is deleted at the end of the block.
    """

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, parent.unique_child(f"{prefix}-").path)
        fs, path = self._resolve()
        fs.mkdirs(path)
        self.expire()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete this folder immediately."""
        fs, path = self._resolve()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)
