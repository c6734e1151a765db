"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import time
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or local disk, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def count_data_files(self, suffix: str = "") -> int:
        """Count the entries directly under this path that Spark doesn't treat as hidden."""
        return len(self._files.globStatus((self / f"[^_.]*{suffix}")._path) or ())

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the ``column=value`` partitions directly under this path."""
        if not self.exists():
            return []
        prefix = f"{column}="
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def rename(self, target: SharedPath) -> None:
        """Move this path to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()


def _part_number(file: JavaObject) -> int:
    return int(file.getName().split("-")[1])


class StagedFolder:
    """A hidden staging directory, written by this process and published with a single rename.

    The library only ever deletes these directories, so caller-supplied paths cannot be lost.
    """

    def __init__(self, parent: SharedPath):
        self.path = parent / f"_staged-{uuid.uuid4().hex}"

    def publish(self, target: SharedPath) -> None:
        self.path.rename(target)
        self.path = target

    def date_files_by_name(self) -> None:
        """Set modification times in part-number order, since file streams read the oldest first."""
        statuses = self.path._files.globStatus((self.path / "part-*")._path)
        files = sorted((status.getPath() for status in statuses), key=_part_number)
        for mtime_seconds, file in enumerate(
            files, start=int(time.time()) - len(files)
        ):
            self.path._files.setTimes(file, 1000 * mtime_seconds, -1)

    def discard(self) -> None:
        self.path._files.delete(self.path._path, True)
