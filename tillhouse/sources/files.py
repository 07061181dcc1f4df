"""File utilities that work on any file system Spark can access."""

import re
from collections.abc import Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    files: int
    bytes: int


def unique_name() -> str:
    return uuid4().hex[:12]


def exactly(name: str) -> str:
    """Escape glob metacharacters so the pattern matches only this relative path."""
    return re.sub(r"[\\{},*?\[\]]", r"\\\g<0>", name)


def glob_any_of(names: Iterable[str]) -> str:
    return "{" + ",".join(map(exactly, names)) + "}"


class Folder:
    """A path on a Hadoop file system. `folder / "name"` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        if not statuses:
            return []
        # Join the paths in the JVM to avoid several Py4J calls per path.
        paths = (
            self._java("java.util.Collections").nCopies(len(statuses), None).toArray()
        )
        typed_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        self._java("java.lang.System").arraycopy(
            typed_paths, 0, paths, 0, len(statuses)
        )
        path_list = self._java("java.util.Arrays").asList(paths)
        listing = self._java("org.apache.hadoop.util.StringUtils").join("\n", path_list)
        return sorted(
            path.removeprefix(f"{self.path}/") for path in listing.split("\n")
        )

    def usage(self, name: str) -> StorageUsage:
        """Return the file count and total bytes under the relative path `name`."""
        summary = self._fs.getContentSummary(self._path.suffix(f"/{name}"))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def file_sizes(self, name: str) -> dict[str, int]:
        """Return the size in bytes of each Parquet file directly under the relative path `name`."""
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._path.suffix(f"/{name}"))
        }
        return {
            file_name: size
            for file_name, size in sizes.items()
            if file_name.endswith(".parquet")
        }

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file. An existing file is never overwritten."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Atomically rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted when its `with` block ends, or otherwise on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillhouse-{unique_name()}")
        self.create()
        self._fs.deleteOnExit(self._path)

    def discard(self, path: str) -> None:
        """Delete a path that this application wrote inside this folder, ahead of the final cleanup."""
        target = Folder(self.spark, path)
        if not target.path.startswith(f"{self.path}/"):
            raise ValueError(f"{target.path} lies outside {self.path}")
        self._fs.delete(target._path, True)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
