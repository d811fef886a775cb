"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

import re
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters such as ``*`` and ``[`` so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory accessed via the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._jvm = path, spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = object.__new__(Location)
        child.path = f"{self.path.rstrip('/')}/{name}"
        child._jvm, child._new_path, child._files = (
            self._jvm,
            self._new_path,
            self._files,
        )
        child._path = self._new_path(child.path)
        return child

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._files.isDirectory(self._path)

    def is_file_of_at_most(self, max_bytes: int) -> bool:
        """Return whether the path is a file no larger than ``max_bytes``."""
        fs, path = self._files, self._path
        return fs.isFile(path) and fs.getFileStatus(path).getLen() <= max_bytes

    def depth(self) -> int:
        """Return the number of path segments from the file system root."""
        return self._files.makeQualified(self._path).depth()

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark's catalog expects."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified URI for use with other libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString().rstrip("/")

    def names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        return (
            self._names_of(self._files.listStatus(self._path)) if self.exists() else []
        )

    def folder_names(self, predicate: Callable[[str], bool]) -> set[str]:
        """Return the immediate subdirectory names that satisfy ``predicate``."""
        statuses = self._files.listStatus(self._path)
        names = enumerate(self._names_of(statuses))
        return {
            name for i, name in names if predicate(name) and statuses[i].isDirectory()
        }

    def walk(self) -> set[str]:
        """Return the fully qualified paths of this location and all its descendants."""
        paths, stack = {self.full_path()}, [self._path]
        while stack:
            for entry in self._files.listStatus(stack.pop()):
                paths.add((path := entry.getPath()).toString())
                if entry.isDirectory():
                    stack.append(path)
        return paths

    def matches(self, pattern: str) -> dict[str, bool]:
        """Map each relative path that matches a glob pattern to whether it is an empty file."""
        base = self._files.makeQualified(self._path).toUri().getPath()
        statuses = (
            self._files.globStatus(self._new_path(f"{literal_path(base)}/{pattern}"))
            or []
        )
        return {
            stat.getPath().toUri().getPath()[len(base) + 1 :]: stat.isFile()
            and not stat.getLen()
            for stat in statuses
        }

    def read_text(self) -> str:
        """Read a small UTF-8 file as a string."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty file and its parent directories if the path does not exist."""
        if not self.exists():
            self._files.create(self._path, False).close()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as ``create_bytes``."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. ``target`` must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{self.path} cannot be moved to {target.path}.")

    def _names_of(self, statuses: object) -> list[str]:
        """Extract the names from a FileStatus array in bulk, avoiding a JVM call per entry."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]


class TemporaryFolder(Location):
    """A new, uniquely named directory under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self, name: str) -> None:
        """Delete a file from this directory if it exists."""
        self._files.delete((self / name)._path, False)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class CreatedFileRegistry:
    """Tracks the files created by this run, which deletes only these and temporary directories."""

    def __init__(self) -> None:
        self._paths_in: dict[str, set[str]] = {}

    def add(self, location: Location) -> None:
        """Register a directory this run has just created, along with its contents."""
        self._note(location.walk())

    def move(self, source: Location, target: Location) -> None:
        """Rename a file or directory and update its registered paths without listing it again."""
        old_prefix = source.full_path()
        new_prefix = target.full_path()
        source.move_to(target)
        self._note(
            new_prefix + path.removeprefix(old_prefix)
            for path in self._take(old_prefix)
        )

    def forget(self, location: Location) -> bool:
        """Unregister a file or directory and return whether this run created all of it."""
        paths = location.walk()
        return paths <= set().union(*map(self._take, paths))

    def delete(self, location: Location) -> bool:
        """Delete a location if this run created all of it, and return whether it was deleted."""
        return self.forget(location) and location._files.delete(location._path, True)

    def _note(self, paths: Iterable[str]) -> None:
        for path in paths:
            self._paths_in.setdefault(path.rpartition("/")[0], set()).add(path)

    def _take(self, path: str) -> set[str]:
        """Unregister a path and its descendants, and return those that were registered."""
        siblings = self._paths_in.get(path.rpartition("/")[0], set())
        removed, stack = siblings & {path}, [path]
        siblings.discard(path)
        while stack:
            children = self._paths_in.pop(stack.pop(), set())
            removed |= children
            stack += children
        return removed
