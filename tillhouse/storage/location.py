"""Paths on any Hadoop file system accessible to the Spark session."""

from __future__ import annotations

from copy import copy
from os import PathLike

from pyspark.sql import SparkSession

# Reader options for an input directory. By default, a file stream skips files over a week older than the newest.
RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Location:
    """A fully qualified file or directory path, with the metadata operations that the warehouse needs."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, relative_path: str) -> Location:
        child = copy(self)
        child._path = self._new_path(self._path, relative_path)
        return child

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries Spark would read, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string, since a Py4J call per path costs about a millisecond.
        paths = self._as_sequence(
            self._paths_of(self._files.listStatus(self._path))
        ).mkString("\0")
        names = (path.rpartition("/")[2] for path in paths.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in seconds, according to the file system's clock."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._entries()
        }

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def touch(self) -> None:
        """Write an empty file."""
        self._files.create(self._path).close()

    def move_to(self, target: Location) -> None:
        # Hadoop would move the directory into an existing target instead of failing.
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def rename(self, name: str) -> None:
        if not self._files.rename(
            self._path, self._new_path(self._path.getParent(), name)
        ):
            raise OSError(f"cannot rename {self} to {name}")

    def remove(self) -> None:
        """Delete a file or directory created by this run."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._files.deleteOnExit(self._path)

    def _entries(self) -> list:
        return list(self._files.listStatus(self._path)) if self.exists() else []
