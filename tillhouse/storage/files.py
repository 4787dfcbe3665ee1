"""File and folder operations on any file system that Spark can write to."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFileSystem:
    """A wrapper for the Hadoop file system at ``location``. Manages paths and markers; Spark handles table I/O."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._utilities = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
        return [name for name in self.matching(folder, "*") if not is_hidden(name)]

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to ``folder`` and including hidden ones."""
        matches = self._system.globStatus(
            self._path(f"{escape_glob(folder)}/{pattern}")
        )
        if not matches:
            return []
        # Fetch all paths as a single "{path,path}" string to avoid several JVM round trips per path.
        paths = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            self._utilities.stat2Paths(matches)
        )
        return sorted(
            f",{paths[1:-1]}".split(f",{self.qualified(folder).rstrip('/')}/")[1:]
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def touch(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._system.createNewFile(self._path(path))

    def copy(self, source: str, target: str) -> None:
        """Copy a single file to a path on any file system."""
        conf = self._system.getConf()
        destination = self._path(target)
        source_args = self._system, self._path(source)
        self._utilities.copy(
            *source_args, destination.getFileSystem(conf), destination, False, conf
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary folder in ``parent`` that is deleted when the application exits."""
        folder = self._new_folder(parent, prefix)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new staging folder in ``parent``. It is deleted on success and kept for recovery on failure."""
        folder = self._new_folder(parent, "stage")
        yield folder
        self._system.delete(self._path(folder), True)

    def _new_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        if not self._system.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")
        return folder
