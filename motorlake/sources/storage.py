"""Hadoop file system helpers, and a staging area that publishes completed output by renaming."""

import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import SparkSession

from motorlake.errors import LakeError
from motorlake.session import new_work_path


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """Wrapper around the session's Hadoop file systems: local, HDFS or object stores."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._systems: dict[str, Any] = {}

    def _files(self, path: str) -> Any:
        authority = re.match(r"(\w[\w+.-]*:(//[^/]*)?)?", path)[0]
        if authority not in self._systems:
            self._systems[authority] = self._path(path).getFileSystem(self._settings)
        return self._systems[authority]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files(path).exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of a path, for non-Spark readers."""
        return self._files(path).makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files(directory).listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size_bytes(self, path: str) -> int:
        """Return the size of a file, or the recursive size of a directory, in bytes."""
        return self._files(path).getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files(path).mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files(path).create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._files(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        destination = self._path(target)
        self._files(target).mkdirs(destination.getParent())
        if self.exists(target) or not self._files(target).rename(
            self._path(source), destination
        ):
            raise LakeError(f"Could not move {source} to {target}.")


def create_temp_dir(spark: SparkSession) -> str:
    """Create a directory under the shared work directory that is deleted on application exit."""
    temp_dir = new_work_path(spark, "scratch")
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


class StagingArea(Storage):
    """A per-run staging directory under ``root``.

    Output is published by renaming a directory, so readers never see partial results. Replaced
    data is archived under ``_replaced``, so an overwrite can be rolled back. Only this run's own
    staging directories are ever deleted.

    ``root`` may be a function that maps each name to its own root. Output is then staged under
    its target root, so that no rename crosses file systems.
    """

    def __init__(self, spark: SparkSession, root: str | Callable[[str], str]) -> None:
        super().__init__(spark)
        self._run = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        self._root_of = root if callable(root) else lambda _: root
        self._own_folders: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for staging_dir in self._own_folders:
            self._files(staging_dir).delete(self._path(staging_dir), True)

    def path(self, name: str) -> str:
        """Return the staging path for ``root/name``, creating the staging directory if needed."""
        staging_dir = f"{self._root_of(name)}/_staging/{self._run}"
        if staging_dir not in self._own_folders:
            self.make_folder(staging_dir)
            self._own_folders.add(staging_dir)
        return f"{staging_dir}/{name}"

    def publish(self, name: str, replace: bool = False) -> None:
        """Move the staged output to ``root/name``."""
        if replace:
            self.archive(name)
        self.move(self.path(name), f"{self._root_of(name)}/{name}")

    def archive(self, name: str) -> None:
        """Move ``root/name``, if it exists, under ``_replaced`` so readers no longer see it."""
        root = self._root_of(name)
        if self.exists(f"{root}/{name}"):
            self.move(f"{root}/{name}", f"{root}/_replaced/{self._run}/{name}")
