"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def open_task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from ``FileSystem.qualified``.

    Python tasks cannot access Hadoop's file system API. Arrow supports HDFS, S3, GCS and Azure. A ``file:`` path
    must be on a mount shared by all executors.
    """
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return ``path`` as an absolute URI, including the scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute form of ``path``."""
        return self._fs.makeQualified(self._path(path)).depth()

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, excluding the marker and hidden files that Spark skips."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def fingerprint(self, path: str) -> tuple[int, int, int]:
        """Return the modification time, size in bytes and file count of ``path``, for change detection."""
        hadoop_path = self._path(path)
        summary = self._fs.getContentSummary(hadoop_path)
        mtime = self._fs.getFileStatus(hadoop_path).getModificationTime()
        return mtime, summary.getLength(), summary.getFileCount()

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at ``path``."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def stamp_in_order(self, paths: Sequence[str]) -> None:
        """Set modification times one second apart, ending now. Object stores keep the original write time."""
        for mtime_seconds, path in enumerate(paths, int(time.time()) - len(paths) + 1):
            self._fs.setTimes(self._path(path), mtime_seconds * 1_000, -1)

    def create_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_folder(self, path: str, *, remove_on_exit: bool = False) -> None:
        """Create a directory, failing if it exists so that cleanup never deletes a pre-existing one."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        if remove_on_exit:
            self._fs.deleteOnExit(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory under ``parent`` that is hidden from readers and deleted on exit."""
        temp_dir = f"{parent}/_scratch-{uuid4().hex}"
        self.create_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self.remove_own_folder(temp_dir)

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a directory. The caller must have named and created it during this run."""
        self._fs.delete(self._path(path), True)

    @contextmanager
    def new_folder(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path that is renamed to ``path`` only if the block succeeds."""
        staging_dir = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        yield staging_dir
        self.rename(staging_dir, path)

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")
