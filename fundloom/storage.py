"""File and directory operations on the file system that Spark resolves for a path."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options. On a local file system, Hadoop would otherwise write a checksum file next to each
# file and, without its native library, spawn a process just to set that file's permissions.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Storage:
    """Wrapper around the Hadoop file system for a path, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._context = context = spark.sparkContext
        self._own: set[str] = set()
        self._gateway = context._gateway
        self._path = context._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        return self._files.getFileStatus(self._path(path)).getLen()

    def names_in(self, folder: str) -> list[str]:
        """Return sorted entry names, excluding hidden ones; empty if the directory is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files_in(self, folder: str) -> list[str]:
        """Return sorted file names, including hidden ones; empty if the directory is missing."""
        entries = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def mount_point(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is not on a mounted file system."""
        uri = self._files.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def require_shared(self, folder: str) -> None:
        """Raise ValueError if an existing local directory is not visible to cluster executors."""
        local_path = self.mount_point(folder)
        num_tasks = self._context.defaultParallelism
        if local_path and not re.fullmatch(r"local(\[.*])?", self._context.master):
            if (
                not self._context.parallelize([local_path] * num_tasks, num_tasks)
                .map(os.path.isdir)
                .min()
            ):
                raise ValueError(f"{folder} is not on a disk that all executors share")

    def read_text(self, path: str) -> str:
        """Read a small control file as text."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small control file."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy(self, source: str, target: str) -> None:
        """Copy one file to a new path, which may be on another file system."""
        conf = self._files.getConf()
        dest = self._path(target)
        copy = self._context._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._files, self._path(source), dest.getFileSystem(conf), dest, False, conf
        )

    def publish(self, staging_path: str, target: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        dest = self._path(target)
        if self._files.exists(dest):
            raise FileExistsError(target)
        self._files.mkdirs(dest.getParent())
        if not self._files.rename(self._path(staging_path), dest):
            raise OSError(f"could not rename {staging_path} to {target}")

    def can_concatenate(self) -> bool:
        """Return whether files can be concatenated without copying their data, as on HDFS."""
        return self._files.hasPathCapability(self._root, "fs.capability.paths.concat")

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate part files into a new file. The parts may be deleted in the process."""
        paths = self._gateway.new_array(self._path, len(parts))
        for position, part in enumerate(parts):
            paths[position] = self._path(part)
        self.write_text(target, "")
        self._files.concat(self._path(target), paths)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        folder = self._new_folder(parent, prefix)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary directory that is deleted at the end of the ``with`` block."""
        folder = self._new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.remove_own(folder)

    def new_path(self, parent: str, prefix: str) -> str:
        """Generate a unique path and register it as owned by this instance."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        self._own.add(path)
        return path

    def remove_own(self, path: str) -> bool:
        """Delete a path only if this instance's ``new_path`` issued it; return True if deleted."""
        return path in self._own and self._files.delete(self._path(path), True)

    def _new_folder(self, parent: str, prefix: str) -> str:
        folder = self.new_path(parent, prefix)
        self._files.mkdirs(self._path(folder))
        return folder
