"""Direct file I/O from tasks, on any file system that Arrow supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if re.match(r"(?!file:)[A-Za-z][\w+.-]*://", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)


def map_or_read_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if local and read into memory otherwise."""
    filesystem, fs_path = resolve_filesystem(path)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with opener(fs_path) as source:
        return source.read_buffer()


@contextmanager
def created_whole(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate tasks are safe."""
    filesystem, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    filesystem.move(temp_path, fs_path)
