"""Writing whole files from Spark tasks.

Workbooks are produced on the executors, one file per task group, and stored
through ``pyarrow.fs`` so the same code writes to a local disk, HDFS or an
object store.  A file is always written whole at its final path, so a retried
task (or a re-run after a stop) replaces it and leaves no stray files; the
outbox that names the files is written only after every file is complete.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as pafs


def _filesystem(base: str) -> tuple[pafs.FileSystem, str]:
    if base.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + base[len("file:"):].lstrip("/")
    if base.startswith(("s3a://", "s3n://")):  # Hadoop's names for the same store
        base = "s3://" + base.split("://", 1)[1]
    if "://" in base:
        return pafs.FileSystem.from_uri(base)
    return pafs.LocalFileSystem(), base


@contextmanager
def new_file(base: str, relative_path: str) -> Iterator[pa.NativeFile]:
    """A stream that writes the file ``base/relative_path``."""
    filesystem, root = _filesystem(base)
    target = posixpath.join(root.rstrip("/"), relative_path)
    filesystem.create_dir(posixpath.dirname(target), recursive=True)
    with filesystem.open_output_stream(target) as stream:
        yield stream


def write_file(base: str, relative_path: str, data: bytes) -> int:
    """Store ``data`` at ``base/relative_path``; returns the number of bytes."""
    with new_file(base, relative_path) as stream:
        stream.write(data)
    return len(data)


def read_file(base: str, relative_path: str) -> bytes:
    filesystem, root = _filesystem(base)
    with filesystem.open_input_stream(posixpath.join(root.rstrip("/"), relative_path)) as stream:
        return stream.read()
