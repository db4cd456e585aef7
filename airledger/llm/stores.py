"""File I/O for the library's custom binary formats, on a filesystem shared by all tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `path` on success, so a failed task leaves no partial file there."""
    filesystem, resolved_path = _resolve_filesystem(path)
    parent_dir = resolved_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return LocalFileSystem(), str(
            Path("/" + path[5:].lstrip("/") if scheme else path).absolute()
        )
    return FileSystem.from_uri(path)
