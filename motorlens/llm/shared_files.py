"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, FileType


def locate(path: str) -> tuple[FileSystem, str]:
    """The file system of a path, a URI or a plain local one, and the path in it."""
    return FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


@contextmanager
def committed_file(folder: str, name: str) -> Iterator[NativeFile]:
    """A file that appears under its name only when it is complete.

    It is written under a hidden name of this attempt and renamed at the end. A repeated
    task writes the same content, so whichever attempt ends last leaves the same file.
    """
    files, root = locate(folder)
    files.create_dir(root, recursive=True)
    hidden = f"{root}/_{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(hidden, compression=None) as out:
        yield out
    final = f"{root}/{name}"
    if files.get_file_info(final).type == FileType.File:
        files.delete_file(final)
    files.move(hidden, final)
