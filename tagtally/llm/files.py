"""Binary files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import NativeFile, fs


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a URI or an absolute path, and the folder's path there."""
    return fs.FileSystem.from_uri(folder)


def new_file(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file under a name that no other task or attempt uses: its name and its open stream.

    A task that is run again writes another file. Only files named in the rows that a job returns
    count, so what a failed attempt leaves behind is never read.
    """
    store, path = storage(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, store.open_output_stream(posixpath.join(path, name), compression=None)
