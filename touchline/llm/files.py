"""Reading and writing single files in shared storage from inside tasks.

Tasks exchange files only through the folder the session shares between the
driver and the executors. A file appears under its name when it is complete: a
repeated or lost attempt leaves the same content or nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; a plain path is a local one."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator[object]:
    """A stream for ``uri``; the file takes its name once everything is written."""
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    unfinished = f"{path}.{uuid4().hex}.tmp"
    with store.open_output_stream(unfinished) as out:
        yield out
    store.move(unfinished, path)


def read_bytes(uri: str) -> bytes:
    store, path = locate(uri)
    with store.open_input_stream(path) as source:
        return source.read()
