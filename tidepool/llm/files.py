"""Binary files in the shared folder, written and read from tasks by URI or path."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file; a plain path is local to all, for example a mounted share."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def new_name(folder: str, suffix: str) -> str:
    """A file name that no other attempt of a task uses, so a repeated task never meets half a file."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def read_range(uri: str, start: int, length: int) -> bytes:
    store, path = open_store(uri)
    with store.open_input_file(path) as source:
        source.seek(start)
        return source.read(length)
