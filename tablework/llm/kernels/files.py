"""Memory-mapped access to files in the shared folder from within a task."""

import pyarrow as pa
from pyarrow import fs

from tablework.tasks.files import OutputFolder


def open_mapped(url: str, name: str) -> pa.NativeFile:
    """Open a file, memory-mapping it on a mounted file system and reading it on demand from any other store."""
    folder = OutputFolder(url)
    path = f"{folder.root}/{name}"
    return (
        pa.memory_map(path)
        if isinstance(folder.system, fs.LocalFileSystem)
        else folder.system.open_input_file(path)
    )


def map_file(url: str, name: str) -> pa.Buffer:
    """Return a file's contents as a buffer. Zero-copy, except for remote stores, which cannot be memory-mapped."""
    with open_mapped(url, name) as file:
        return file.read_buffer()
