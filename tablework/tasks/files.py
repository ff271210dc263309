"""Executor-side helpers for writing, listing and reading files."""

import hashlib
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Characters that Spark percent-encodes in file URLs.
_URI_UNSAFE_CHARS = re.compile(r'[\x00-\x1f\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')
_ENTRIES_PER_BATCH = 10_000


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


class OutputFolder:
    """A directory on shared storage, identified by a path that includes its URI scheme."""

    def __init__(self, url: str):
        scheme, _, location = url.partition(":")
        arrow_uri = (
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
        )
        self.system, self.root = fs.FileSystem.from_uri(arrow_uri)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file and rename it on success, so a failed task leaves no partial file at `name`."""
        path = f"{self.root}/{name}"
        parent_dir = posixpath.dirname(path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        self.system.create_dir(parent_dir)
        with self.system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            yield stream
        self.system.move(temp_path, path)


def write_files(
    url: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each (name, content) row as a file under `url`, and yield the file names."""
    folder = OutputFolder(url)
    for batch in batches:
        for name, content in iter_rows([batch]):
            with folder.create(name) as stream:
                stream.write(content)
        yield batch.select([0])


def copy_files(url: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy the file in each (name, source path) row to the directory at `url`, and yield the file names."""
    folder = OutputFolder(url)
    for batch in batches:
        for name, source_path in iter_rows([batch]):
            source = OutputFolder(source_path)
            with source.system.open_input_file(
                source.root
            ) as source_file, folder.create(name) as target_file:
                shutil.copyfileobj(source_file, target_file)
        yield batch.select([0])


def list_folders(
    url: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the directory in each input row, yielding (path, is_folder, byte_count) for its entries.

    Paths are relative to `url` and start with a slash. The empty path refers to `url` itself.
    """
    folder = OutputFolder(url)
    for (path,) in iter_rows(batches):
        for entries in batched(
            folder.system.get_file_info(fs.FileSelector(folder.root + path)),
            _ENTRIES_PER_BATCH,
        ):
            yield pa.record_batch(
                {
                    "path": [f"{path}/{entry.base_name}" for entry in entries],
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in entries
                    ],
                    "byte_count": pa.array(
                        [entry.size for entry in entries], pa.int64()
                    ),
                }
            )


def digest_files(
    url: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (percent-encoded path, byte_count, SHA-256 digest) for each input file path, relative to `url`."""
    folder = OutputFolder(url)

    def hash_file(path: str) -> dict:
        digest = hashlib.sha256()
        with folder.system.open_input_file(folder.root + path) as stream:
            while chunk := stream.read(1 << 16):
                digest.update(chunk)
            encoded_path = _URI_UNSAFE_CHARS.sub(lambda match: quote(match[0]), path)
            return {
                "path": encoded_path,
                "byte_count": stream.tell(),
                "digest": digest.hexdigest(),
            }

    for rows in batched(iter_rows(batches), _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist([hash_file(path) for (path,) in rows])
