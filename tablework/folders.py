"""Helpers for directory listings and small metadata files on any Hadoop file system configured for the session."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and authority so it resolves to the same location on every node."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the URL and size of every file under `folder`, including hidden and empty files."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    pending_dirs = [hadoop_path]
    while pending_dirs:
        for entry in fs.listStatus(pending_dirs.pop()):
            if entry.isDirectory():
                pending_dirs.append(entry.getPath())
            else:
                yield _as_url(entry.getPath()), entry.getLen()


def _as_url(hadoop_path) -> str:
    return hadoop_path.toUri().toString().replace(":///", ":/", 1)


def path_to_url(spark: SparkSession, path: str) -> str:
    """Convert `path` to a percent-encoded URL in the format Spark uses for input file paths."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return _as_url(fs.makeQualified(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def supports_unicode_names(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` supports non-ASCII file names. Local paths require a JVM with a UTF-8 locale."""
    encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    return encoding == "UTF-8" or not qualify_path(spark, folder).startswith("file:")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")
