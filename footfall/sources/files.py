"""File metadata helpers for any file system that Spark supports. These never read or write table data."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_EARLIER_RESULTS = "_earlier"


def join(folder: str, *names: str) -> str:
    """Join path components onto a folder path or URL."""
    return posixpath.join(folder, *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder or glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(folder, _SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker, in case the cluster is configured not to."""
    touch(spark, join(folder, _SUCCESS_MARKER))


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in a folder that start with ``prefix``. Returns an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    name_filter = _java_class(spark, "org.apache.hadoop.fs.GlobFilter")(prefix + "*")
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, name_filter)
    )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_path``, ``file_name`` and ``file_size`` of each file Spark would read for a path or glob."""
    listing = spark.read.format("binaryFile").load(path)
    return listing.select(
        "_metadata.file_path", "_metadata.file_name", "_metadata.file_size"
    )


def url_to_escaped_glob(url: str) -> str:
    """Decode a file URL reported by Spark and escape glob characters, so that readers match exactly that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(url))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, with its parent folders, unless it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file, creating any missing parent folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within the same file system, creating any missing parent folders."""
    (fs, source), (_, destination) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"cannot rename {path} to {new_path}")


def archive_existing(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Move any of the relative paths that exist in the folder to a new timestamped subfolder of ``_earlier``."""
    archive_folder = join(
        folder,
        _EARLIER_RESULTS,
        f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
    )
    for name in names:
        if exists(spark, join(folder, name)):
            rename(spark, join(folder, name), join(archive_folder, name))


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Archive any existing output at the path with :func:`archive_existing`, and return the path."""
    folder, name = posixpath.split(path.rstrip("/"))
    archive_existing(spark, folder, [name])
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder inside ``parent`` and delete it recursively on exit."""
    path = join(parent, f"scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)
