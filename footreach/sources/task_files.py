"""File access from inside tasks, for formats that Spark cannot read or write itself.

Python tasks cannot use the session's Hadoop file systems. They use Arrow's, which cover mounted
folders, HDFS, S3, GCS and Azure with their default credentials, or one that is registered here.
"""

import os
import re
from collections.abc import Callable
from threading import Lock

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

from footreach.sources.folders import Folder

FileSystemOpener = Callable[[str], tuple[FileSystem, str]]

_openers: dict[str, FileSystemOpener] = {}
# Spark rejects concurrent registrations of the same data source name.
_registration_lock = Lock()


def register_file_system(scheme: str, opener: FileSystemOpener) -> None:
    """Register ``opener`` as the ``open_file_system`` handler for ``scheme`` in all later jobs."""
    _openers[scheme] = opener


def open_file_system(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a Spark-style path, and the path within that file system.

    Tasks do not know Spark's default file system, so callers must pass a fully qualified path
    from ``resolve_task_path`` or ``list_files``.
    """
    scheme = next(iter(re.findall(r"^([\w+.-]+):/", path)), "file")
    if scheme in _openers:
        return _openers[scheme](path)
    if scheme == "file":
        return LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", path))
    try:
        return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    except (pa.ArrowInvalid, OSError) as error:
        raise OSError(f"tasks cannot open {path}; see register_file_system") from error


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = open_file_system(path)
    return file_system.open_input_file(path)


def resolve_task_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, failing fast if tasks would have no file system for it."""
    uri = Folder(spark, path).uri
    open_file_system(uri)
    return uri


def list_files(spark: SparkSession, *paths: str, names: str = "*") -> DataFrame:
    """List the files matching the given file paths, directories or glob patterns.

    The result has the columns ``file_name`` (the full path), ``length`` and ``modified``.
    """
    files = spark.read.format("binaryFile").load(list(paths), pathGlobFilter=names)
    return files.selectExpr(
        "path AS file_name", "length", "modificationTime AS modified"
    )


def register_data_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source for the session and current thread, and return its name."""
    type(spark)._get_j_spark_session_class(spark._jvm).setActiveSession(
        spark._jsparkSession
    )
    with _registration_lock:
        spark.dataSource.register(source)
    return source.name()
