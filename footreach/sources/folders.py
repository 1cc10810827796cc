"""File utilities for any file system that Spark is configured to use."""

import uuid
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """A directory accessed through the session's Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every cluster node."""
        return self._files.makeQualified(self._root).toString()

    @property
    def parquet_options(self) -> dict[str, str]:
        """Write options that disable local ``.crc`` files, since Parquet has its own checksums."""
        return _NO_CHECKSUM_CONF if self.uri.startswith("file:") else {}

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def holds(self, file_uri: str) -> bool:
        """Return whether a file URI from ``DataFrame.inputFiles`` is under this directory."""
        return unquote(urlsplit(file_uri).path).startswith(self._prefix)

    @cached_property
    def _prefix(self) -> str:
        return self._files.makeQualified(self._root).toUri().getPath() + "/"

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` instead of overwriting."""
        temp_path = self._path_type(self._root, f".{name}.{uuid.uuid4().hex}")
        target_path = self._path_type(self._root, name)
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has added {self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory immediately rather than on exit."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)

    def remove_entry(self, name: str) -> None:
        """Delete a file or subdirectory immediately."""
        self._files.delete(self._path_type(self._root, name), True)
