"""Write a table as a set of files that atomically replaces the previous set.

Tasks write to a hidden staging directory and list their files in their commit message, so only one
attempt per task is committed. The job commit moves the staged files into the output directory under
unique names, then atomically updates ``_MANIFEST``. Readers follow the manifest, so they see a
complete set no matter when a job fails. Replaced part files are not deleted; they are moved to
``_superseded`` for the user to restore or remove.
"""

import json
import posixpath
import re
import shutil
import uuid
from abc import abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import cache
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage

from footreach.sources.task_files import open_file, open_file_system

Part = Mapping[str, bytes | BinaryIO]

MANIFEST = "_MANIFEST"

_PART_NAME_PATTERN = re.compile(r"part-\d+-\d+-[0-9a-f]{12}\.\w+|part-\d{5}\.gpkg")
_MAX_CONCURRENT_MOVES = 16


@dataclass
class Drafts(WriterCommitMessage):
    """Paths of the files staged by one task attempt."""

    paths: list[str]


class FileSetWriter(DataSourceArrowWriter):
    """Base commit protocol; subclasses implement ``parts``. Unrelated files are left untouched."""

    def __init__(self, folder: str, overwrite: bool):
        self._uri = folder
        self._overwrite = overwrite
        self._run = uuid.uuid4().hex[:12]
        self._files, self._folder = open_file_system(folder)
        self._drafts = f"{self._folder}/_writing-{self._run}"

    @abstractmethod
    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
        """Yield a mapping of file extension to content for each output part.

        Content given as an open file is copied before the next part is requested.
        """

    @abstractmethod
    def empty_part(self) -> Mapping[str, bytes]:
        """Return the single part to write for an empty table."""

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Drafts:
        return self._draft(self.parts(iterator), TaskContext.get().partitionId())

    def commit(self, messages: list[Drafts | None]) -> None:
        manifest = _read_manifest(self._uri)
        retained_names = [] if self._overwrite or manifest is None else manifest
        staged_paths = [path for message in messages for path in message.paths]
        staged_paths = (
            staged_paths
            if staged_paths or retained_names
            else self._draft([self.empty_part()], 0).paths
        )
        if manifest is None:
            self._publish([])
        self._move_all(staged_paths, self._folder)
        committed_names = {*retained_names, *map(posixpath.basename, staged_paths)}
        self._publish(committed_names)
        self._files.delete_dir(self._drafts)

        entries = self._files.get_file_info(FileSelector(self._folder))
        parts = (
            entry for entry in entries if _PART_NAME_PATTERN.fullmatch(entry.base_name)
        )
        if superseded_paths := [
            part.path for part in parts if part.base_name not in committed_names
        ]:
            self._move_all(superseded_paths, f"{self._folder}/_superseded/{self._run}")

    def abort(self, messages: list[Drafts | None]) -> None:
        """Delete this run's files unless they are already committed to the manifest."""
        names = {
            posixpath.basename(path)
            for message in messages
            if message
            for path in message.paths
        }
        for name in names - set(_read_manifest(self._uri) or ()):
            with suppress(FileNotFoundError):
                self._files.delete_file(f"{self._folder}/{name}")
        with suppress(FileNotFoundError):
            self._files.delete_dir(self._drafts)

    def _draft(self, parts: Iterable[Part], partition_id: int) -> Drafts:
        attempt_dir = f"{self._drafts}/{uuid.uuid4().hex}"
        paths = []
        for index, part in enumerate(parts):
            for suffix, content in part.items():
                paths.append(
                    f"{attempt_dir}/part-{partition_id:05d}-{index:03d}-{self._run}.{suffix}"
                )
                self._store(paths[-1], content)
        return Drafts(paths)

    def _publish(self, names: Iterable[str]) -> None:
        self._store(f"{self._drafts}/{MANIFEST}", json.dumps(sorted(names)).encode())
        self._files.move(f"{self._drafts}/{MANIFEST}", f"{self._folder}/{MANIFEST}")

    def _store(self, path: str, content: bytes | BinaryIO) -> None:
        self._files.create_dir(posixpath.dirname(path))
        with self._files.open_output_stream(path, compression=None) as output:
            shutil.copyfileobj(
                BytesIO(content) if isinstance(content, bytes) else content, output
            )

    def _move_all(self, paths: list[str], target_dir: str) -> None:
        self._files.create_dir(target_dir)
        target_paths = [f"{target_dir}/{posixpath.basename(path)}" for path in paths]
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self._files.move, paths, target_paths))


def strays(paths: Iterable[str]) -> list[str]:
    """Return the part files whose directory has a manifest that does not list them."""

    @cache
    def get_committed_names(folder: str) -> set[str] | None:
        return None if (manifest := _read_manifest(folder)) is None else set(manifest)

    def is_orphan(folder: str, name: str) -> bool:
        names = (
            get_committed_names(folder) if _PART_NAME_PATTERN.fullmatch(name) else None
        )
        return names is not None and name not in names

    return [path for path in paths if is_orphan(*posixpath.split(path))]


def _read_manifest(folder: str) -> list[str] | None:
    try:
        with open_file(f"{folder}/{MANIFEST}") as file:
            return json.loads(file.readall())
    except FileNotFoundError:
        return None
