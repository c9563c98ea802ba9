"""Find files by name using a distributed, recursive directory listing. No files are opened.

Each task traverses its assigned directories until it exhausts a listing budget, then returns the
unvisited ones. These are repartitioned for another pass until none remain. A small tree therefore takes
one pass, and a large one is parallelized wherever it branches. Files are filtered within each task.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, isnull

from curarium.runtime.filesystem import open_uri
from curarium.runtime.scratch import materialize
from curarium.runtime.session import create_literal_dataframe, get_shuffle_partitions

# The per-task listing budget and the equivalent time cost of one list request, both measured in entries.
NAMES_PER_TASK, NAMES_PER_REQUEST = 50_000, 100
_ENTRY_SCHEMA = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})

FileEntry = tuple[str, int | None]
"""A path relative to the root and its file size, which is ``None`` for a directory."""


@dataclass(frozen=True)
class WalkSpec:
    """Configuration for a directory traversal under a root URI.

    Attributes:
        is_wanted: Predicate on a file's path that decides whether to include it.
        enter: Maps each directory encountered to the one to list: itself or a descendant.
    """

    root_uri: str
    is_wanted: Callable[[str], bool]
    enter: Callable[[str], str] = lambda folder: folder

    def from_folders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Traverse one partition's directories, yielding matching files and unvisited directories."""
        start_folders = (
            folder for batch in batches for folder in batch["file_path"].to_pylist()
        )
        for entries in batched(self._walk(start_folders), 10_000):
            yield pa.record_batch(list(zip(*entries, strict=True)), _ENTRY_SCHEMA)

    def _walk(self, start_folders: Iterable[str]) -> Iterator[FileEntry]:
        (filesystem, root), budget = open_uri(self.root_uri), NAMES_PER_TASK
        for start_folder in start_folders:
            pending = [start_folder]
            while pending:
                budget -= NAMES_PER_REQUEST
                for path, is_folder, get_size in _list_folder(
                    filesystem, root, pending.pop()
                ):
                    budget -= 1
                    if is_folder and budget > 0:
                        pending.append(self.enter(path))
                    elif is_folder:
                        yield self.enter(path), None
                    elif self.is_wanted(path):
                        yield path, get_size()
                while pending and budget <= 0:
                    yield pending.pop(), None


def find_files(spark: SparkSession, walk: WalkSpec, start: str = "") -> DataFrame:
    """Recursively list the matching files under ``start`` as ``(file_path, size_bytes)``."""
    filesystem, root = open_uri(walk.root_uri)
    if (
        filesystem.get_file_info(posixpath.join(root, start)).type
        != fs.FileType.Directory
    ):
        raise FileNotFoundError(
            f"there is no folder {posixpath.join(walk.root_uri, start)}"
        )
    folders = create_literal_dataframe(
        spark, [(start and walk.enter(start),)], "file_path string"
    )
    pass_results = []
    while True:
        observation = Observation()
        entries = folders.mapInArrow(
            walk.from_folders, "file_path string, size_bytes bigint"
        )
        pass_results.append(
            materialize(
                entries.observe(
                    observation, count_if(isnull("size_bytes")).alias("folders")
                )
            )
        )
        if not observation.get["folders"]:
            return reduce(DataFrame.union, pass_results).dropna()
        num_partitions = min(observation.get["folders"], get_shuffle_partitions(spark))
        folders = (
            pass_results[-1]
            .filter("size_bytes IS NULL")
            .select("file_path")
            .repartition(num_partitions)
        )


def _list_folder(
    system: fs.FileSystem, root: str, folder: str
) -> Iterator[tuple[str, bool, Callable[[], int]]]:
    """Yield ``(path, is_folder, get_size)`` for each file and subdirectory in a directory."""
    location = posixpath.join(root, folder)
    if system.type_name != "local":
        for info in system.get_file_info(
            fs.FileSelector(location, allow_not_found=True)
        ):
            yield posixpath.join(
                folder, info.base_name
            ), not info.is_file, lambda info=info: info.size
    elif os.path.isdir(location):
        # Unlike Arrow's listing, scandir streams entries and avoids a stat call per file.
        with os.scandir(location) as entries:
            for entry in filter(_is_file_or_directory, entries):
                yield posixpath.join(
                    folder, entry.name
                ), entry.is_dir(), lambda entry=entry: entry.stat().st_size


def _is_file_or_directory(entry: os.DirEntry) -> bool:
    """Return whether the entry is a file or directory. Symlinks count unless they are broken or cyclic."""
    if entry.is_symlink():
        link = Path(entry.path)
        if not link.exists() or any(
            parent.resolve().is_relative_to(link.resolve()) for parent in link.parents
        ):
            return False
    return entry.is_dir() or entry.is_file()
