"""Publish job outputs as immutable, numbered versions.

A job never overwrites existing data. It writes all its tables to a new folder under its output folder,
then commits the next version number by creating a commit file that only one writer can create.
An interrupted job therefore leaves the previous version readable, a rerun on the same inputs
publishes the same tables, and if two concurrent jobs write the same version, the later commit
raises a conflict error.
"""

from __future__ import annotations

import json
import posixpath
import random
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from curarium.runtime.filesystem import (
    committed_folders,
    create_once,
    escape_glob,
    exists,
    glob_folders,
    read_text,
)
from curarium.runtime.scratch import new_scratch_path

COMMITS_FOLDER = "_commits"
# Each conflict means another writer has committed, so up to this many concurrent writers can all succeed.
MAX_COMMIT_ATTEMPTS = 10
# Standard CSV: include a header row, escape quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class ConflictError(RuntimeError):
    """Raised when a concurrent job has already committed the same version number."""


@dataclass(frozen=True)
class Version:
    """The output of a single job run. Its ``path`` can be used as an input folder for a downstream job.

    The commit file records the table names in ``tables`` and any metadata the job adds to ``notes``.
    """

    spark: SparkSession
    number: int
    path: str
    tables: list[str] = field(default_factory=list, compare=False)
    notes: dict = field(default_factory=dict, compare=False)

    def pattern(self, table_name: str) -> str:
        """Return the table's path with glob characters escaped for Spark readers."""
        return escape_glob(f"{self.path}/{table_name}.parquet")

    def read(self, table_name: str) -> DataFrame:
        """Read a Parquet table from this version."""
        return self.spark.read.parquet(self.pattern(table_name))

    def write(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back. A DataFrame with no columns is returned without being written."""
        if not df.columns:
            return df
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{table_name}.parquet")
        self.tables.append(table_name)
        return self.spark.read.schema(df.schema).parquet(self.pattern(table_name))

    def write_csv(self, table_name: str, df: DataFrame) -> None:
        """Write a DataFrame as a folder of CSV files, each with a header row."""
        df.write.options(**CSV_OPTIONS).csv(f"{self.path}/{table_name}.csv")


def _commit_file_path(out_dir: str, number: int) -> str:
    return f"{out_dir}/{COMMITS_FOLDER}/{number:06d}.json"


def read_version(spark: SparkSession, out_dir: str, number: int) -> Version:
    """Load the version with the given number from its commit file."""
    if not exists(spark, _commit_file_path(out_dir, number)):
        raise FileNotFoundError(f"there is no version {number} in {out_dir}")
    commit = json.loads(read_text(spark, _commit_file_path(out_dir, number)))
    return Version(
        spark,
        number,
        f"{out_dir}/{commit['folder']}",
        commit["tables"],
        commit["notes"],
    )


def iter_versions(spark: SparkSession, out_dir: str) -> Iterator[Version]:
    """Yield committed versions, newest first. The oldest may use an in-folder marker instead of a commit file."""
    numbers = (
        int(posixpath.basename(path)[:-5])
        for path in glob_folders(spark, out_dir, f"{COMMITS_FOLDER}/*.json")
    )
    yield from (
        read_version(spark, out_dir, number) for number in sorted(numbers, reverse=True)
    )
    folder_matches = filter(
        None,
        map(
            _VERSION_NAME_PATTERN.fullmatch, reversed(committed_folders(spark, out_dir))
        ),
    )
    yield from (
        Version(spark, int(match[1]), f"{out_dir}/{match[0]}")
        for match in folder_matches
    )


def latest_version(spark: SparkSession, out_dir: str) -> Version | None:
    """Return the latest committed version in an output folder, or ``None`` if there is none."""
    return next(iter_versions(spark, out_dir), None)


@contextmanager
def new_version(
    spark: SparkSession, out_dir: str | None, number: int | None = None
) -> Iterator[Version]:
    """Open a version for writing and commit it only if the block exits without an error.

    ``number`` defaults to the next version number. Without an output folder, the version is written
    to a scratch path that lasts for the lifetime of the application.

    Raises:
        ConflictError: Another job committed this version number first.
    """
    if number is None:
        previous_version = latest_version(spark, out_dir) if out_dir else None
        number = previous_version.number + 1 if previous_version else 1
    folder = f"v{number:06d}-{uuid.uuid4().hex[:12]}"
    version = Version(spark, number, f"{out_dir or new_scratch_path(spark)}/{folder}")
    yield version
    commit_json = json.dumps(
        {"folder": folder, "tables": version.tables, "notes": version.notes}
    )
    if out_dir and not create_once(
        spark, _commit_file_path(out_dir, number), commit_json
    ):
        raise ConflictError(
            f"another job has committed version {number} of {out_dir} first"
        )


def redone_on_conflict[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Retry a job on commit conflicts with jittered backoff. The job must reread its inputs on each attempt."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        for attempt in range(MAX_COMMIT_ATTEMPTS - 1):
            with suppress(ConflictError):
                return job(*args, **kwargs)
            time.sleep(random.uniform(0, attempt))
        return job(*args, **kwargs)

    return wrapper


def publish(df: DataFrame, out_dir: str | None, table_name: str) -> DataFrame:
    """Publish a DataFrame as a new single-table version and return the written table."""
    with new_version(df.sparkSession, out_dir) as version:
        return version.write(table_name, df)


def publish_once(df: DataFrame, out_dir: str, table_name: str) -> DataFrame:
    """Return the table from the latest version, or :func:`publish` it if no version exists yet."""
    existing_version = latest_version(df.sparkSession, out_dir)
    return (
        existing_version.read(table_name)
        if existing_version
        else publish(df, out_dir, table_name)
    )
