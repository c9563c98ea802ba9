"""File and directory helpers for the sinks, built on the same Hadoop FileSystem API that Spark writes through."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return a URI unchanged, and qualify any other path against Spark's default file system."""
    return path if "://" in path else qualify_path(spark, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _write_text(hadoop_fs: JavaObject, hadoop_path: JavaObject, text: str) -> None:
    with closing(hadoop_fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file if it does not exist, and return whether its content equals ``text``.

    Among concurrent writers with different content, only one gets ``True``.
    """
    hadoop_fs, target = _resolve_hadoop_path(spark, path)
    scheme = hadoop_fs.getUri().getScheme()
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    try:
        if scheme in ("s3", "s3a"):
            # On S3 a rename is a copy, but an upload is atomic and, since Hadoop 3.4.2, conditional.
            _write_text(hadoop_fs, target, text)
        else:
            _write_text(hadoop_fs, temp_path, text)
            if scheme == "file":
                # A local rename would overwrite the target, whereas a hard link fails if it exists.
                os.link(
                    *(
                        hadoop_fs.makeQualified(p).toUri().getPath()
                        for p in (temp_path, target)
                    )
                )
            else:
                hadoop_fs.rename(temp_path, target)
    except (Py4JJavaError, FileExistsError):
        if not hadoop_fs.exists(target):
            raise
    finally:
        hadoop_fs.delete(temp_path, False)
    return read_text(spark, path) == text


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path, for Python code that runs on executors."""
    return fs.FileSystem.from_uri(
        re.sub(r"\Afile:/+", "/", re.sub(r"\As3a:", "s3:", uri))
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, because Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def make_session_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Does nothing if the path already exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        hadoop_fs.mkdirs(hadoop_path)
        hadoop_fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it when the context exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        hadoop_fs.delete(hadoop_path, True)


def commit_folder(spark: SparkSession, folder: str) -> None:
    """Mark a directory as committed. Creating an empty marker file is atomic even on object stores."""
    hadoop_fs, marker = _resolve_hadoop_path(spark, f"{folder}/{COMMIT_MARKER}")
    hadoop_fs.create(marker, False).close()


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted names of the committed directories directly under ``root``."""
    hadoop_fs, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(root)}/*/{COMMIT_MARKER}"
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in hadoop_fs.globStatus(pattern) or ()
    )


def glob_folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``root`` that match a glob pattern."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(root)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in hadoop_fs.globStatus(hadoop_path) or ()
    )
