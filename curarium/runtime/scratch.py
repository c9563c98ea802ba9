"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from curarium.runtime.filesystem import (
    escape_glob,
    make_session_folder,
    temporary_folder,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER = f"curarium-{uuid.uuid4().hex}"
_local_folder: str | None = None
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def use_local_folder(folder: str) -> None:
    """Set the fallback scratch directory for local-mode sessions. The default is their warehouse directory."""
    global _local_folder
    _local_folder = folder


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_folder or spark.conf.get("spark.sql.warehouse.dir")


def _get_run_folder(spark: SparkSession) -> str:
    folder = f"{_get_shared_folder(spark).rstrip('/')}/{_RUN_FOLDER}"
    make_session_folder(spark, folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path. It is deleted when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scope.get() or _get_run_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so that long-running jobs do not accumulate them."""
    with temporary_folder(spark, _get_run_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and return a scan of the result.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream steps benefit
    from column pruning, and Spark has accurate size statistics when it chooses a join strategy.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))
