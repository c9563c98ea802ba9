"""Streaming jobs that consume the feeds under ``feed_dir`` and maintain their output tables in ``out_dir``.

Each job processes the available files and returns its table. With ``every``, a trigger interval
such as ``"5 minutes"``, it runs continuously instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from curarium import streaming
from curarium.sources.definitions import load_definitions
from curarium.sources.object_store import resolve_stores
from curarium.sources.registry import load_registry
from curarium.sources.tables import DataDir


def _run_stream(
    job: streaming.StreamJob, feed_dir: str, every: str | None
) -> DataFrame:
    job.start(feed_dir, every).awaitTermination()
    return job.read()


def stream_upsert_uploads(
    spark: SparkSession,
    feed_dir: str,
    data_dir: DataDir,
    out_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming uploads into the registry, tolerating late and duplicate deliveries."""
    return _run_stream(
        streaming.UpsertStream(spark, out_dir, load_registry(spark, data_dir)),
        feed_dir,
        every,
    )


def stream_subject_conflicts(
    spark: SparkSession, feed_dir: str, out_dir: str, *, every: str | None = None
) -> DataFrame:
    """Maintain alerts for subjects whose submitted records conflict, clearing an alert when a correction arrives."""
    return _run_stream(streaming.SubjectAlertStream(spark, out_dir), feed_dir, every)


def stream_undefined_values(
    spark: SparkSession,
    feed_dir: str,
    data_dir: DataDir,
    out_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Monitor incoming uploads for values that are not in the vocabulary and count them per day."""
    return _run_stream(
        streaming.UndefinedValueStream(
            spark, out_dir, load_definitions(spark, data_dir)
        ),
        feed_dir,
        every,
    )


def stream_allocate_ids(
    spark: SparkSession,
    feed_dir: str,
    data_dir: DataDir,
    out_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Allocate sequential record ids to incoming requests, keeping ids unique across retries and restarts."""
    return _run_stream(
        streaming.AllocationStream(spark, out_dir, load_registry(spark, data_dir)),
        feed_dir,
        every,
    )


def stream_object_catalog(
    spark: SparkSession, feed_dir: str, out_dir: str, *, every: str | None = None
) -> DataFrame:
    """Maintain the current state of every stored object from the inventory feed."""
    return _run_stream(streaming.CatalogStream(spark, out_dir), feed_dir, every)


def stream_copy_and_tag(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    *,
    source_root: str,
    destination_root: str,
    hashed: bool = False,
    staging: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Copy and tag workflow outputs continuously as their manifest rows arrive."""
    stores = resolve_stores(spark, source_root, destination_root, hashed, staging)
    return _run_stream(streaming.CopyStream(spark, out_dir, *stores), feed_dir, every)


def stream_confirm_deliveries(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    *,
    deadline_hours: float = 24,
    every: str | None = None,
) -> DataFrame:
    """Match transfers against the inventory feed and flag those that do not appear within ``deadline_hours``."""
    return _run_stream(
        streaming.ConfirmationStream(spark, out_dir, timedelta(hours=deadline_hours)),
        feed_dir,
        every,
    )
