"""The registry maintained by a streaming job: its seed records plus its committed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curarium.model import GROUP, RECORD_ID, SUBMITTED_AT
from curarium.operators.uploads import latest_stamps, unwrap_cells
from curarium.operators.upsert import AUDIT_COLUMNS, apply_patch, insert_records
from curarium.runtime.filesystem import exists
from curarium.sources.change_log import ChangeLog, LoggedTable
from curarium.sources.versions import latest_version, publish

SEED_TABLE = "seed_records"
# Change log tables a job can write: stubs for new records, and timestamped cell values.
STUBS = LoggedTable("stubs", f"{RECORD_ID} string, {GROUP} string")
CELLS_TABLE = "cells"


def seed_registry(
    spark: SparkSession, out_dir: str, records: DataFrame | None
) -> DataFrame:
    """Return the job's copy of its seed records, writing it on the first run only."""
    if seed_version := latest_version(spark, f"{out_dir}/seed"):
        return seed_version.read(SEED_TABLE)
    if records is None:
        raise ValueError(
            f"{out_dir} holds no registry yet, so the job needs records to start from"
        )
    return publish(records, f"{out_dir}/seed", SEED_TABLE)


def read_streamed_registry(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Read the full registry as of the last committed micro-batch, or return ``None`` if ``out_dir`` has none."""
    seed_version = latest_version(spark, f"{out_dir}/seed")
    if seed_version is None:
        return None
    records = seed_version.read(SEED_TABLE)
    change_log = ChangeLog(spark, out_dir)
    if not (segments := change_log.segments()):
        return records
    if not exists(spark, f"{segments[-1].path}/{CELLS_TABLE}.parquet"):
        return insert_records(records, change_log.read(STUBS))
    cells_df = change_log.read(
        LoggedTable(
            CELLS_TABLE, segments[-1].read(CELLS_TABLE).schema.toDDL(), latest_stamps
        )
    )
    patch = unwrap_cells(cells_df, cells_df.drop(RECORD_ID, SUBMITTED_AT).columns)
    return apply_patch(records, patch).drop(*AUDIT_COLUMNS)
