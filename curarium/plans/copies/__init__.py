"""Jobs that copy annotations between records.

Each job that modifies records writes the updated registry, the copied cells, and a quarantine table
of rejected requests with the reason for each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curarium.operators import copies
from curarium.operators.copies import OVERWRITE, CopiedCells
from curarium.operators.replay import replay_copies
from curarium.operators.upsert import apply_cell_changes
from curarium.runtime.scratch import materialize
from curarium.sources.registry import REGISTRY_TABLE, load_dictionary, load_registry
from curarium.sources.tables import DataDir, read_table
from curarium.sources.versions import new_version

REQUESTS_TABLE = "copy_requests"


def _run_copy_requests(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None,
    is_wanted: Column,
    copy: Callable[[DataFrame, DataFrame, DataFrame], CopiedCells],
) -> DataFrame:
    records = load_registry(spark, data_dir)
    requests = copies.fill_request_defaults(
        read_table(spark, data_dir, REQUESTS_TABLE)
    ).filter(is_wanted)
    validated_requests = materialize(copies.validate_requests(requests, records))
    copy_result = copy(
        validated_requests.filter("problem IS NULL"),
        records,
        load_dictionary(spark, data_dir),
    )
    with new_version(spark, out_dir) as version:
        copied_cells = version.write("copied_cells", copy_result.cells)
        version.write(
            REGISTRY_TABLE,
            apply_cell_changes(records, copied_cells, copy_result.fields),
        )
        version.write("quarantine", validated_requests.filter("problem IS NOT NULL"))
    return copied_cells


def copy_annotations_fill(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Fill missing annotations from other records, without overwriting existing values."""
    return _run_copy_requests(
        spark, data_dir, out_dir, ~col(OVERWRITE), copies.copy_annotations
    )


def copy_annotations_overwrite(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Overwrite annotations with those of other records, keeping each destination's id and access group."""
    return _run_copy_requests(
        spark,
        data_dir,
        out_dir,
        col(OVERWRITE),
        partial(copies.copy_annotations, overwrite=True),
    )


def replay_copy_requests(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply a backlog of copy requests as if run sequentially, so that values propagate through chained copies."""
    return _run_copy_requests(spark, data_dir, out_dir, lit(True), replay_copies)


def copy_lineage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Trace each copied record back to the original source of its annotations, and detect cycles."""
    return copies.copy_lineage(
        read_table(spark, data_dir, REQUESTS_TABLE), load_registry(spark, data_dir)
    )
