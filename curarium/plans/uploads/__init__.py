"""Jobs that validate uploads and upsert them into the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from curarium.model import (
    BATCH_ID,
    GROUP,
    RECORD_ID,
    SUBMITTED_AT,
    UPLOAD_ORDER,
    UPLOAD_ROW_ID,
)
from curarium.operators import uploads
from curarium.operators.columns import blank_to_null, select_columns
from curarium.operators.upsert import (
    ERASED_CELLS,
    INSERTED,
    ROW_STATUS,
    UPDATED,
    apply_patch,
)
from curarium.runtime.scratch import materialize
from curarium.sources.definitions import load_definitions
from curarium.sources.registry import REGISTRY_TABLE, load_dictionary, load_registry
from curarium.sources.tables import DataDir, read_table
from curarium.sources.versions import new_version, publish

UPLOADS_TABLE = "upload_rows"


def validate_upload(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Prepare uploads for import: normalize missing values to blanks and split off unknown columns.

    Writes the known and the unknown columns to separate CSV directories. Returns all cleaned rows, with
    the names of the unknown columns in ``invalid_columns``.
    """
    validation = uploads.validate_upload(
        read_table(spark, data_dir, UPLOADS_TABLE), load_dictionary(spark, data_dir)
    )
    with new_version(spark, out_dir) as version:
        version.write_csv("valid", validation.valid)
        version.write_csv(
            "invalid",
            select_columns(
                validation.cleaned, [UPLOAD_ROW_ID, *validation.invalid.columns]
            ),
        )
    return validation.cleaned.drop(SUBMITTED_AT).withColumn(
        "invalid_columns", lit(",".join(validation.invalid.columns))
    )


def assess_upload_columns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report which columns of each upload batch will not import cleanly, and why."""
    return uploads.assess_batches(
        read_table(spark, data_dir, UPLOADS_TABLE), load_dictionary(spark, data_dir)
    )


def upsert_uploads(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert all uploads: insert new records and update existing ones with non-blank values only.

    Writes the new registry, the rows without a record id, and a receipt with row counts. Returns the
    new registry with each record's ``row_status``.
    """
    records = load_registry(spark, data_dir)
    upload_rows = read_table(spark, data_dir, UPLOADS_TABLE)
    patch = uploads.get_latest_cells(
        upload_rows, uploads.get_writable_fields(upload_rows, records)
    )
    with new_version(spark, out_dir) as version:
        merged = version.write(REGISTRY_TABLE, apply_patch(records, patch))
        rejected = version.write(
            "quarantine", uploads.find_rows_without_id(upload_rows)
        )
        statuses = merged.select(ROW_STATUS).union(rejected.select(lit("rejected")))
        counts = [
            count_if(col(ROW_STATUS) == status).alias(status)
            for status in (INSERTED, UPDATED, "rejected")
        ]
        version.write("receipt", statuses.agg(*counts))
    return blank_to_null(merged.drop(ERASED_CELLS), keep=[RECORD_ID]).withColumnRenamed(
        ROW_STATUS, "row_status"
    )


def upsert_uploads_erasing(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert each record's latest uploaded row as a full replacement, where blanks clear every field except the group.

    Returns the replaced records with the applied ``upload_row_id`` and their number of ``erased_cells``.
    """
    records = load_registry(spark, data_dir)
    upload_rows = read_table(spark, data_dir, UPLOADS_TABLE)
    fields = uploads.get_writable_fields(upload_rows, records)
    latest_rows = materialize(uploads.get_latest_rows(upload_rows, fields))
    with new_version(spark, out_dir) as version:
        patch = latest_rows.drop(*UPLOAD_ORDER)
        merged = version.write(
            REGISTRY_TABLE, apply_patch(records, patch, erase=set(fields) - {GROUP})
        )
        version.write("quarantine", uploads.find_rows_without_id(upload_rows))
    replaced = blank_to_null(
        merged.join(latest_rows.select(RECORD_ID, UPLOAD_ROW_ID), RECORD_ID)
    )
    report = select_columns(replaced, [*records.columns, UPLOAD_ROW_ID, ERASED_CELLS])
    return report.withColumnRenamed(ERASED_CELLS, "erased_cells")


def gated_upload_ingest(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Run the full ingestion pipeline: validate uploaded rows, quarantine the invalid ones and upsert the rest.

    Upload columns that are not in the registry are written to a separate table. Returns each row's ``verdict``.
    """
    records = load_registry(spark, data_dir)
    upload_rows = uploads.require_valid_upload(
        read_table(spark, data_dir, UPLOADS_TABLE)
    )
    validated = materialize(
        uploads.validate_upload_rows(
            upload_rows, records, load_definitions(spark, data_dir)
        )
    )
    unknown_columns = [
        name for name in upload_rows.columns if name not in records.columns
    ]
    is_accepted = col("verdict") == uploads.ACCEPTED
    patch = uploads.get_latest_cells(
        validated.filter(is_accepted), uploads.get_writable_fields(upload_rows, records)
    )
    with new_version(spark, out_dir) as version:
        version.write(REGISTRY_TABLE, apply_patch(records, patch))
        version.write("quarantine", validated.filter(~is_accepted))
        version.write("unknown_columns", select_columns(validated, unknown_columns))
    return validated.select(UPLOAD_ROW_ID, BATCH_ID, "verdict")


def upload_change_history(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Build an audit trail of each upload's changes, for point-in-time lookups of cell values."""
    history = uploads.change_history(
        read_table(spark, data_dir, UPLOADS_TABLE), load_registry(spark, data_dir)
    )
    return publish(history, out_dir, "change_history")
