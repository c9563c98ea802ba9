"""Jobs that detect and repair conflicts between records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curarium.model import (
    BATCH_ID,
    ENTITY_IDS,
    GROUP,
    MATERIAL_ID,
    RECORD_ID,
    SPECIMEN_ID,
    SUBJECT_ID,
    UPLOAD_ROW_ID,
    resolve_level,
)
from curarium.operators import consistency, identities
from curarium.operators.columns import select_columns
from curarium.operators.consistency import VARIANT_COUNT
from curarium.operators.upsert import apply_cell_changes
from curarium.sources.registry import REGISTRY_TABLE, load_dictionary, load_registry
from curarium.sources.tables import DataDir, read_table
from curarium.sources.versions import new_version, publish


def record_conflicts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None, *, level: str
) -> DataFrame:
    """Find all registry records of entities at the given level that have conflicting attributes.

    ``level`` is subject_id, biospecimen_id or assay_material_id. The written report is sorted and omits
    empty columns. The returned records include the level's summary fields and ``variant_count``.
    """
    output_columns = [
        RECORD_ID,
        GROUP,
        *ENTITY_IDS,
        *resolve_level(level).summary_fields,
    ]
    records = load_registry(spark, data_dir)
    dictionary = load_dictionary(spark, data_dir)
    conflicts = consistency.find_record_conflicts(
        records, dictionary, level, also=output_columns
    )
    publish(conflicts.report, out_dir, "conflicts")
    return select_columns(conflicts.records, [*output_columns, VARIANT_COUNT])


def subject_conflicts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Find all records of subjects with conflicting consent, patient or outcome data."""
    return record_conflicts(spark, data_dir, out_dir, level=SUBJECT_ID)


def biospecimen_conflicts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Find all records of specimens with conflicting acquisition or biomarker data."""
    return record_conflicts(spark, data_dir, out_dir, level=SPECIMEN_ID)


def assay_material_conflicts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Find all records of assay materials with conflicting laboratory data."""
    return record_conflicts(spark, data_dir, out_dir, level=MATERIAL_ID)


def upload_conflicts(
    spark: SparkSession, data_dir: DataDir, *, level: str
) -> DataFrame:
    """Before upload, find rows within each batch that have conflicting values for the same entity at ``level``."""
    output_columns = [
        UPLOAD_ROW_ID,
        BATCH_ID,
        RECORD_ID,
        *ENTITY_IDS,
        *resolve_level(level).sheet_fields,
    ]
    uploads = read_table(spark, data_dir, "upload_rows")
    dictionary = load_dictionary(spark, data_dir)
    conflicts = consistency.find_frame_conflicts(
        uploads, dictionary, level, within=[BATCH_ID], also=output_columns
    )
    return select_columns(conflicts, [*output_columns, VARIANT_COUNT])


def upload_subject_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find rows within each upload batch that have conflicting values for the same subject."""
    return upload_conflicts(spark, data_dir, level=SUBJECT_ID)


def upload_biospecimen_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find rows within each upload batch that have conflicting values for the same specimen."""
    return upload_conflicts(spark, data_dir, level=SPECIMEN_ID)


def upload_assay_material_conflicts(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Find rows within each upload batch that have conflicting values for the same assay material."""
    return upload_conflicts(spark, data_dir, level=MATERIAL_ID)


def upload_registry_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Before merging, find uploaded values that conflict with the registry's values for the same entity."""
    return consistency.find_contradicted_uploads(
        read_table(spark, data_dir, "upload_rows"), load_registry(spark, data_dir)
    )


def conflict_field_report(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Report the conflicting fields of each entity across all three levels, partitioned by entity level."""
    conflicts = consistency.find_conflicting_fields(
        load_registry(spark, data_dir), load_dictionary(spark, data_dir)
    )
    with new_version(spark, out_dir) as version:
        return version.write(
            "field_conflicts", conflicts, partition_by=["entity_level"]
        ).select(conflicts.columns)


def repair_subject_conflicts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Resolve conflicts among each subject's records by majority vote, and return the repaired cells.

    Writes the repaired registry, the repairs, and the conflicts that have no majority value.
    """
    records = load_registry(spark, data_dir)
    repairs = consistency.propose_majority_repairs(
        records, load_dictionary(spark, data_dir)
    )
    with new_version(spark, out_dir) as version:
        repaired_cells = version.write("repairs", repairs.cells)
        version.write("undecided", repairs.undecided)
        version.write(
            REGISTRY_TABLE, apply_cell_changes(records, repaired_cells, repairs.fields)
        )
    return repaired_cells


def hierarchy_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find specimens and materials that have more than one parent."""
    return identities.hierarchy_violations(load_registry(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group records into connected components by shared ids, to detect clusters that span multiple subjects."""
    return identities.identity_clusters(load_registry(spark, data_dir))
