"""Jobs that export cleaned, pruned tables from the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curarium.model import GROUP, RECORD_ID
from curarium.operators import extract
from curarium.operators.columns import (
    blank_to_null,
    select_or_null,
    require_columns,
    select_columns,
    unpivot_to_cells,
)
from curarium.operators.dictionary import get_field_names, list_fields
from curarium.operators.pruning import (
    ZERO,
    drop_trash_columns,
    classify_columns,
    get_retained_columns,
)
from curarium.runtime.session import create_literal_dataframe
from curarium.sources.footers import read_footer_stats
from curarium.sources.registry import (
    load_dictionary,
    load_registry,
    read_registry_stats,
    write_group_extracts,
)
from curarium.sources.tables import DataDir, read_table, require_table_path
from curarium.sources.versions import new_version, publish

PLACEHOLDERS = ("0", "n/a")
SPECIMEN_LIST_COLUMNS = (
    "subject_id",
    "biospecimen_id",
    "tissue",
    "preservation",
    "karyotype_note",
    "legacy_flag",
    "rechecked",
    "plate_well",
    "freezer_slot",
)


def extract_records(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    groups: Sequence[str] = (),
    harmonized_only: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Export the registry, dropping form-status columns and empty or placeholder-only columns.

    The written extract omits the pruned columns. The returned DataFrame includes them as nulls and
    lists them in ``dropped_columns``, so that callers get a stable schema.
    """
    dictionary = load_dictionary(spark, data_dir) if harmonized_only else None
    records = load_registry(spark, data_dir, groups)
    cleaned = extract.extract_records(
        records, dictionary, harmonized_only=harmonized_only, keep_empty=True
    )
    retained_columns = cleaned.columns
    if not keep_empty:
        stats = (
            None
            if extract.normalize_groups(groups)
            else read_registry_stats(spark, data_dir)
        )
        retained_columns = get_retained_columns(
            classify_columns(cleaned, [ZERO], evidence=stats and blank_to_null(stats))
        )
    written = publish(select_columns(cleaned, retained_columns), out_dir, "extract")
    dropped_columns = ",".join(cleaned.drop(*written.columns).columns)
    return select_or_null(written, cleaned.columns).withColumn(
        "dropped_columns", lit(dropped_columns)
    )


def extract_harmonized_groups(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    groups: Sequence[str] = ("lab_birch", "lab_cedar"),
) -> DataFrame:
    """Export the harmonized annotations of the given access groups, keeping only the columns they populate.

    The extract's schema depends on the data, so it is returned in long format, one row per non-null cell.
    """
    records = load_registry(spark, data_dir, groups)
    dictionary = load_dictionary(spark, data_dir)
    written = publish(
        extract.extract_records(records, dictionary, harmonized_only=True),
        out_dir,
        "extract",
    )
    with_record_id = select_or_null(written, [RECORD_ID, *written.columns])
    return unpivot_to_cells(with_record_id, [RECORD_ID], written.columns).dropna(
        subset=["field_value"]
    )


def extract_unpruned_records(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    groups: Sequence[str] = ("lab_alder",),
) -> DataFrame:
    """Export an access group's records with every annotation column, as a template for editing and upload."""
    return publish(
        extract.extract_records(
            load_registry(spark, data_dir, groups), keep_empty=True
        ),
        out_dir,
        "extract",
    )


def export_group_extracts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write one extract per access group, pruned to the columns it uses, and return the index of extracts."""
    extracts = extract.extract_each_group(load_registry(spark, data_dir))
    with new_version(spark, out_dir) as version:
        return write_group_extracts(version, extracts.records, extracts.index)


def drop_placeholder_columns(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    table: str | None = None,
    placeholders: Sequence[str] = PLACEHOLDERS,
    protected: Sequence[str] = ("legacy_flag", "legacy_code"),
) -> DataFrame:
    """Drop columns of the registry, or of ``table``, that are empty or contain only a single placeholder value.

    Returns each column's classification and its position in the written table. Classification scans
    only the columns whose Parquet footer statistics are inconclusive.
    """
    if table:
        source_df = read_table(spark, data_dir, table)
        stats = read_footer_stats(
            spark,
            require_table_path(spark, data_dir, table, ["parquet"]),
            source_df.schema,
        )
    else:
        source_df = load_registry(spark, data_dir)
        stats = read_registry_stats(spark, data_dir)
    cleaned = blank_to_null(source_df)
    classifications = classify_columns(
        cleaned, placeholders, keep=protected, evidence=stats and blank_to_null(stats)
    )
    retained_columns = get_retained_columns(classifications)
    publish(select_columns(cleaned, retained_columns), out_dir, "pruned")
    positions = {
        name: position for position, name in enumerate(retained_columns, start=1)
    }
    report_rows = [
        (name, classification, positions.get(name))
        for name, classification in classifications.items()
    ]
    return create_literal_dataframe(
        spark, report_rows, "column_name string, verdict string, output_position int"
    )


def drop_mixed_placeholders_distinct(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    columns: Sequence[str] = SPECIMEN_LIST_COLUMNS,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Build a deduplicated specimen list, dropping columns that contain only placeholders, in any combination.

    The written table omits the dropped columns; the returned DataFrame includes them as nulls.
    """
    specimens = select_columns(
        require_columns(load_registry(spark, data_dir), columns, "the registry"),
        columns,
    )
    pruned = drop_trash_columns(
        blank_to_null(specimens), placeholders, require_all=False, unique=True
    )
    return select_or_null(publish(pruned, out_dir, "specimen_list"), columns)


def list_upload_fields(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every column name that the record store accepts in an upload."""
    return list_fields(load_dictionary(spark, data_dir))


def fetch_records_by_key(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    keys_table: str = "transfer_manifest",
    annotation_types: Sequence[str] = (),
    forms: Sequence[str] = (),
    form_pattern: str | None = None,
) -> DataFrame:
    """Fetch selected fields in long format for the records referenced by ``keys_table``.

    Fields are selected by annotation type, form or form pattern. Defaults to study and genomics annotations.
    """
    if not (annotation_types or forms or form_pattern):
        annotation_types = ("study", "genomics")
    records = load_registry(spark, data_dir)
    dictionary = load_dictionary(spark, data_dir)
    fields = get_field_names(
        records,
        dictionary,
        annotation_types=annotation_types,
        forms=forms,
        form_pattern=form_pattern,
    )
    matched_records = extract.fetch_records(
        records, read_table(spark, data_dir, keys_table), fields
    )
    return unpivot_to_cells(
        blank_to_null(matched_records, keep=[RECORD_ID]), [RECORD_ID, GROUP], fields
    )
