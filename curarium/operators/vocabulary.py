"""Validate records against the controlled vocabulary, and find unused vocabulary entries.

The vocabulary has one row per allowed value of a categorical annotation, and one row per free-text
annotation. It is maintained manually, so it may contain duplicate rows, and empty or ``NA`` cells are
treated as null. Records are aggregated to value counts before being joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
)

from curarium.functions.cells import is_in_values
from curarium.model import GROUP
from curarium.operators.columns import (
    blank_to_null,
    drop_membership_columns,
    drop_status_columns,
    missing_to_null,
    select_columns,
    get_string_columns,
    unpivot_to_cells,
)
from curarium.runtime.session import create_literal_dataframe
from curarium.scaling.ordered import number_rows
from curarium.scaling.skew import equi_join, lookup

ANNOTATION = "annotation"
VALUE = "annotation_value"
ANNOTATION_COLUMNS = (ANNOTATION, "annotation_description", "category", "value_type")
VALUE_COLUMNS = (
    ANNOTATION,
    VALUE,
    "value_description",
    "bio_scale",
    "central_dogma",
    "genome_scale",
    "disease_specific",
)
DEFINITION_COLUMNS = (*ANNOTATION_COLUMNS, *VALUE_COLUMNS[1:])

# Annotations in this category describe files, so they never appear as registry columns.
FILE_CATEGORY = "Bioinformatics"


def is_categorical() -> Column:
    """Return a predicate matching the definitions of categorical annotations."""
    return col("value_type") == "categorical"


def get_allowed_values(definitions: DataFrame) -> DataFrame:
    """Return the distinct (annotation, allowed value) pairs of categorical annotations."""
    return (
        missing_to_null(definitions.filter(is_categorical()).select(ANNOTATION, VALUE))
        .dropna()
        .distinct()
    )


def filter_annotation_names(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` that occur in the annotation column of ``df``, preserving their order."""
    matched_rows = (
        df.filter(is_in_values(ANNOTATION, names))
        .select(ANNOTATION)
        .distinct()
        .collect()
    )
    return [name for name in names if (name,) in matched_rows]


def get_categorical_fields(df: DataFrame, definitions: DataFrame) -> list[str]:
    """Return the string columns of ``df`` that the vocabulary defines as categorical."""
    return filter_annotation_names(
        definitions.filter(is_categorical()), get_string_columns(df)
    )


def used_values(
    records: DataFrame, fields: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count records per annotation and value, including null values.

    Args:
        fields: Columns to count values for. Defaults to all except form-status columns and membership flags.
        by: Additional columns to group by.
    """
    if fields is None:
        fields = drop_membership_columns(drop_status_columns(records)).columns
    cells = unpivot_to_cells(
        blank_to_null(select_columns(records, [*by, *fields])),
        by,
        fields,
        ANNOTATION,
        VALUE,
    )
    return cells.groupBy(*by, ANNOTATION, VALUE).agg(count("*").alias("record_count"))


def count_undefined_values(
    records: DataFrame,
    definitions: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return record counts for the values of ``fields`` that the vocabulary does not allow."""
    value_counts = used_values(records, fields, by).dropna(subset=[VALUE])
    return equi_join(
        value_counts, get_allowed_values(definitions), [ANNOTATION, VALUE], "left_anti"
    )


def find_undefined_cells(
    df: DataFrame,
    definitions: DataFrame,
    fields: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Return the non-null cells of ``fields`` that the vocabulary does not allow, with their ``id_columns``."""
    cells = unpivot_to_cells(df, id_columns, fields, ANNOTATION, VALUE).dropna(
        subset=[VALUE]
    )
    return lookup(
        cells,
        get_allowed_values(definitions),
        [ANNOTATION, VALUE],
        "left_anti",
        spread_by=id_columns,
    )


def undefined_annotations(records: DataFrame, definitions: DataFrame) -> DataFrame:
    """Build a template of missing vocabulary entries, with empty descriptions for a curator to fill in.

    The result has one row for each categorical value that is in use but not allowed, and one row with
    an empty value for each non-categorical column that is undefined or lacks a description.
    """
    audited_columns = drop_membership_columns(drop_status_columns(records)).columns
    metadata = missing_to_null(definitions.select(*ANNOTATION_COLUMNS)).filter(
        is_in_values(ANNOTATION, audited_columns)
    )
    annotation_flags = (
        metadata.groupBy(ANNOTATION)
        .agg(
            bool_or(is_categorical()),
            bool_and(col("annotation_description").isNotNull()),
        )
        .collect()
    )
    categorical_fields = sorted(
        name for name, categorical, _ in annotation_flags if categorical
    )
    defined_fields = {
        name
        for name, categorical, described in annotation_flags
        if categorical or described
    }

    undefined_values = count_undefined_values(
        records, definitions, categorical_fields
    ).select(ANNOTATION, VALUE)
    field_rows = [(name, "") for name in audited_columns if name not in defined_fields]
    undefined_fields = create_literal_dataframe(
        records.sparkSession, field_rows, f"{ANNOTATION} string, {VALUE} string"
    )
    template = lookup(
        undefined_values.unionByName(undefined_fields),
        metadata.distinct(),
        [ANNOTATION],
        "left",
        spread_by=[VALUE],
    )
    return template.withColumn("value_description", lit(""))


def unused_annotations(records: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return definitions whose annotation is no longer a column. Only the schema of ``records`` is read.

    Definitions that have no category or that describe files are excluded.
    """
    is_used = coalesce(
        is_in_values(ANNOTATION, drop_status_columns(records).columns), lit(False)
    )
    return missing_to_null(definitions).filter(
        ~is_used & (col("category") != FILE_CATEGORY)
    )


def unused_values(records: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return allowed values of registry columns that no record uses, with their definition row counts."""
    fields = get_categorical_fields(records, definitions)
    defined_values = (
        missing_to_null(
            definitions.filter(
                is_categorical() & is_in_values(ANNOTATION, fields)
            ).select(ANNOTATION, VALUE)
        )
        .dropna()
        .groupBy(ANNOTATION, VALUE)
        .agg(count("*").alias("definition_rows"))
    )
    return defined_values.join(
        used_values(records, fields), [ANNOTATION, VALUE], "left_anti"
    )


def join_definitions(annotations: DataFrame, values: DataFrame) -> DataFrame:
    """Full outer join annotations to their values, using a null-safe match on the annotation name."""
    renamed_values = values.withColumnRenamed(ANNOTATION, "_annotation")
    joined = annotations.join(
        renamed_values, col(ANNOTATION).eqNullSafe(col("_annotation")), "full"
    )
    return joined.withColumn(ANNOTATION, coalesce(ANNOTATION, "_annotation")).drop(
        "_annotation"
    )


def merge_definitions(annotations: DataFrame, values: DataFrame) -> DataFrame:
    """Return the joined vocabulary sorted by category, annotation and value. Ties get the same ``sort_rank``."""
    sort_keys = ["category", ANNOTATION, VALUE]
    merged = number_rows(
        join_definitions(annotations, values),
        [*map(asc_nulls_last, sort_keys)],
        "place",
    )
    ranks = merged.groupBy(sort_keys).agg(F.min("place").alias("sort_rank"))
    return (
        lookup(merged, ranks, sort_keys, spread_by=["place"], nulls_match=True)
        .orderBy("place")
        .drop("place")
    )


def compare_vocabulary_versions(
    records: DataFrame, current: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Return values added or removed between two vocabulary versions, with record and access group counts."""
    key_columns = [ANNOTATION, VALUE]
    current_values = get_allowed_values(current).withColumn(
        "change_kind", lit("removed")
    )
    proposed_values = get_allowed_values(proposed).withColumn(
        "change_kind", lit("added")
    )
    changes = (
        current_values.unionByName(proposed_values)
        .groupBy(*key_columns)
        .agg(F.min("change_kind").alias("change_kind"), count("*").alias("editions"))
        .filter("editions = 1")
        .drop("editions")
    )
    usage_counts = (
        used_values(
            records, filter_annotation_names(changes, records.columns), by=[GROUP]
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("record_count").alias("record_count"),
            count(GROUP).alias("group_count"),
        )
    )
    return changes.join(usage_counts, key_columns, "left").fillna(
        0, ["record_count", "group_count"]
    )
