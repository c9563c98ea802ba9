"""Detect and repair conflicting field values across the records of an entity.

All string comparisons are exact. Rows are deduplicated before they are shuffled by entity key,
so a heavily skewed entity costs little more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, when

from curarium.functions.cells import select_field_by_name, col, weighted_mode
from curarium.functions.sql import quote
from curarium.model import (
    GROUP,
    LEVELS,
    RECORD_ID,
    SUBJECT,
    UPLOAD_ROW_ID,
    Level,
    resolve_level,
)
from curarium.operators.columns import (
    blank_to_null,
    drop_status_columns,
    missing_to_null,
    require_columns,
    select_columns,
    unpivot_to_cells,
)
from curarium.operators.dictionary import describe_fields, get_field_names
from curarium.operators.pruning import drop_trash_columns
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import lookup, prefilter_by_keys

VARIANT_COUNT = "variant_count"


def get_level_fields(df: DataFrame, dictionary: DataFrame, level: Level) -> list[str]:
    """Return the level's key and the columns on its own forms and id forms, in DataFrame column order."""
    require_columns(df, [level.key], "the table to check")
    form_fields = get_field_names(
        drop_status_columns(df), dictionary, forms=[*level.id_forms, *level.forms]
    )
    return [name for name in df.columns if name in form_fields or name == level.key]


def find_conflicting_rows(
    df: DataFrame, level: Level, fields: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return all rows of entities with multiple distinct combinations of ``fields``, adding ``variant_count``.

    Empty strings are treated as null, and null counts as a distinct value. Rows with a null level id
    form one entity. Ids of other levels are not compared. Each combination of ``within`` values is
    checked separately, and duplicates of an uploaded row are removed.
    """
    normalized_df = blank_to_null(df)
    entity_keys = [*within, level.key]
    compared_fields = [name for name in fields if name not in level.foreign_ids]
    conflicting_keys_df = (
        select_columns(normalized_df, [*entity_keys, *compared_fields])
        .distinct()
        .groupBy(*map(quote, entity_keys))
        .agg(count("*").alias(VARIANT_COUNT))
        .filter(F.col(VARIANT_COUNT) > 1)
    )
    row_id_columns = [
        name for name in (UPLOAD_ROW_ID, RECORD_ID) if name in df.columns
    ] or df.columns
    deduplicated_df = (
        normalized_df.distinct() if UPLOAD_ROW_ID in row_id_columns else normalized_df
    )
    return lookup(
        deduplicated_df,
        conflicting_keys_df,
        entity_keys,
        spread_by=row_id_columns,
        nulls_match=True,
        keys_like=normalized_df,
    )


class RecordConflicts(NamedTuple):
    """Stored records of conflicting entities.

    Attributes:
        report: The level's non-empty columns, sorted by entity key and record id.
        records: The same records with ``variant_count``, unsorted and with no columns pruned.
    """

    report: DataFrame
    records: DataFrame


def find_record_conflicts(
    records: DataFrame,
    dictionary: DataFrame,
    level: Level | str,
    also: Sequence[str] = (),
) -> RecordConflicts:
    """Find conflicts among stored records at one level, including conflicts in the access group.

    ``also`` lists columns to pass through to ``records`` without comparing them.
    """
    level = resolve_level(level)
    fields = [RECORD_ID, GROUP, *get_level_fields(records, dictionary, level)]
    conflicts_df = materialize(
        find_conflicting_rows(select_columns(records, [*fields, *also]), level, fields)
    )
    sort_order = [
        col(name).asc_nulls_last()
        for name in (level.key, RECORD_ID)
        if name in records.columns
    ]
    report_columns = drop_trash_columns(select_columns(conflicts_df, fields)).columns
    return RecordConflicts(
        select_columns(conflicts_df.orderBy(*sort_order), report_columns), conflicts_df
    )


def find_frame_conflicts(
    df: DataFrame,
    dictionary: DataFrame,
    level: Level | str,
    within: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Find conflicts at one level in any DataFrame, such as a sheet before upload. Missing fields are skipped.

    Args:
        within: Grouping columns; each group is checked separately.
        also: Columns to pass through to the result without comparing them.
    """
    level = resolve_level(level)
    fields = [name for name in get_level_fields(df, dictionary, level) if name != GROUP]
    conflicts_df = find_conflicting_rows(
        select_columns(df, [*also, *within, *fields]), level, fields, within
    )
    sort_columns = [
        name
        for name in (*within, level.key, UPLOAD_ROW_ID, RECORD_ID)
        if name in conflicts_df.columns
    ]
    return conflicts_df.orderBy(*[col(name).asc_nulls_last() for name in sort_columns])


def _count_conflicting_values(
    records: DataFrame, entity_keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Count the records per entity, field and value as ``holders``, for entities with conflicts.

    Most entities have no conflicts, so they are filtered out before unpivoting.
    """
    columns = [*entity_keys, *fields]
    normalized_df = blank_to_null(select_columns(records, columns))
    variants_df = normalized_df.groupBy(*map(quote, columns)).agg(
        count("*").alias("_records")
    )
    conflicting_keys_df = (
        variants_df.groupBy(*entity_keys)
        .agg(expr("max(_records) < sum(_records) AS is_split"))
        .filter("is_split")
    )
    conflicts_df = lookup(
        variants_df,
        conflicting_keys_df,
        entity_keys,
        "left_semi",
        spread_by=columns,
        nulls_match=True,
        keys_like=normalized_df,
    )
    cells_df = unpivot_to_cells(conflicts_df, [*entity_keys, "_records"], fields)
    return cells_df.groupBy(*entity_keys, "field_name", "field_value").agg(
        F.sum("_records").alias("holders")
    )


def find_conflicting_fields(
    records: DataFrame, dictionary: DataFrame, levels: Sequence[Level] = LEVELS
) -> DataFrame:
    """Return one row per entity and field with multiple distinct values (including null), with its mode."""
    entries = describe_fields(records, dictionary)

    def count_level_values(level: Level) -> DataFrame:
        candidate_fields = [
            GROUP,
            *level.aliases,
            *(entry.name for entry in entries if entry.form in level.forms),
        ]
        fields = [
            name
            for name in dict.fromkeys(candidate_fields)
            if name in records.columns and name != level.key
        ]
        counts_df = _count_conflicting_values(
            records, [level.key], fields
        ).withColumnRenamed(level.key, "entity_id")
        return counts_df.withColumn("entity_level", lit(level.key))

    cell_keys = ["entity_level", "entity_id", "field_name"]
    value_count = F.col("holders")
    is_null = F.col("field_value").isNull()
    return (
        reduce(DataFrame.unionByName, map(count_level_values, levels))
        .groupBy(*cell_keys)
        .agg(
            F.sum(value_count).alias("record_count"),
            count("*").alias(VARIANT_COUNT),
            F.sum(when(is_null, value_count).otherwise(0)).alias("null_count"),
            weighted_mode("field_value", "holders").alias("top_value"),
            F.max(when(~is_null, value_count)).alias("top_count"),
        )
        .filter(F.col(VARIANT_COUNT) > 1)
    )


def _unpivot_populated_cells(
    df: DataFrame, level: Level, fields: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` to one row per populated cell, skipping rows without the level's id."""
    normalized_df = missing_to_null(
        select_columns(df, [*id_columns, level.key, *fields])
    )
    keyed_df = normalized_df.withColumns(
        {"entity_level": lit(level.key), "entity_id": col(level.key).cast("string")}
    )
    return unpivot_to_cells(
        keyed_df, [*id_columns, "entity_level", "entity_id"], fields
    ).dropna()


def find_contradicted_uploads(
    uploads: DataFrame, records: DataFrame, levels: Sequence[Level] = LEVELS
) -> DataFrame:
    """Return uploaded cells whose entity has stored values for the field, none of which match the upload."""
    require_columns(uploads, [level.key for level in levels], "the upload")
    common_columns = set(uploads.columns) & set(records.columns)
    uploaded_dfs, stored_dfs = [], []
    for level in levels:
        fields = [
            name
            for name in (*level.aliases, *level.sheet_fields)
            if name in common_columns
        ]
        uploaded_dfs.append(
            _unpivot_populated_cells(uploads, level, fields, [UPLOAD_ROW_ID])
        )
        stored_dfs.append(
            _unpivot_populated_cells(
                prefilter_by_keys(records, uploads.select(level.key)), level, fields
            )
        )

    cell_keys = ["entity_level", "entity_id", "field_name"]
    uploaded_df = materialize(reduce(DataFrame.union, uploaded_dfs).distinct())
    stored_df = reduce(DataFrame.union, stored_dfs).distinct()
    summary_df = stored_df.groupBy(*cell_keys).agg(
        F.min("field_value").alias("stored_value"), count("*").alias("stored_variants")
    )
    unmatched_df = lookup(
        uploaded_df,
        stored_df,
        [*cell_keys, "field_value"],
        "left_anti",
        spread_by=[UPLOAD_ROW_ID],
    )
    conflicts_df = lookup(
        unmatched_df,
        summary_df,
        cell_keys,
        spread_by=[UPLOAD_ROW_ID],
        keys_like=uploaded_df,
    )
    return conflicts_df.withColumnRenamed("field_value", "uploaded_value")


class RepairResult(NamedTuple):
    """Repairs proposed by majority vote.

    Attributes:
        cells: One row per cell to update, with its old value, new value and the new value's vote count.
        undecided: One row per entity and field with conflicting values and no majority.
        fields: The fields that were voted on.
    """

    cells: DataFrame
    undecided: DataFrame
    fields: list[str]


def propose_majority_repairs(
    records: DataFrame, dictionary: DataFrame, level: Level | str = SUBJECT
) -> RepairResult:
    """For each entity and field, propose the value found in more than half of its populated cells.

    Votes are counted per access group, so one lab's data never changes another lab's records. Records
    without a group or without the level's id are left unchanged.
    """
    level = resolve_level(level)
    entity_keys = [GROUP, level.key]
    fields = [
        name
        for name in get_field_names(records, dictionary, forms=level.forms)
        if name not in (RECORD_ID, *entity_keys)
    ]
    normalized_df = blank_to_null(
        select_columns(records, [RECORD_ID, *entity_keys, *fields])
    ).dropna(subset=entity_keys)

    value_count = F.col("holders")
    votes = when(F.col("field_value").isNotNull(), value_count)
    conflicts_df = materialize(
        _count_conflicting_values(normalized_df, entity_keys, fields)
        .groupBy(*entity_keys, "field_name")
        .agg(
            weighted_mode("field_value", "holders").alias("new_value"),
            F.max(votes).alias("votes"),
            count("field_value").alias(VARIANT_COUNT),
            F.sum(votes).alias("filled_count"),
            F.sum(value_count).alias("record_count"),
        )
        .filter("votes < record_count")
    )
    has_majority = F.col("votes") * 2 > F.col("filled_count")
    majority_df = conflicts_df.filter(has_majority).select(
        *entity_keys, "field_name", "new_value", "votes"
    )
    repairs_df = (
        lookup(normalized_df, majority_df, entity_keys, spread_by=[RECORD_ID])
        .withColumn("old_value", select_field_by_name("field_name", fields))
        .select(RECORD_ID, level.key, "field_name", "old_value", "new_value", "votes")
        .filter("old_value IS DISTINCT FROM new_value")
    )
    return RepairResult(
        repairs_df,
        conflicts_df.filter(~has_majority).drop("new_value", "votes"),
        fields,
    )
