"""Build cleaned registry extracts: for all records, for selected access groups, or one per group."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, posexplode

from curarium.functions import sql
from curarium.functions.cells import is_in_values, string_array_literal
from curarium.functions.sql import quote
from curarium.model import GROUP, HARMONIZED_FORM_PATTERN, RECORD_ID
from curarium.operators.columns import (
    blank_to_null,
    drop_status_columns,
    replace_columns,
    require_columns,
    select_columns,
)
from curarium.operators.dictionary import select_fields
from curarium.operators.pruning import ZERO, drop_empty_columns, equals_placeholder
from curarium.runtime.scratch import materialize
from curarium.runtime.session import create_literal_dataframe
from curarium.scaling.skew import equi_join, lookup

ALL_GROUPS = "all"
OWNER = "_owner"
# Up to this many ids are inlined in an IN filter, so predicate pushdown can skip files and row groups.
MAX_COLLECTED_IDS = 1000

Ids = DataFrame | Collection[str]
"""Record ids, as a collection or a DataFrame with a record id column."""


def normalize_groups(groups: Collection[str] | str | None) -> list[str]:
    """Return the requested access groups as a sorted, distinct list. An empty list means all groups."""
    requested_groups = sorted(
        {groups} if isinstance(groups, str) else set(groups or ())
    )
    return [] if requested_groups == [ALL_GROUPS] else requested_groups


def filter_groups(
    records: DataFrame, groups: Collection[str] | str | None
) -> DataFrame:
    """Filter records to the given access groups. Passing no groups, or ``"all"``, keeps every record.

    A group with no records raises ``ValueError``, because it is most likely misspelt.
    """
    requested_groups = normalize_groups(groups)
    if not requested_groups:
        return records
    filtered_df = require_columns(records, [GROUP], "the registry").filter(
        col(GROUP).isin(requested_groups)
    )
    found_groups = {
        row[GROUP] for row in filtered_df.select(GROUP).distinct().collect()
    }
    if unknown_groups := [
        group for group in requested_groups if not group or group not in found_groups
    ]:
        raise ValueError(
            f"access groups that own no record: {', '.join(map(repr, unknown_groups))}"
        )
    return filtered_df


def ids_to_dataframe(spark: SparkSession, ids: Ids) -> DataFrame:
    """Return the ids as a DataFrame."""
    return (
        ids
        if isinstance(ids, DataFrame)
        else create_literal_dataframe(
            spark, [(record_id,) for record_id in ids], f"{RECORD_ID} string"
        )
    )


def collect_ids_if_small(ids: Ids) -> list[str] | None:
    """Return the distinct ids, or None if the input exceeds ``MAX_COLLECTED_IDS``. Collects at most one extra row."""
    collected_ids = (
        [
            record_id
            for (record_id,) in ids.select(RECORD_ID).take(MAX_COLLECTED_IDS + 1)
        ]
        if isinstance(ids, DataFrame)
        else ids
    )
    return (
        sorted({str(record_id) for record_id in collected_ids if record_id is not None})
        if len(collected_ids) <= MAX_COLLECTED_IDS
        else None
    )


def fetch_records(
    records: DataFrame, keys: Ids | None = None, fields: Sequence[str] | None = None
) -> DataFrame:
    """Filter records to the ids in ``keys`` and select ``fields``. The id and access group are always included."""
    if fields is not None:
        records = select_columns(records, [RECORD_ID, GROUP, *fields])
    if keys is None:
        return records
    if (collected_ids := collect_ids_if_small(keys)) is not None:
        return records.filter(is_in_values(RECORD_ID, collected_ids))
    keys_df = ids_to_dataframe(records.sparkSession, keys).select(RECORD_ID).distinct()
    return equi_join(records, keys_df, [RECORD_ID], "left_semi")


def extract_records(
    records: DataFrame,
    dictionary: DataFrame | None = None,
    *,
    groups: Collection[str] | str | None = None,
    harmonized_only: bool = False,
    keep_empty: bool = False,
    harmonized_forms: str = HARMONIZED_FORM_PATTERN,
) -> DataFrame:
    """Return records with form-status columns dropped and empty strings converted to null.

    Args:
        dictionary: Required only for ``harmonized_only``.
        groups: See :func:`filter_groups`.
        harmonized_only: Keep only the id, the group and the fields shared by all projects.
        keep_empty: Keep columns that contain only nulls and zeros in the selected records.
        harmonized_forms: A regular expression matching the names of the forms with the shared fields.
    """
    extract_df = drop_status_columns(filter_groups(records, groups))
    if harmonized_only:
        if dictionary is None:
            raise ValueError("choosing the harmonized fields needs the dictionary")
        extract_df = select_fields(
            extract_df,
            dictionary,
            form_pattern=harmonized_forms,
            keep=[RECORD_ID, GROUP],
        )
    extract_df = blank_to_null(extract_df)
    return extract_df if keep_empty else drop_empty_columns(extract_df)


class GroupExtracts(NamedTuple):
    """The combined extracts of all access groups.

    Attributes:
        records: All records, with nulls in the columns pruned from their group's extract.
            The group column itself can be pruned, so ``_owner`` holds a copy of it.
        index: One row per group and column of its extract, with the column's position and counts.
    """

    records: DataFrame
    index: DataFrame


def extract_each_group(records: DataFrame) -> GroupExtracts:
    """Prune empty columns separately for each group, in two passes regardless of the number of groups."""
    normalized_df = extract_records(
        require_columns(records, [RECORD_ID, GROUP], "the registry"), keep_empty=True
    )
    columns = normalized_df.columns
    is_used_exprs = [
        f"count_if(NOT {equals_placeholder(field, ZERO)}) > 0"
        for field in normalized_df.schema
    ]
    profile_df = materialize(
        normalized_df.groupBy(GROUP).agg(
            count("*").alias("record_count"),
            expr(sql.array(f"count({quote(name)})" for name in columns)).alias(
                "filled"
            ),
            expr(sql.array(is_used_exprs)).alias("_used"),
        )
    )
    flagged_df = lookup(
        normalized_df,
        profile_df.select(GROUP, "_used"),
        [GROUP],
        spread_by=[RECORD_ID],
        nulls_match=True,
    )
    with_owner_df = flagged_df.withColumn(OWNER, col(GROUP))
    pruned_df = replace_columns(
        with_owner_df,
        {
            name: f"IF(_used[{i}], {quote(name)}, NULL)"
            for i, name in enumerate(columns)
        },
    )

    used_indices = expr("filter(sequence(0, size(_used) - 1), place -> _used[place])")
    index_df = profile_df.select(
        "*", posexplode(used_indices).alias("rank", "place")
    ).select(
        GROUP,
        string_array_literal(columns)[col("place")].alias("field_name"),
        (col("rank") + 1).alias("field_position"),
        "record_count",
        expr("filled[place] AS filled_count"),
    )
    return GroupExtracts(pruned_df.drop("_used"), index_df)
