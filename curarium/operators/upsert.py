"""Upsert patches into the registry.

A patch is a DataFrame with one row per record id and a subset of the registry's columns.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from curarium.functions import sql
from curarium.functions.sql import quote
from curarium.model import RECORD_ID
from curarium.operators.columns import (
    collect_cells_to_map,
    replace_columns,
    require_columns,
    get_string_columns,
)
from curarium.runtime.scratch import materialize
from curarium.runtime.session import fits_broadcast
from curarium.scaling.skew import equi_join, estimate_partition_count

# Audit columns describing how a patch affected each record. Registry readers skip these columns.
ROW_STATUS = "_row_status"
ERASED_CELLS = "_erased_cells"
AUDIT_COLUMNS = (ROW_STATUS, ERASED_CELLS)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def _pack_patch(patch: DataFrame, records: DataFrame) -> DataFrame:
    """Cast the patch to the registry's types and return each record id with its cells in a ``_patch`` struct."""
    types = dict(records.dtypes)
    cast_exprs = ", ".join(
        f"CAST({quote(name)} AS {types[name]}) AS {quote(name)}"
        for name in patch.columns
    )
    return patch.selectExpr(
        f"CAST({RECORD_ID} AS {types[RECORD_ID]}) AS {RECORD_ID}",
        f"struct({cast_exprs}) AS _patch",
    )


def _merge_cells(joined: DataFrame, erase: Collection[str]) -> DataFrame:
    """Merge each row's ``_patch``, if any, into its stored cells and add the audit columns."""
    stored = joined.drop("_is_stored", "_patch")
    string_columns = get_string_columns(stored)
    merge_exprs = {}
    change_conditions = []
    erase_conditions = []
    for name in joined.schema["_patch"].dataType.names:
        new_value = f"_patch.{quote(name)}"
        old_value = sql.empty_as_null(name) if name in string_columns else quote(name)
        should_update = (
            "_patch IS NOT NULL" if name in erase else f"{new_value} IS NOT NULL"
        )
        merge_exprs[name] = (
            f"IF({should_update}, {new_value}, {quote(name)}) AS {quote(name)}"
        )
        change_conditions.append(
            f"{should_update} AND {new_value} IS DISTINCT FROM {old_value}"
        )
        if name in erase:
            erase_conditions.append(
                f"{should_update} AND {new_value} IS NULL AND {old_value} IS NOT NULL"
            )
    is_changed = f"{sql.count_true(change_conditions)} > 0"
    return joined.selectExpr(
        *[merge_exprs.get(name, quote(name)) for name in stored.columns],
        f"IF(_is_stored, IF({is_changed}, '{UPDATED}', '{UNCHANGED}'), '{INSERTED}') AS {ROW_STATUS}",
        f"{sql.count_true(erase_conditions)} AS {ERASED_CELLS}",
    )


def get_changed_records(
    records: DataFrame, patch: DataFrame, erase: Collection[str] = ()
) -> DataFrame:
    """Return only the records that :func:`apply_patch` would insert or update."""
    stored = records.withColumn("_is_stored", lit(True))
    joined = stored.join(_pack_patch(patch, records), RECORD_ID, "right").select(
        *map(quote, stored.columns), "_patch"
    )
    return (
        _merge_cells(joined, erase)
        .filter(col(ROW_STATUS) != UNCHANGED)
        .drop(*AUDIT_COLUMNS)
    )


def apply_patch(
    records: DataFrame, patch: DataFrame, erase: Collection[str] = ()
) -> DataFrame:
    """Return the patched registry with its audit columns. Assumes that the patch's record ids are unique.

    A null in the patch leaves the stored cell unchanged, except in the columns listed in ``erase``.
    """
    stored = records.withColumn("_is_stored", lit(True))
    packed = _pack_patch(patch, records)
    if not fits_broadcast(packed):
        return _merge_cells(
            stored.join(packed, RECORD_ID, "full").select(
                *map(quote, stored.columns), "_patch"
            ),
            erase,
        )
    # A full outer join cannot broadcast. Splitting it into anti and left joins shuffles only the registry's ids.
    packed = materialize(packed)
    inserted = packed.join(records.select(RECORD_ID), RECORD_ID, "left_anti")
    updated = equi_join(stored, packed, [RECORD_ID], "left")
    return _merge_cells(updated.unionByName(inserted, allowMissingColumns=True), erase)


def apply_cell_changes(
    records: DataFrame,
    cells: DataFrame,
    fields: Sequence[str],
    *,
    only_changed: bool = False,
) -> DataFrame:
    """Update the registry's cells in ``fields`` from ``old_value`` to ``new_value``, ignoring null new values.

    With ``only_changed``, records with no changed cells are omitted.
    """
    changed_cells = cells.filter("old_value IS DISTINCT FROM new_value")
    partitions = None
    if not fits_broadcast(cells):
        partitions = estimate_partition_count(records, len(records.columns))
        changed_cells = changed_cells.repartition(partitions, RECORD_ID)
    patch = collect_cells_to_map(changed_cells, RECORD_ID, "new_value")
    update_exprs = {
        name: f"coalesce(_cells[{sql.literal(name)}], {quote(name)})" for name in fields
    }
    joined = equi_join(
        records,
        patch,
        [RECORD_ID],
        "inner" if only_changed else "left",
        partitions=partitions,
    )
    return replace_columns(joined, update_exprs).drop("_cells")


def validate_patch(patch: DataFrame, columns: Collection[str]) -> int:
    """Return the patch's row count, raising an error for missing or duplicate ids or columns not in the registry."""
    require_columns(patch, [RECORD_ID], "the patch")
    if unknown_columns := [name for name in patch.columns if name not in columns]:
        raise ValueError(
            f"the registry lacks required columns: {', '.join(unknown_columns)}"
        )
    violation_expr = when(
        (col("count") > 1) | col(RECORD_ID).isNull(), struct("count", RECORD_ID)
    )
    row_count, violation = (
        patch.groupBy(RECORD_ID).count().agg(count("*"), F.max(violation_expr)).first()
    )
    if violation:
        raise ValueError(
            f"the patch must name each record once, but has {violation['count']} for {violation[RECORD_ID]!r}"
        )
    return row_count


def upsert_records(
    records: DataFrame, patch: DataFrame, *, nulls_overwrite: bool = False
) -> DataFrame:
    """Insert the patch's new records and update the patched columns of existing ones.

    Args:
        patch: One row per record. Missing or duplicate ids and unknown columns raise an error.
        nulls_overwrite: Whether a null in the patch overwrites the stored value.
    """
    validate_patch(patch, records.columns)
    return apply_patch(records, patch, patch.columns if nulls_overwrite else ()).drop(
        *AUDIT_COLUMNS
    )


def insert_records(records: DataFrame, new_records: DataFrame) -> DataFrame:
    """Append records, filling missing columns with null. Assumes that their ids are not already in the registry."""
    require_columns(records, new_records.columns, "the registry")
    return records.unionByName(new_records, allowMissingColumns=True)
