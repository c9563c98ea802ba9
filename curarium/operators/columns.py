"""Table-wide projections: column selection, missing-value conversion and reshaping.

Each is a single ``select``, so query plans stay shallow on tables with hundreds of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, map_from_entries, struct
from pyspark.sql.types import StringType

from curarium.functions import sql
from curarium.functions.sql import quote
from curarium.model import MEMBERSHIP_PREFIX, STATUS_SUFFIX


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the missing columns."""
    present = set(df.columns)
    if missing := [name for name in names if name not in present]:
        raise ValueError(f"{label} lacks required columns: {', '.join(missing)}")
    return df


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, skipping duplicate names and missing columns."""
    present = set(df.columns)
    selected = [name for name in dict.fromkeys(names) if name in present]
    return df if selected == df.columns else df.selectExpr(*map(quote, selected))


def select_or_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, skipping duplicate names and adding missing columns as null strings."""
    present = set(df.columns)
    exprs = {
        name: quote(name) if name in present else "CAST(NULL AS STRING)"
        for name in names
    }
    return df.selectExpr(*[f"{expr} AS {quote(name)}" for name, expr in exprs.items()])


def replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace the given columns with SQL expressions."""
    if not exprs:
        return df
    return df.selectExpr(
        *[f"{exprs[n]} AS {quote(n)}" if n in exprs else quote(n) for n in df.columns]
    )


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def drop_status_columns(df: DataFrame) -> DataFrame:
    """Drop the record store's form completion status columns."""
    return df.drop(
        *[name for name in df.columns if name.lower().endswith(STATUS_SUFFIX)]
    )


def drop_membership_columns(df: DataFrame) -> DataFrame:
    """Drop the collection membership flag columns."""
    return df.drop(
        *[name for name in df.columns if name.lower().startswith(MEMBERSHIP_PREFIX)]
    )


def blank_to_null(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert empty strings to null, except in the ``keep`` columns. Whitespace is not trimmed."""
    return replace_columns(
        df,
        {
            name: sql.empty_as_null(name)
            for name in get_string_columns(df)
            if name not in keep
        },
    )


def missing_to_null(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert empty strings and the exact string ``NA`` to null, except in the ``keep`` columns."""
    return replace_columns(
        df,
        {
            name: sql.missing_as_null(name)
            for name in get_string_columns(df)
            if name not in keep
        },
    )


def cast_to_string(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except those in ``keep`` to strings in the record store's format."""
    excluded = {*keep, *get_string_columns(df)}
    exprs = {
        field.name: sql.as_text(field)
        for field in df.schema
        if field.name not in excluded
    }
    return replace_columns(df, exprs)


def null_to_blank(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except those in ``keep`` to strings, replacing null and ``NA`` with the empty string."""
    exprs = {
        name: f"coalesce({sql.missing_as_null(name)}, '')"
        for name in df.columns
        if name not in keep
    }
    return replace_columns(cast_to_string(df, keep), exprs)


def unpivot_to_cells(
    df: DataFrame,
    ids: Sequence[str],
    fields: Sequence[str],
    name: str = "field_name",
    value: str = "field_value",
) -> DataFrame:
    """Unpivot ``fields`` to long format with string values. Nulls are kept, and an id column may also be a field."""
    if not fields:
        return select_or_null(select_columns(df, ids), [*ids, name, value]).filter(
            "false"
        )
    id_aliases = [f"_id_{i}" for i in range(len(ids))]
    wide_df = df.selectExpr(
        *[
            f"{quote(key)} AS {alias}"
            for key, alias in zip(ids, id_aliases, strict=True)
        ],
        *[
            f"{sql.as_text(df.schema[field])} AS {quote(field)}"
            for field in dict.fromkeys(fields)
        ],
    )
    return wide_df.unpivot(id_aliases, None, name, value).toDF(*ids, name, value)


def collect_cells_to_map(cells: DataFrame, key: str, value: str) -> DataFrame:
    """Aggregate cells into one ``_cells`` map per key. The input must be unique by key and field."""
    # Each key has at most one cell per field, so the list size is bounded by the table's column count.
    return cells.groupBy(key).agg(
        map_from_entries(collect_list(struct("field_name", value))).alias("_cells")
    )
