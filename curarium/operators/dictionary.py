"""Select columns using the field dictionary, which maps each field to a form and an annotation type."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from curarium.functions.cells import is_in_values
from curarium.model import GROUP
from curarium.operators.columns import require_columns, select_columns
from curarium.runtime.session import create_literal_dataframe
from curarium.scaling.ordered import number_rows

DICTIONARY_COLUMNS = ("field_name", "form_name", "field_annotation")
FIELD_ORDER = "field_order"


class Field(NamedTuple):
    """One dictionary entry."""

    name: str
    form: str
    annotation_type: str | None


def validate_dictionary(dictionary: DataFrame) -> DataFrame:
    """Check and select the dictionary's columns. ``field_order`` is optional; fields without one sort by name."""
    require_columns(dictionary, DICTIONARY_COLUMNS, "the dictionary")
    order_expr = FIELD_ORDER if FIELD_ORDER in dictionary.columns else "NULL"
    return dictionary.selectExpr(
        *DICTIONARY_COLUMNS, f"CAST({order_expr} AS INT) AS {FIELD_ORDER}"
    )


def describe_fields(df: DataFrame, dictionary: DataFrame) -> list[Field]:
    """Return the dictionary entries for the columns of ``df`` (at most one per column), in dictionary order."""
    entries = (
        validate_dictionary(dictionary)
        .filter(is_in_values("field_name", df.columns))
        .collect()
    )
    entries.sort(
        key=lambda entry: (
            entry.field_order is None,
            entry.field_order or 0,
            entry.field_name,
        )
    )
    return [
        Field(entry.field_name, entry.form_name, entry.field_annotation)
        for entry in entries
    ]


def get_field_names(
    df: DataFrame,
    dictionary: DataFrame,
    *,
    forms: Collection[str] = (),
    form_pattern: str | None = None,
    annotation_types: Collection[str] = (),
) -> list[str]:
    """Return the columns of ``df`` that match any of the criteria, in dictionary order.

    Args:
        forms: Names of entry forms.
        form_pattern: A regular expression that may match anywhere in a form's name.
        annotation_types: Values of ``field_annotation``.
    """
    return [
        field.name
        for field in describe_fields(df, dictionary)
        if field.form in forms
        or field.annotation_type in annotation_types
        or (form_pattern is not None and re.search(form_pattern, field.form or ""))
    ]


def select_fields(
    df: DataFrame,
    dictionary: DataFrame,
    *,
    forms: Collection[str] = (),
    form_pattern: str | None = None,
    annotation_types: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, followed by those returned by :func:`get_field_names`."""
    field_names = get_field_names(
        df,
        dictionary,
        forms=forms,
        form_pattern=form_pattern,
        annotation_types=annotation_types,
    )
    return select_columns(df, [*keep, *field_names])


def list_fields(dictionary: DataFrame) -> DataFrame:
    """Return the column names allowed in an upload with their positions: every field, then the access group."""
    fields_df = validate_dictionary(dictionary).select(
        lit(False).alias("is_group"), FIELD_ORDER, "field_name"
    )
    group_df = create_literal_dataframe(
        dictionary.sparkSession,
        [(True, None, GROUP)],
        "is_group boolean, field_order int, field_name string",
    )
    sort_order = ["is_group", asc_nulls_last(FIELD_ORDER), "field_name"]
    numbered_df = number_rows(
        fields_df.unionByName(group_df), sort_order, "field_position"
    )
    return numbered_df.select(col("field_position").cast("int"), "field_name")
