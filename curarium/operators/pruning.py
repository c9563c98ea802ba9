"""Drop columns that contain only nulls or placeholder values.

The columns to drop depend on the data, so these operators eagerly run one aggregation. It takes a
single pass regardless of the number of columns and placeholders, and returns one row. For a stored
table, most columns are classified from file statistics first, and only the rest are scanned.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType, StructField

from curarium.functions import sql
from curarium.functions.sql import literal, quote
from curarium.operators.columns import select_columns

ZERO = "0"

KEPT = "kept"
PROTECTED = "protected"
ALL_NULL = "all_null"
PLACEHOLDER = "placeholder"

_NULL, _ORDINARY, _FIRST_PLACEHOLDER = range(3)
_UNKNOWN = -1
_WORD_BITS = 63
# Writers truncate the min/max statistics of long strings, but never to fewer than this many bytes.
_UNTRUNCATED_BOUND_BYTES = 12
_NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?(e[+-]?[0-9]+)?")


def equals_placeholder(field: StructField, placeholder: object) -> str:
    """Build a SQL predicate that compares numbers by value, booleans case-insensitively and other types as strings."""
    text = str(placeholder)
    if isinstance(field.dataType, NumericType):
        return (
            f"{quote(field.name)} = {text}"
            if _NUMBER_PATTERN.fullmatch(text)
            else "false"
        )
    return f"{sql.as_text(field)} = {literal(text.upper() if isinstance(field.dataType, BooleanType) else text)}"


def _scan_cell_kinds(df: DataFrame, placeholders: Sequence[object]) -> list[set[int]]:
    """Return the kinds of cell found in each column: null, ordinary, or a placeholder identified by its index.

    Each kind is one bit in a bitmask that is OR-ed across all rows and spans as many words as needed.
    """
    kinds = range(_FIRST_PLACEHOLDER + len(placeholders))

    def build_mask_expr(field: StructField, offset: int) -> str:
        bits = [
            f"{1 << (kind - offset) if 0 <= kind - offset < _WORD_BITS else 0}L"
            for kind in kinds
        ]
        conditions = {_NULL: f"{quote(field.name)} IS NULL"}
        conditions |= {
            kind: equals_placeholder(field, value)
            for kind, value in enumerate(placeholders, _FIRST_PLACEHOLDER)
        }
        branches = " ".join(
            f"WHEN {condition} THEN {bits[kind]}"
            for kind, condition in conditions.items()
        )
        return f"bit_or(CASE {branches} ELSE {bits[_ORDINARY]} END)"

    bitmasks = df.selectExpr(
        *[
            sql.array(build_mask_expr(f, offset) for offset in kinds[::_WORD_BITS])
            for f in df.schema
        ]
    )
    return [
        {
            kind
            for kind in kinds
            if (words[kind // _WORD_BITS] or 0) & (1 << (kind % _WORD_BITS))
        }
        for words in bitmasks.first() or ()
    ]


def _infer_cell_kinds_from_stats(
    evidence: DataFrame, placeholders: Sequence[object]
) -> dict[str, set[int]]:
    """Infer cell kinds for columns with conclusive statistics: those with an ordinary value or no unknown values."""
    value_fields = [evidence.schema[name] for name in ("text", "number", "flag")]
    conditions = {
        _UNKNOWN: "NOT is_known",
        _NULL: " AND ".join(f"{field.name} IS NULL" for field in value_fields),
    }
    if any(
        len(str(value).encode()) >= _UNTRUNCATED_BOUND_BYTES for value in placeholders
    ):
        conditions[_UNKNOWN] += f" OR octet_length(text) >= {_UNTRUNCATED_BOUND_BYTES}"
    for kind, value in enumerate(placeholders, _FIRST_PLACEHOLDER):
        conditions[kind] = " OR ".join(
            equals_placeholder(field, value) for field in value_fields
        )
    branches = " ".join(
        f"WHEN {condition} THEN {kind}" for kind, condition in conditions.items()
    )
    column_kinds = evidence.groupBy("column_name").agg(
        expr(f"collect_set(CASE {branches} ELSE {_ORDINARY} END)")
    )
    return {
        name: set(kinds)
        for name, kinds in column_kinds.collect()
        if _ORDINARY in kinds or _UNKNOWN not in kinds
    }


def classify_columns(
    df: DataFrame,
    placeholders: Sequence[object] = (),
    *,
    require_all: bool = True,
    keep: Collection[str] = (),
    evidence: DataFrame | None = None,
) -> dict[str, str]:
    """Classify each column using the rules of :func:`drop_trash_columns`.

    Args:
        evidence: Values known to occur in ``df``, from ``read_footer_stats``. The result is the same
            without it, but columns that can be classified from these statistics are not scanned.
    """

    def classify(kinds: set[int]) -> str:
        if not kinds or _ORDINARY in kinds:
            return KEPT
        if kinds == {_NULL}:
            return ALL_NULL
        allow_mixed = not require_all and _NULL not in kinds
        return PLACEHOLDER if allow_mixed or len(kinds - {_NULL}) == 1 else KEPT

    kinds_by_column = (
        {} if evidence is None else _infer_cell_kinds_from_stats(evidence, placeholders)
    )
    if columns_to_scan := [
        name for name in df.columns if name not in keep and name not in kinds_by_column
    ]:
        kinds_by_column |= zip(
            columns_to_scan,
            _scan_cell_kinds(select_columns(df, columns_to_scan), placeholders),
            strict=True,
        )
    return {
        name: PROTECTED if name in keep else classify(kinds_by_column[name])
        for name in df.columns
    }


def get_retained_columns(classifications: Mapping[str, str]) -> list[str]:
    """Return the kept columns, followed by the protected ones."""
    return [
        name
        for target in (KEPT, PROTECTED)
        for name, label in classifications.items()
        if label == target
    ]


def drop_trash_columns(
    df: DataFrame,
    placeholders: Sequence[object] = (),
    *,
    require_all: bool = True,
    keep: Collection[str] = (),
    unique: bool = False,
) -> DataFrame:
    """Drop the columns that are entirely null, or whose non-null values all equal one placeholder.

    An empty DataFrame keeps all its columns.

    Args:
        placeholders: The placeholder values. Numeric zero equals the placeholder ``"0"``.
        require_all: If false, also drop columns that contain only a mix of placeholders and no nulls.
        keep: Columns that are always retained and moved to the end. Unknown names are ignored.
        unique: Deduplicate the rows after dropping columns.
    """
    classifications = classify_columns(
        df, placeholders, require_all=require_all, keep=keep
    )
    pruned = select_columns(df, get_retained_columns(classifications))
    return pruned.distinct() if unique else pruned


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that contain only nulls and zeros, since unchecked checkboxes are exported as zero."""
    return drop_trash_columns(df, [ZERO])
