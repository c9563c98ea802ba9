"""Spark SQL string builders for expressions that are repeated for every column of a wide table.

Each ``Column`` operation is a round trip to the JVM. Across hundreds of columns these calls take
longer than the query itself, whereas a SQL string is sent in a single call.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import BooleanType, StringType, StructField


def quote(name: str) -> str:
    """Quote a column name so that dots and spaces in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that is not in ``existing_names``. Matching is case-insensitive, as in Spark."""
    lowercase_names = {name.lower() for name in existing_names}
    while base_name.lower() in lowercase_names:
        base_name += "_"
    return base_name


def literal(text: str) -> str:
    """Build a string literal. Text with special characters is hex-encoded to avoid escaping issues."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ./,-]*", text)
        else f"CAST(X'{text.encode().hex()}' AS STRING)"
    )


def array(items: Iterable[str], item_type: str | None = None) -> str:
    """Build an array expression. Pass ``item_type`` if ``items`` may be empty."""
    array_sql = f"array({', '.join(items)})"
    return f"CAST({array_sql} AS array<{item_type}>)" if item_type else array_sql


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true. Unlike chained additions, this keeps the expression tree shallow."""
    return f"size(array_remove({array((f'IF({condition}, 1, 0)' for condition in conditions), 'int')}, 0))"


def empty_as_null(name: str) -> str:
    """Convert empty strings in a column to null."""
    return f"IF({quote(name)} = '', NULL, {quote(name)})"


def missing_as_null(name: str) -> str:
    """Convert empty strings and the exact string ``NA`` in a column to null."""
    return f"IF({quote(name)} IN ('', 'NA'), NULL, {quote(name)})"


def as_date(name: str) -> str:
    """Strictly parse ``YYYY-MM-DD`` or ``M/D/YYYY`` dates from year 1 on. Invalid dates and other text become null."""
    date_pattern = r"\A(?:(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4})\z"
    text = f"regexp_extract({quote(name)}, r'{date_pattern}', 0)"
    return f"try_cast(regexp_replace(nullif({text}, ''), '(.*)/(.*)/(.*)', '$3-$1-$2') AS DATE)"


def as_text(field: StructField) -> str:
    """Cast a column to the record store's string format, where booleans are ``TRUE`` and ``FALSE``."""
    if isinstance(field.dataType, StringType):
        return quote(field.name)
    text = f"CAST({quote(field.name)} AS STRING)"
    return f"upper({text})" if isinstance(field.dataType, BooleanType) else text
