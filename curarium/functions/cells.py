"""Column expressions for individual cell values.

The source systems represent a missing value as null, an empty string or the string ``NA``.
The library always uses null internally, and these expressions convert at the I/O boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    date_from_unix_date,
    floor,
    lit,
    lower,
    regexp_extract,
    unix_seconds,
)

from curarium.functions import sql
from curarium.functions.sql import literal, quote


def col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(quote(name))


def empty_as_null(name: str) -> Column:
    """Convert empty strings to null, without trimming whitespace."""
    return F.expr(sql.empty_as_null(name))


def missing_as_null(name: str) -> Column:
    """Convert empty strings and the exact string ``NA`` to null."""
    return F.expr(sql.missing_as_null(name))


def normalize_text(text: Column) -> Column:
    """Lowercase text and trim surrounding spaces, tabs and non-breaking spaces."""
    return lower(btrim(text, lit(" \t\N{NO-BREAK SPACE}")))


def parse_count(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Anything else becomes null."""
    return regexp_extract(text, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return F.expr(sql.array(map(literal, values), "string"))


def is_in_values(name: str, values: Iterable[str]) -> Column:
    """Check whether a cell is in ``values``. A null cell yields null, unless ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return F.expr(f"{quote(name)} IN ({in_list})" if in_list else "false")


def select_field_by_name(name: str, fields: Sequence[str]) -> Column:
    """For each row, select the one of ``fields`` whose name is stored in column ``name``, cast to string."""
    return _build_case_expr(
        name, {field: f"CAST({quote(field)} AS STRING)" for field in fields}
    )


def map_values(name: str, mapping: Mapping[str, str]) -> Column:
    """Look up a cell in a small constant mapping. Unmapped values become null."""
    return _build_case_expr(
        name, {key: literal(value) for key, value in mapping.items()}
    )


def _build_case_expr(name: str, exprs_by_key: Mapping[str, str]) -> Column:
    branches = " ".join(
        f"WHEN {literal(key)} THEN {expr}" for key, expr in exprs_by_key.items()
    )
    return F.expr(
        f"CASE {quote(name)} {branches} END" if exprs_by_key else "CAST(NULL AS STRING)"
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by the smallest value."""
    return F.expr(
        f"min(IF({quote(value_col)} IS NULL, NULL, struct(-{quote(count_col)}, {quote(value_col)} AS value))).value"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(col(timestamp_col)) / 86_400).cast("int")
    )
