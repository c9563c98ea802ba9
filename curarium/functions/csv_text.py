"""Expressions that split CSV text into lines and fields, and format fields as lines.

Spark's CSV reader applies one header to every file in a scan. Inventory files vary in their columns
and column order, so each is parsed with these expressions and matched to its own header.
The regexes use possessive quantifiers to keep matching linear on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED})?+{_UNQUOTED}"
_LINE = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_csv_lines(text: Column) -> Column:
    """Split CSV text into non-blank lines, preserving line breaks inside quoted fields."""
    return regexp_extract_all(text, lit(_LINE), 1)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, leaving their quotes in place."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_FIELD}),"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def csv_unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def format_csv_line(*cells: Column) -> Column:
    """Format cells as a CSV line with minimal quoting and no line terminator. Nulls become empty fields."""

    def format_field(cell: Column) -> Column:
        text = coalesce(cell.cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *map(format_field, cells))
