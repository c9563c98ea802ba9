"""Expressions for record ids: the letter M followed by a number zero-padded to at least eight digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, nullif, regexp_extract, repeat

ID_PREFIX = "M"
ID_DIGITS = 8


def parse_id_number(record_id: Column | str) -> Column:
    """Parse the numeric part of an id, regardless of padding. Malformed ids yield null."""
    digits = regexp_extract(record_id, rf"\A{ID_PREFIX}([0-9]{{1,18}})\z", 1)
    return nullif(digits, lit("")).cast("bigint")


def format_id(number: Column) -> Column:
    """Format a number as a canonical id. Long numbers are never truncated."""
    digits = number.cast("string")
    return concat(lit(ID_PREFIX), repeat(lit("0"), ID_DIGITS - length(digits)), digits)


def extract_id_from_key(object_key: Column | str) -> Column:
    """Return the first path segment of an object key that is a canonical eight-digit id, or null."""
    segment = regexp_extract(
        object_key, rf"(?:\A|/)({ID_PREFIX}[0-9]{{{ID_DIGITS}}})(?:/|\z)", 1
    )
    return nullif(segment, lit(""))
