"""Infer CSV schemas from a full scan, and union the files into typed tables.

A column gets the first type in :data:`TYPE_PREDICATES` that all of its values match. Each value's
matching types are encoded as a bitmask, so both file-level and table-level types reduce to a bitwise
AND that is partially aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, count, posexplode

from curarium.functions.sql import literal, quote, unique_column_name
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import latest_by, lookup

# Candidate types, narrowest first, each with the SQL predicate that a matching ``value`` satisfies.
TYPE_PREDICATES = {
    "boolean": "value IN ('T', 'F', 'TRUE', 'FALSE', 'True', 'False', 'true', 'false')",
    "bigint": r"value RLIKE r'\A[+-]?[0-9]{1,18}\z'",
    "double": r"value RLIKE r'\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
    " AND abs(try_cast(value AS double)) < double('infinity')",
    "string": "true",
}


class ColumnTypes(NamedTuple):
    """Inferred column types per file and per table (a group of files to union).

    Attributes:
        of_files: One row per file and column, with ``file_type``, ``table_type``, ``filled_count`` and ``value_sum``.
        of_stacks: One row per table and column, with ``table_type`` and its lowest header position as ``place``.
    """

    of_files: DataFrame
    of_stacks: DataFrame


def _first_matching_type(bitmask: str) -> Column:
    branches = " ".join(
        f"WHEN {bitmask} & {1 << bit} != 0 THEN '{name}'"
        for bit, name in enumerate(TYPE_PREDICATES)
    )
    return F.expr(f"CASE {branches} END")


def infer_types(lines: DataFrame, table_keys: Sequence[str]) -> ColumnTypes:
    """Infer the type of each named column in ``(file_path, header, fields)``, per file and per ``table_keys`` group.

    Absent, empty and ``NA`` fields are null and match every type. A duplicate name resolves to its first column.
    """
    cells = lines.select(
        *table_keys,
        "file_path",
        "fields",
        posexplode("header").alias("place", "column_name"),
    )
    values = cells.filter("column_name != ''").selectExpr(
        "*", "nullif(nullif(get(fields, place), ''), 'NA') AS value"
    )
    bitmask = " + ".join(
        f"IF(value IS NULL OR {predicate}, {1 << bit}, 0)"
        for bit, predicate in enumerate(TYPE_PREDICATES.values())
    )
    is_bigint, is_double = (
        f"fits & {1 << list(TYPE_PREDICATES).index(name)} != 0"
        for name in ("bigint", "double")
    )
    position_stats = (
        values.withColumn("fits", F.expr(bitmask))
        .groupBy(
            *table_keys, "file_path", "column_name", (-col("place")).alias("priority")
        )
        .agg(
            bit_and("fits").alias("file_fits"),
            count("value").alias("filled_count"),
            F.expr(
                f"sum(IF({is_bigint}, CAST(value AS decimal(28)), NULL)) AS whole_sum"
            ),
            F.expr(f"sum(IF({is_double}, CAST(value AS double), NULL)) AS real_sum"),
        )
    )
    file_stats = materialize(
        latest_by(position_stats, ["file_path", "column_name"], ["priority"])
    )
    table_types = file_stats.groupBy(*table_keys, "column_name").agg(
        _first_matching_type("bit_and(file_fits)").alias("table_type"),
        (-F.max("priority")).alias("place"),
    )
    table_types = materialize(table_types)
    joined = lookup(
        file_stats, table_types, [*table_keys, "column_name"], spread_by=["file_path"]
    )
    value_sum = "CASE file_type WHEN 'bigint' THEN double(whole_sum) WHEN 'double' THEN real_sum END AS value_sum"
    report = joined.withColumn(
        "file_type", _first_matching_type("file_fits")
    ).selectExpr(
        "file_path",
        "column_name",
        *table_keys,
        "file_type",
        "table_type",
        "filled_count",
        value_sum,
    )
    return ColumnTypes(report, table_types)


def resolve_column_names(headers: Sequence[str]) -> list[str]:
    """Map headers to unique column names, appending underscores on collision. Spark names are case-insensitive."""
    names: list[str] = []
    for header in headers:
        has_collision = unique_column_name(header, names) != header
        names.append(
            unique_column_name(header, [*names, *headers]) if has_collision else header
        )
    return names


def union_typed_lines(
    lines: DataFrame, column_types: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per data line, with a typed column for each header, followed by ``file_path``.

    Columns missing from a file are null. String values are preserved exactly, even if they look numeric.
    """

    def build_cast_expr(header: str, data_type: str) -> str:
        raw_value = f"get(fields, int(array_position(header, {literal(header)})) - 1)"
        return f"CAST(nullif(nullif({raw_value}, ''), 'NA') AS {data_type})"

    exprs = [
        *(build_cast_expr(*column_type) for column_type in column_types),
        "file_path",
    ]
    names = resolve_column_names([*(header for header, _ in column_types), "file_path"])
    aliased_exprs = (
        f"{expr} AS {quote(name)}" for expr, name in zip(exprs, names, strict=True)
    )
    return lines.filter("fields IS NOT NULL").selectExpr(*aliased_exprs)
