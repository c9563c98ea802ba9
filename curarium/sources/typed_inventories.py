"""Inventories as typed tables, one per bucket and kind, each with the columns that its own files have."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    sort_array,
    struct,
    substring_index,
    when,
)

from curarium.functions.locations import safe_folder_name
from curarium.operators.column_types import infer_types, union_typed_lines
from curarium.operators.inventories import SUMMARY_FOLDER
from curarium.runtime.scratch import materialize
from curarium.sources.versions import Version

INVENTORY_TABLE_KEYS = ["bucket_name", "file_kind"]
INDEX_TABLE = "tables"
# Every table is a job of its own. Most are small, so several run at a time.
MAX_CONCURRENT_TABLES = 8


def write_typed_inventories(version: Version, lines: DataFrame) -> DataFrame:
    """Write the tables and their index, and return how each file's columns compare with their table's."""
    kind = when(col("file_path").contains(f"/{SUMMARY_FOLDER}/"), "summary").otherwise(
        "listing"
    )
    stacked = lines.withColumns(
        {"bucket_name": substring_index("file_path", "/", 1), "file_kind": kind}
    )
    table_name = concat_ws("-", "file_kind", safe_folder_name(col("bucket_name")))
    # The files are parsed once. Each table's job then reads only the folder with its own lines.
    parsed = materialize(
        stacked.withColumn("table_name", table_name), partition_by=["table_name"]
    )
    types = infer_types(parsed, INVENTORY_TABLE_KEYS)
    columns = sort_array(
        collect_list(struct("place", "column_name", "table_type"))
    ).alias("columns")
    schemas = types.of_stacks.groupBy(*INVENTORY_TABLE_KEYS).agg(columns)
    index = version.write(INDEX_TABLE, schemas.withColumn("table_name", table_name))

    def write(table: Row) -> None:
        own = parsed.filter(col("table_name") == table.table_name)
        version.write(
            table.table_name,
            union_typed_lines(own, [column[1:] for column in table.columns]),
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        for tables in batched(index.toLocalIterator(), 16 * MAX_CONCURRENT_TABLES):
            list(pool.map(write, tables))
    return version.write("column_types", types.of_files)


def read_typed_inventory(
    version: Version, bucket: str, kind: str = "listing"
) -> DataFrame:
    """One bucket's ``listing`` or ``summary`` table."""
    entry = (
        version.read(INDEX_TABLE)
        .filter((col("bucket_name") == bucket) & (col("file_kind") == kind))
        .first()
    )
    if entry is None:
        raise ValueError(f"there is no {kind} table for the bucket {bucket!r}")
    return version.read(entry.table_name)
