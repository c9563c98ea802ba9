"""Infer column values from Parquet footer statistics. Footers are read on executors; data pages are not read.

A footer stores the null count, minimum and maximum for each row group. The minimum and maximum occur
in the column, and if they are equal, the row group has no other non-null value.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from curarium.runtime.filesystem import escape_glob, open_uri

_COLUMN_STATS_SCHEMA = pa.schema(
    {
        "column_name": pa.string(),
        "is_known": pa.bool_(),
        "text": pa.string(),
        "number": pa.int64(),
        "flag": pa.bool_(),
    }
)
_NULL = (("is_known", True),)
_UNKNOWN = (("is_known", False),)


def _get_stats_column(data_type: DataType) -> str | None:
    """Return the stats column for a data type, or ``None`` if its bounds are not used (float bounds omit NaN)."""
    columns_by_type = {StringType: "text", IntegralType: "number", BooleanType: "flag"}
    return next(
        (
            column
            for base_type, column in columns_by_type.items()
            if isinstance(data_type, base_type)
        ),
        None,
    )


def _extract_chunk_stats(
    chunk: pq.ColumnChunkMetaData, stats_column: str | None
) -> Iterator[tuple]:
    statistics = chunk.statistics
    if statistics is None or not statistics.has_null_count:
        yield _UNKNOWN
        return
    if statistics.null_count:
        yield _NULL
    if statistics.null_count < chunk.num_values:
        bounds = set()
        # Writers may truncate a long min/max value in the middle of a multi-byte character.
        with suppress(UnicodeDecodeError):
            bounds = (
                {statistics.min, statistics.max}
                if stats_column and statistics.has_min_max
                else bounds
            )
        yield from ((*_NULL, (stats_column, bound)) for bound in bounds)
        if len(bounds) != 1:
            yield _UNKNOWN


def _read_file_stats(
    uri: str, stats_columns: Mapping[str, str | None]
) -> set[tuple[str, tuple]]:
    try:
        filesystem, path = open_uri(uri)
        footer = pq.read_metadata(path, filesystem=filesystem)
    except (OSError, pa.ArrowException):
        # Spark supports file systems that Arrow does not. Mark the columns unknown to fall back to a row scan.
        return {(name, _UNKNOWN) for name in stats_columns}
    leaves = map(footer.schema.column, range(footer.num_columns))
    indices = {
        leaf.name: i
        for i, leaf in enumerate(leaves)
        if leaf.path == leaf.name and leaf.name in stats_columns
    }
    stats = {(name, _UNKNOWN) for name in stats_columns.keys() - indices.keys()}
    for group in map(footer.row_group, range(footer.num_row_groups)):
        stats |= {
            (name, stat)
            for name, i in indices.items()
            for stat in _extract_chunk_stats(group.column(i), stats_columns[name])
        }
    return stats


def read_footer_stats(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return the values known from a Parquet table's footers as ``(column_name, is_known, text, number, flag)``.

    A known value is stored in one of the last three columns; all three are null for a null value. A row
    with ``is_known`` false means the column may contain other values that only a data scan can find.
    """
    stats_columns = {field.name: _get_stats_column(field.dataType) for field in schema}

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (
            file_uri for batch in batches for file_uri in batch["path"].to_pylist()
        ):
            rows = [
                dict(stat, column_name=name)
                for name, stat in _read_file_stats(uri, stats_columns)
            ]
            yield pa.RecordBatch.from_pylist(rows, _COLUMN_STATS_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .load(escape_glob(path), recursiveFileLookup=True)
        .select("path")
    )
    return files.mapInArrow(
        read_footers,
        "column_name string, is_known boolean, text string, number bigint, flag boolean",
    )
