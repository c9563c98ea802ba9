"""Readers for a job's input tables, each stored as ``NAME.parquet`` or ``NAME.csv`` in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, substr, when

from curarium.functions.cells import string_array_literal
from curarium.functions.sql import quote
from curarium.runtime.filesystem import escape_glob, exists, qualify_path
from curarium.sources.csv_files import read_csv_lines
from curarium.sources.versions import CSV_OPTIONS

DataDir = str | PathLike | Sequence[str | PathLike]
"""One or more folders of tables. Each table is read from the first folder that contains it."""


def data_folders(data_dir: DataDir) -> list[str]:
    """Return the folders of ``data_dir`` in search order."""
    return list(
        map(str, [data_dir] if isinstance(data_dir, str | PathLike) else data_dir)
    )


def find_table_path(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    formats: Sequence[str] = ("parquet",),
) -> str | None:
    """Return the path of a table, or ``None`` if no data folder contains it."""
    paths = (
        f"{folder}/{name}.{extension}"
        for folder in data_folders(data_dir)
        for extension in formats
    )
    return next((path for path in paths if exists(spark, path)), None)


def require_table_path(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    formats: Sequence[str] = ("parquet", "csv"),
) -> str:
    """Return the path of a table, raising ``FileNotFoundError`` if it is missing."""
    path = find_table_path(spark, data_dir, name, formats)
    if path is None:
        raise FileNotFoundError(
            f"no table {name} ({' or '.join(formats)}) in {data_dir}"
        )
    return path


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a typed input table. It must be Parquet, since CSV does not preserve column types."""
    return read_file(spark, require_table_path(spark, data_dir, name, ["parquet"]))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as strings, without schema inference. Mismatched headers raise an error.

    All files use the standard parser regardless of line endings, and large files are split across tasks.
    """
    root = qualify_path(spark, path)
    column_names = (
        spark.read.options(**CSV_OPTIONS)
        .csv(escape_glob(path), multiLine=True, recursiveFileLookup=True)
        .columns
    )
    listing_df = spark.read.format("binaryFile").load(
        escape_glob(path), recursiveFileLookup=True
    )
    files_df = listing_df.select(substr("path", lit(len(root) + 2)), "length").toDF(
        "file_path", "size_bytes"
    )
    header_error = raise_error(
        concat(lit(f"the CSV headers in {path} differ, as in "), "file_path")
    )
    validated_fields = when(
        col("header") == string_array_literal(column_names), col("fields")
    ).otherwise(header_error)
    lines_df = (
        read_csv_lines(files_df, root).select(validated_fields.alias("fields")).dropna()
    )
    return lines_df.selectExpr(
        *(
            f"nullif(get(fields, {index}), '') AS {quote(name)}"
            for index, name in enumerate(column_names)
        )
    )


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as CSV if its name ends in ``.csv``, and as Parquet otherwise."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv(spark, path)
    return spark.read.parquet(escape_glob(path))
