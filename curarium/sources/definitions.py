"""Read the controlled vocabulary, which is published as one CSV file or as two JSON documents."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, json_array_length, size

from curarium.operators.columns import missing_to_null, require_columns
from curarium.operators.vocabulary import (
    ANNOTATION_COLUMNS,
    DEFINITION_COLUMNS,
    VALUE_COLUMNS,
    join_definitions,
)
from curarium.runtime.filesystem import escape_glob, exists
from curarium.sources.tables import DataDir, read_file, require_table_path

ANNOTATIONS_DOCUMENT = "annotations.json"
VALUES_DOCUMENT = "values.json"


class ParsedDefinitions(NamedTuple):
    """The entries of the two JSON documents, with their text exactly as written."""

    annotations: DataFrame
    values: DataFrame


def read_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the vocabulary as ten string columns, with empty and ``NA`` values as null.

    The path is a CSV file, a Parquet table, or a folder with the two JSON documents.
    """
    if exists(spark, f"{path}/{ANNOTATIONS_DOCUMENT}"):
        raw_df = join_definitions(*parse_documents(read_documents(spark, path)))
    else:
        raw_df = require_columns(
            read_file(spark, path), DEFINITION_COLUMNS, "the vocabulary"
        )
    return missing_to_null(raw_df.select(*DEFINITION_COLUMNS))


def load_definitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load the vocabulary from a job's input tables."""
    return read_definitions(
        spark, require_table_path(spark, data_dir, "vocab_definitions")
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files in a folder, one per row, as ``file_name`` and ``file_text``."""
    files_df = spark.read.text(
        escape_glob(folder), wholetext=True, pathGlobFilter="*.json"
    )
    return files_df.select("_metadata.file_name", col("value").alias("file_text"))


def parse_documents(documents_df: DataFrame) -> ParsedDefinitions:
    """Parse the two JSON documents. Raise ``ValueError`` if either is missing or is not an array of objects."""
    required_names = [ANNOTATIONS_DOCUMENT, VALUES_DOCUMENT]
    entries = from_json("file_text", "array<map<string, string>>")
    is_valid = (json_array_length("file_text") == size(entries)) & col(
        "file_text"
    ).rlike(r"\]\s*\z")
    valid_rows = (
        documents_df.filter(col("file_name").isin(required_names) & is_valid)
        .select("file_name")
        .distinct()
        .collect()
    )
    if invalid_names := [name for name in required_names if (name,) not in valid_rows]:
        raise ValueError(
            f"vocabulary documents that are missing or cannot be parsed: {', '.join(invalid_names)}"
        )

    def parse_document(file_name: str, fields: Sequence[str]) -> DataFrame:
        schema = f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
        parsed = from_json("file_text", schema, {"mode": "FAILFAST"})
        return documents_df.filter(col("file_name") == file_name).select(inline(parsed))

    return ParsedDefinitions(
        parse_document(ANNOTATIONS_DOCUMENT, ANNOTATION_COLUMNS),
        parse_document(VALUES_DOCUMENT, VALUE_COLUMNS),
    )
