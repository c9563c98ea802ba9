"""Parse and audit CSV inventories of remote buckets: object listings and their precomputed summaries.

Columns vary between files, so each line is parsed using its own file's header. The operators take either
lines (``file_path``, ``header`` and ``fields``) or whole files (``file_path`` and ``file_text``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    map_from_entries,
    octet_length,
    posexplode_outer,
    regexp_extract,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from curarium.functions.cells import parse_count, is_in_values, string_array_literal
from curarium.functions.csv_text import split_csv_fields, split_csv_lines, csv_unquote
from curarium.model import RECORD_ID
from curarium.operators.columns import unpivot_to_cells
from curarium.scaling.skew import lookup

LISTING_SCHEMA = "object_key string, size_bytes bigint, molecular_id string, stage string, assay_type string, workflow_id string"
SUMMARY_SCHEMA = "stage string, n_objects bigint, total_bytes bigint, n_datasets bigint"

# Folder and file name suffix of each inventory type within a bucket.
LISTING_FOLDER = "apptags"
LISTING_ENDING = "-listing.csv"
SUMMARY_FOLDER = "apptags/summary"
SUMMARY_ENDING = "-summary.csv"

# Files above this size have their lines repartitioned across all tasks before parsing.
LARGE_FILE_BYTES = 4 * 1024 * 1024


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per unparsed line, excluding the header line."""
    return (
        files.select("file_path", split_csv_lines(col("file_text")).alias("lines"))
        .withColumn("header", transform(split_csv_fields(get("lines", 0)), csv_unquote))
        # Use an outer explode: with a plain one, Spark splits the text again to check for an empty array.
        .select(
            "file_path",
            "header",
            posexplode_outer("lines").alias("line_number", "line"),
        )
        .filter("line_number > 0")
    )


def parse_csv_files(files: DataFrame, schema: str) -> DataFrame:
    """Parse a DataFrame of whole files using the rules of :func:`parse_lines`. Blank lines are skipped."""
    is_large = octet_length("file_text") > LARGE_FILE_BYTES
    large_file_lines = _split_into_lines(files.filter(is_large)).repartition(
        "file_path", "line_number"
    )
    lines = _split_into_lines(files.filter(~is_large)).unionByName(large_file_lines)
    return _apply_schema(
        lines.withColumn(
            "fields", transform(split_csv_fields(col("line")), csv_unquote)
        ),
        schema,
    )


def _field_by_header(name: Column) -> Column:
    """Return the field in the first column with this name, or null if it is absent, empty or ``NA``."""
    text = get("fields", array_position("header", name).cast("int") - 1)
    return when(~text.isin("", "NA"), text)


def _other_fields_map(excluded_names: Sequence[str]) -> Column:
    """Build a map from column name to value for every named column not in ``excluded_names``."""
    other_names = array_except("header", string_array_literal(["", *excluded_names]))
    return map_from_entries(
        transform(other_names, lambda name: struct(name, _field_by_header(name)))
    )


def _apply_schema(lines: DataFrame, schema: str, *extra_columns: Column) -> DataFrame:
    def parse_field(field: StructField) -> Column:
        text = _field_by_header(lit(field.name))
        return (
            parse_count(text)
            if isinstance(field.dataType, LongType)
            else text.try_cast(field.dataType)
        )

    schema_columns = [
        parse_field(field).alias(field.name) for field in StructType.fromDDL(schema)
    ]
    return lines.select("file_path", *schema_columns, *extra_columns)


def parse_lines(
    lines: DataFrame, schema: str, other_columns: bool = False
) -> DataFrame:
    """Return one row per data line, with ``file_path`` and the columns of ``schema``.

    Columns are matched by header name. Absent, empty and ``NA`` fields are null, as are numbers that
    are not plain digits. Extra fields are ignored.

    Args:
        other_columns: Also keep the columns that are not in the schema, in an ``other_columns`` map.
    """
    extras = (
        [_other_fields_map(StructType.fromDDL(schema).names).alias("other_columns")]
        if other_columns
        else []
    )
    return _apply_schema(lines.filter("fields IS NOT NULL"), schema, *extras)


def parse_lines_with_tags(lines: DataFrame) -> DataFrame:
    """Parse listing lines, including headers, putting all columns except object key and size in a ``tags`` map."""
    tags = _other_fields_map(["object_key", "size_bytes"]).alias("tags")
    return _apply_schema(
        lines,
        "object_key string, size_bytes bigint",
        tags,
        isnull("fields").alias("is_header"),
    )


def audit_tags(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Count files, lines and values per bucket and tag in the output of :func:`parse_lines_with_tags`.

    ``confirmed_count`` counts the values that match the column of the same name in the line's record.
    It is null for tags that are not registry columns.
    """
    cells = lines.select(
        substring_index("file_path", "/", 1).alias("bucket_name"),
        try_element_at("tags", lit(RECORD_ID)).alias(RECORD_ID),
        explode("tags").alias("tag_name", "tag_value"),
        "is_header",
    )
    group_keys = ["bucket_name", "tag_name"]
    counts = cells.groupBy(*group_keys, RECORD_ID, "tag_value").agg(
        count_if("is_header").alias("files"), count_if(~col("is_header")).alias("lines")
    )
    known_tags = (
        cells.filter(col("is_header") & is_in_values("tag_name", records.columns))
        .select("tag_name")
        .distinct()
    )
    compared_tags = sorted(name for (name,) in known_tags.collect())
    stored_values = unpivot_to_cells(
        records, [RECORD_ID], compared_tags, "tag_name", "stored_value"
    )
    joined = lookup(
        counts,
        stored_values,
        [RECORD_ID, "tag_name"],
        "left",
        spread_by=counts.columns,
        keys_like=cells,
    )

    def count_lines_if(condition: str) -> Column:
        return expr(f"sum(IF({condition}, lines, 0))")

    return joined.groupBy(*group_keys).agg(
        F.sum("files").alias("file_count"),
        F.sum("lines").alias("line_count"),
        count_lines_if("tag_value IS NOT NULL").alias("filled_count"),
        count_distinct("tag_value").alias("distinct_count"),
        when(
            is_in_values("tag_name", compared_tags),
            count_lines_if("tag_value = stored_value"),
        ).alias("confirmed_count"),
    )


def _parse_lines_by_set(
    files: DataFrame, folder: str, suffix: str, schema: str
) -> DataFrame:
    pattern = rf"\A([^/]+)/{folder}/([^/]+)\Q{suffix}\E\z"
    lines = parse_csv_files(files.filter(col("file_path").rlike(pattern)), schema)
    path_parts = {
        name: regexp_extract("file_path", pattern, n)
        for n, name in enumerate(("bucket_name", "set_name"), 1)
    }
    sums = [
        F.sum(name).alias(name) for name, dtype in lines.dtypes if dtype == "bigint"
    ]
    file_totals = lines.groupBy("file_path", "stage").agg(
        count("*").alias("line_count"), *sums
    )
    return file_totals.withColumns(path_parts).drop("file_path")


def summary_drift(files: DataFrame) -> DataFrame:
    """Return the sets and stages whose summary is missing or does not match the listing."""
    listing_totals = _parse_lines_by_set(
        files, LISTING_FOLDER, LISTING_ENDING, LISTING_SCHEMA
    )
    summary_totals = _parse_lines_by_set(
        files, SUMMARY_FOLDER, SUMMARY_ENDING, SUMMARY_SCHEMA
    )
    return (
        listing_totals.unionByName(
            summary_totals.drop("line_count"), allowMissingColumns=True
        )
        .groupBy("bucket_name", "set_name", "stage")
        .agg(
            coalesce(F.sum("line_count"), lit(0)).alias("listed_objects"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("listed_bytes"),
            F.sum("n_objects").alias("summary_objects"),
            F.sum("total_bytes").alias("summary_bytes"),
        )
        .filter(
            "summary_objects IS DISTINCT FROM listed_objects OR summary_bytes != listed_bytes"
        )
    )
