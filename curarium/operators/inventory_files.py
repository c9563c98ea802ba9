"""Build the lines of each bucket's listing and summary files from the inventory feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from curarium.functions.csv_text import format_csv_line
from curarium.model import OBJECT_KEY_COLUMNS, RECORD_ID
from curarium.operators.columns import missing_to_null
from curarium.operators.inventories import (
    LISTING_ENDING,
    LISTING_FOLDER,
    SUMMARY_ENDING,
    SUMMARY_FOLDER,
    parse_lines,
)
from curarium.operators.objects import get_latest_objects
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import lookup

LISTED_COLUMNS = (
    "object_key",
    "size_bytes",
    RECORD_ID,
    "stage",
    "assay_type",
    "workflow_id",
)
SUMMARY_METRICS = ("n_objects", "total_bytes", "n_datasets")
# Names that are safe to use in a path. Objects whose key does not start with one use the fallback prefix.
SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]{0,62}"
FALLBACK_PREFIX = "misc"


def validate_objects(listing: DataFrame) -> DataFrame:
    """Return the latest row per object, with its ``prefix`` and any ``problem`` that excludes it from listings."""
    objects = missing_to_null(
        get_latest_objects(listing, LISTED_COLUMNS), keep=OBJECT_KEY_COLUMNS
    )
    prefix = nullif(
        regexp_extract("object_key", rf"\A({SAFE_NAME_PATTERN})/", 1), lit("")
    )
    is_safe_bucket = col("bucket_name").rlike(rf"\A{SAFE_NAME_PATTERN}\z")
    has_key = ~col("object_key").isin("", "NA")
    problem = (
        when(is_safe_bucket & has_key, None)
        .when(is_safe_bucket, "blank_key")
        .otherwise("unsafe_bucket_name")
    )
    return objects.withColumns(
        {"prefix": coalesce(prefix, lit(FALLBACK_PREFIX)), "problem": problem}
    )


def _build_file_key(folder: str, subfolder: str, suffix: str) -> Column:
    return concat(
        lit(f"{folder}/{subfolder}/"), "bucket_name", lit("-"), "prefix", lit(suffix)
    )


def build_inventory_lines(objects: DataFrame, folder: str) -> DataFrame:
    """Build ``(bucket_name, object_key, header, line)`` rows for the listing and summary of each bucket and prefix.

    A listing has one line per object. A summary has one line per stage, with object, byte and dataset counts.
    """
    summaries = objects.groupBy("bucket_name", "prefix", "stage").agg(
        count("*").alias("n_objects"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
        count_distinct(RECORD_ID).alias("n_datasets"),
    )

    def render_lines(df: DataFrame, file_key: Column, *columns: str) -> DataFrame:
        rendered = df.select(
            "bucket_name",
            file_key,
            lit(",".join(columns)),
            format_csv_line(*map(col, columns)),
        )
        return rendered.toDF(*OBJECT_KEY_COLUMNS, "header", "line")

    listing_lines = render_lines(
        objects,
        _build_file_key(folder, LISTING_FOLDER, LISTING_ENDING),
        *LISTED_COLUMNS,
    )
    return listing_lines.union(
        render_lines(
            summaries,
            _build_file_key(folder, SUMMARY_FOLDER, SUMMARY_ENDING),
            "stage",
            *SUMMARY_METRICS,
        )
    )


def with_stage_summaries(lines: DataFrame) -> DataFrame:
    """Join each listed object to its stage's summary metrics, given the parsed lines of published files."""

    def parse_files(suffix: str, *columns: str) -> DataFrame:
        matching_lines = lines.filter(col("file_path").endswith(suffix))
        parsed = parse_lines(
            matching_lines, ", ".join(f"{name} string" for name in columns)
        )
        numeric_columns = [
            name for name in columns if name in ("size_bytes", *SUMMARY_METRICS)
        ]
        return parsed.withColumns(
            {name: col(name).cast("bigint") for name in numeric_columns}
        )

    objects = parse_files(LISTING_ENDING, *LISTED_COLUMNS)
    summaries = parse_files(SUMMARY_ENDING, "stage", *SUMMARY_METRICS)
    pattern = rf"/{SUMMARY_FOLDER}/([^/]+)\Q{SUMMARY_ENDING}\E\z"
    replacement = f"/{LISTING_FOLDER}/$1{LISTING_ENDING}"
    summaries = materialize(
        summaries.withColumn(
            "file_path", regexp_replace("file_path", pattern, replacement)
        )
    )
    joined = lookup(
        objects,
        summaries,
        ["file_path", "stage"],
        "left",
        spread_by=["object_key"],
        nulls_match=True,
    )
    bucket = substring_index("file_path", "/", 1).alias("bucket_name")
    return joined.select(
        bucket, "object_key", "file_path", *LISTED_COLUMNS[1:], *SUMMARY_METRICS
    )
