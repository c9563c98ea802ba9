"""Jobs that load exported and published files into tables, and that publish inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from curarium.model import OBJECT_KEY_COLUMNS
from curarium.operators.inventories import audit_tags, parse_lines_with_tags
from curarium.operators.inventory_files import (
    build_inventory_lines,
    validate_objects,
    with_stage_summaries,
)
from curarium.runtime.filesystem import as_uri, ensure_folder
from curarium.runtime.scratch import materialize, new_scratch_path
from curarium.sources import inventories
from curarium.sources.csv_files import read_csv_lines
from curarium.sources.definitions import read_definitions
from curarium.sources.inventories import (
    LISTINGS,
    SUMMARIES,
    find_inventories,
    read_inventory_lines,
)
from curarium.sources.object_store import ObjectStore
from curarium.sources.registry import (
    REGISTRY_TABLE,
    load_registry,
    read_record_export,
    write_by_group,
)
from curarium.sources.tables import DataDir, read_table
from curarium.sources.text_files import write_text_files
from curarium.sources.typed_inventories import write_typed_inventories
from curarium.sources.versions import new_version, publish


def load_record_export(
    spark: SparkSession, export_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load the record store's CSV export as a registry of string columns, partitioned by access group."""
    records = read_record_export(spark, export_path)
    with new_version(spark, out_dir) as version:
        return write_by_group(version, REGISTRY_TABLE, records)


def load_definitions_csv(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load the controlled vocabulary from its published CSV file."""
    return publish(read_definitions(spark, csv_path), out_dir, "vocab_definitions")


def read_object_listings(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    *,
    bucket: str | None = None,
    prefix: str | None = None,
    other_columns: bool = False,
    depth: int | None = None,
) -> DataFrame:
    """Union the buckets' object listing files into one table, or read the file for a given bucket and prefix.

    With ``other_columns``, additional tags are kept in a map column. Inventories are discovered recursively unless
    ``depth`` limits the search: 1 means only BUCKET/apptags.
    """
    listings = inventories.read_object_listing(
        spark, root, bucket, prefix, other_columns=other_columns, depth=depth
    )
    return publish(listings, out_dir, "listed_objects")


def read_object_summaries(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    *,
    bucket: str | None = None,
    prefix: str | None = None,
    other_columns: bool = False,
    depth: int | None = None,
) -> DataFrame:
    """Union the buckets' precomputed summary files into one table, or read the file for a given bucket and prefix.

    With ``other_columns``, additional columns are kept in a map column. Inventories are discovered recursively unless
    ``depth`` limits the search: 1 means only BUCKET/apptags.
    """
    summaries = inventories.read_object_summary(
        spark, root, bucket, prefix, other_columns=other_columns, depth=depth
    )
    return publish(summaries, out_dir, "object_summaries")


def audit_listing_tags(
    spark: SparkSession, root: str, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Report the tags in the buckets' listings, with each tag's completeness and how often it matches the registry.

    Also writes the combined listing, with all discovered tags in the ``tags`` map column. Only each
    bucket's top-level apptags directory is listed.
    """
    lines = materialize(
        parse_lines_with_tags(read_inventory_lines(spark, root, LISTINGS, depth=1))
    )
    with new_version(spark, out_dir) as version:
        version.write("listed_objects", lines.filter("NOT is_header").drop("is_header"))
        return version.write(
            "tag_audit", audit_tags(lines, load_registry(spark, data_dir))
        )


def load_typed_inventories(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    *,
    bucket: str | None = None,
) -> DataFrame:
    """Load each bucket's listings and summaries into tables, inferring a typed column for every header found.

    Writes one table per bucket and inventory kind, plus an index. Returns one row per file and column, with
    both the type inferred from that file and the table's type, to identify files that cause type widening.
    """
    lines = read_inventory_lines(spark, root, LISTINGS, SUMMARIES, bucket=bucket)
    with new_version(spark, out_dir) as version:
        return write_typed_inventories(version, lines)


def publish_bucket_inventories(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    store_root: str | None = None,
    folder: str = "core",
    staging: str | None = None,
) -> DataFrame:
    """Publish the inventory feed as a listing and a summary file per bucket and key prefix, in BUCKET/FOLDER/apptags.

    The store defaults to the ``buckets`` directory in ``out_dir``. Also writes a table of published files and
    a table of objects that failed validation. Returns the listed objects as read back from the store, each
    with its stage's summary. Other inventories in the store are not modified.
    """
    root = as_uri(spark, store_root or f"{out_dir or new_scratch_path(spark)}/buckets")
    if not store_root:
        ensure_folder(spark, root)
    store = ObjectStore(root, staging=staging and as_uri(spark, staging))
    objects = materialize(
        validate_objects(read_table(spark, data_dir, "object_listing"))
    )
    with new_version(spark, out_dir) as version:
        version.write(
            "left_out",
            objects.select(*OBJECT_KEY_COLUMNS, "problem").filter(
                "problem IS NOT NULL"
            ),
        )
        written_files = write_text_files(
            build_inventory_lines(objects.filter("problem IS NULL"), folder), store
        )
        published_files = version.write("published_files", written_files)
    published_paths = published_files.select(
        concat_ws("/", *OBJECT_KEY_COLUMNS).alias("file_path")
    )
    inventory_files = find_inventories(spark, root, LISTINGS, SUMMARIES).join(
        published_paths, "file_path", "left_semi"
    )
    return with_stage_summaries(materialize(read_csv_lines(inventory_files, root)))
