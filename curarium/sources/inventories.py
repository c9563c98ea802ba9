"""Read CSV inventories from a root directory that has one subdirectory per bucket.

Inventories are stored in ``apptags`` directories at any depth in a bucket. They are matched by path
only, so no other objects are opened. Names starting with a dot or underscore are not treated as hidden.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from curarium.operators.inventories import (
    LISTING_ENDING,
    LISTING_FOLDER,
    LISTING_SCHEMA,
    SUMMARY_ENDING,
    SUMMARY_FOLDER,
    SUMMARY_SCHEMA,
    parse_lines,
)
from curarium.runtime.filesystem import as_uri
from curarium.runtime.session import create_literal_dataframe
from curarium.sources.csv_files import read_csv_lines
from curarium.sources.discovery import WalkSpec, find_files


class InventoryKind(NamedTuple):
    """An inventory type: its directory, the suffix for lookups by prefix, and the suffix all its files must have."""

    folder: str
    named_ending: str
    required_ending: str

    def includes(self, path: str) -> bool:
        """Return whether a path relative to the root is an inventory of this kind."""
        return f"/{self.folder}/" in path and path.endswith(self.required_ending)


LISTINGS = InventoryKind(LISTING_FOLDER, LISTING_ENDING, LISTING_ENDING)
SUMMARIES = InventoryKind(SUMMARY_FOLDER, SUMMARY_ENDING, "")


def _make_depth_limiter(depth: int | None) -> Callable[[str], str]:
    """Build a callback that skips listing directories at ``depth`` and goes straight to their inventory directory."""

    def limit_depth(folder: str) -> str:
        segments = folder.split("/")
        return (
            f"{folder}/{LISTING_FOLDER}"
            if len(segments) == depth and LISTING_FOLDER not in segments[1:]
            else folder
        )

    return limit_depth


def _find_inventory_by_name(
    spark: SparkSession,
    root_uri: str,
    kind: InventoryKind,
    bucket: str,
    prefix: str,
    depth: int | None,
) -> DataFrame:
    """Find the shallowest inventory for a bucket and prefix, trying common locations before a full traversal."""
    suffix = f"/{kind.folder}/{bucket}-{prefix}{kind.named_ending}"
    for max_depth in [depth] if depth else [1, 2, None]:
        matches = find_files(
            spark,
            WalkSpec(
                root_uri,
                lambda path: path.endswith(suffix),
                _make_depth_limiter(max_depth),
            ),
            bucket,
        )
        shallowest = (
            matches.selectExpr("size(split(file_path, '/')) AS depth", "*")
            .orderBy("depth", "file_path")
            .take(2)
        )
        if len(shallowest) == 2 and shallowest[0].depth == shallowest[1].depth:
            raise ValueError(
                f"the bucket and prefix name both {shallowest[0].file_path} and {shallowest[1].file_path}"
            )
        if shallowest:
            return create_literal_dataframe(
                spark, [shallowest[0][1:]], matches.schema.toDDL()
            )
    raise FileNotFoundError(
        f"there is no inventory {suffix[1:]} in the bucket {bucket} of {root_uri}"
    )


def find_inventories(
    spark: SparkSession,
    root: str,
    *kinds: InventoryKind,
    bucket: str | None = None,
    depth: int | None = None,
) -> DataFrame:
    """List inventories of the given kinds as ``(file_path, size_bytes)``, in one or all buckets under ``root``."""
    walk = WalkSpec(
        as_uri(spark, root),
        lambda path: any(kind.includes(path) for kind in kinds),
        _make_depth_limiter(depth),
    )
    return find_files(spark, walk, bucket or "")


def read_inventory_lines(
    spark: SparkSession,
    root: str,
    *kinds: InventoryKind,
    bucket: str | None = None,
    prefix: str | None = None,
    depth: int | None = None,
) -> DataFrame:
    """Read raw lines from inventories of the given kinds under ``root``, optionally for one bucket or bucket and prefix.

    Args:
        depth: Maximum search depth, which avoids listing the data objects: 1 for ``BUCKET/apptags``,
            2 to also include ``BUCKET/FOLDER/apptags``, and so on. By default all directories are searched.
    """
    if depth is not None and depth < 1:
        raise ValueError("a depth must be at least 1")
    root_uri = as_uri(spark, root)
    if prefix is None:
        return read_csv_lines(
            find_inventories(spark, root_uri, *kinds, bucket=bucket, depth=depth),
            root_uri,
        )
    if bucket is None or len(kinds) != 1:
        raise ValueError(
            "a prefix names an inventory only together with its bucket and kind"
        )
    return read_csv_lines(
        _find_inventory_by_name(spark, root_uri, kinds[0], bucket, prefix, depth),
        root_uri,
    )


def read_object_listing(
    spark: SparkSession,
    root: str,
    bucket: str | None = None,
    prefix: str | None = None,
    schema: str = LISTING_SCHEMA,
    *,
    other_columns: bool = False,
    depth: int | None = None,
) -> DataFrame:
    """Read the listings found by :func:`read_inventory_lines` and union them by column name. See ``parse_lines``."""
    lines = read_inventory_lines(
        spark, root, LISTINGS, bucket=bucket, prefix=prefix, depth=depth
    )
    return parse_lines(lines, schema, other_columns)


def read_object_summary(
    spark: SparkSession,
    root: str,
    bucket: str | None = None,
    prefix: str | None = None,
    schema: str = SUMMARY_SCHEMA,
    *,
    other_columns: bool = False,
    depth: int | None = None,
) -> DataFrame:
    """Read and union precomputed summaries, selected as in :func:`read_object_listing`. Nothing is recomputed."""
    lines = read_inventory_lines(
        spark, root, SUMMARIES, bucket=bucket, prefix=prefix, depth=depth
    )
    return parse_lines(lines, schema, other_columns)
