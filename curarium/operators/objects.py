"""Link the stored objects reported by the inventory feed to registry records.

The feed emits a new row whenever an object is rescanned, and only the latest row is current. A single
dataset can own a large share of all objects, so joins on the record id tag are salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from curarium.functions.cells import empty_as_null
from curarium.functions.identifiers import extract_id_from_key
from curarium.model import (
    GROUP,
    LISTING_ORDER,
    OBJECT_KEY_COLUMNS,
    RECORD_ID,
    SPECIMEN_ID,
    SUBJECT_ID,
)
from curarium.operators.columns import blank_to_null, select_columns
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import latest_by, lookup

CATALOG_FIELDS = (
    GROUP,
    "study_id",
    SUBJECT_ID,
    SPECIMEN_ID,
    "diagnosis",
    "tissue",
    "assay_type",
)


def get_latest_objects(listing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest row per object, returning its key and ``columns`` (with empty strings as null)."""
    lines = select_columns(listing, [*OBJECT_KEY_COLUMNS, *LISTING_ORDER, *columns])
    latest = latest_by(lines, OBJECT_KEY_COLUMNS, LISTING_ORDER)
    return blank_to_null(
        select_columns(latest, [*OBJECT_KEY_COLUMNS, *columns]), keep=OBJECT_KEY_COLUMNS
    )


def select_record_annotations(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    record_fields = blank_to_null(records.select(RECORD_ID, *fields), keep=[RECORD_ID])
    return record_fields.withColumn("has_record", lit(True))


def join_by_tag(
    objects: DataFrame, listing: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the record id tag. Hot keys are detected in the raw feed, reading one column with no row shuffle."""
    tags = blank_to_null(listing.select(RECORD_ID))
    return lookup(
        objects,
        annotations,
        [RECORD_ID],
        how,
        spread_by=objects.columns,
        keys_like=tags,
    )


def total_bytes(size_column: str = "size_bytes") -> Column:
    return coalesce(F.sum(size_column), lit(0)).alias("total_bytes")


def annotate_objects(
    listing: DataFrame, records: DataFrame, fields: Sequence[str] = CATALOG_FIELDS
) -> DataFrame:
    """Enrich each object with its record's ``fields`` and a ``link_status`` of linked, orphan or untagged."""
    objects = get_latest_objects(listing, ["size_bytes", RECORD_ID, "stage"])
    status = (
        when(col(RECORD_ID).isNull(), "untagged")
        .when(col("has_record"), "linked")
        .otherwise("orphan")
    )
    joined = join_by_tag(
        objects, listing, select_record_annotations(records, fields), "left"
    )
    return joined.select(*objects.columns, status.alias("link_status"), *fields)


def reconcile(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return object totals and a reconciliation status for each record id in the registry or in an object tag."""
    object_totals = (
        get_latest_objects(listing, [RECORD_ID, "stage", "size_bytes"])
        .groupBy(RECORD_ID)
        .agg(
            count("*").alias("object_count"),
            count_if(col("stage") == "raw").alias("raw_count"),
            total_bytes(),
        )
    )
    metric_columns = ["object_count", "raw_count", "total_bytes"]
    status = (
        when(col(RECORD_ID).isNull(), "untagged")
        .when(col("has_record").isNull(), "no_record")
        .when(col("object_count") == 0, "no_objects")
        .when(col("raw_count") == 0, "no_raw_data")
        .otherwise("complete")
    )
    joined = object_totals.join(
        select_record_annotations(records, [GROUP]), RECORD_ID, "full"
    ).fillna(0, metric_columns)
    return joined.select(RECORD_ID, GROUP, status.alias("status"), *metric_columns)


class RetagPlan(NamedTuple):
    """The tags to change, one per row, and the objects that match no record."""

    changes: DataFrame
    unmatched: DataFrame


def plan_retagging(listing: DataFrame, records: DataFrame) -> RetagPlan:
    """Plan tag updates by comparing each object's record id and assay type with the registry.

    If an object's tag matches no record, fall back to the id in its key, if there is one.
    """
    expected = records.select(
        RECORD_ID,
        col(RECORD_ID).alias("new_id"),
        empty_as_null("assay_type").alias("new_type"),
    )
    joined = join_by_tag(
        get_latest_objects(listing, [RECORD_ID, "assay_type"]),
        listing,
        expected,
        "left",
    )
    mismatches = materialize(
        joined.filter("new_id IS NULL OR new_type IS DISTINCT FROM assay_type")
    )

    unlinked = (
        mismatches.filter("new_id IS NULL")
        .drop("new_id", "new_type")
        .withColumn("key_id", extract_id_from_key("object_key"))
    )
    by_key = lookup(
        unlinked,
        expected.withColumnRenamed(RECORD_ID, "key_id"),
        ["key_id"],
        "left",
        spread_by=OBJECT_KEY_COLUMNS,
    )
    by_tag = mismatches.filter("new_id IS NOT NULL").withColumn(
        "matched_by", lit("tag")
    )
    matched = by_tag.unionByName(
        by_key.drop("key_id").withColumn("matched_by", lit("key"))
    )
    changes = matched.selectExpr(
        *OBJECT_KEY_COLUMNS,
        f"stack(2, '{RECORD_ID}', {RECORD_ID}, new_id, 'assay_type', assay_type, new_type)"
        " AS (tag_name, old_value, new_value)",
        "matched_by",
    ).filter("new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value")
    return RetagPlan(
        changes, by_key.filter("new_id IS NULL").select(*OBJECT_KEY_COLUMNS, RECORD_ID)
    )
