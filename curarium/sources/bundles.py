"""Publish each study's released files as a bundle, with its annotations and checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, every, lit, when

from curarium.functions.locations import safe_folder_name
from curarium.model import OBJECT_KEY_COLUMNS, RECORD_ID, TRANSFER_ID, TRANSFER_SOURCE
from curarium.operators.columns import select_columns
from curarium.operators.transfers import plan_transfers
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import lookup
from curarium.sources.delivery import Delivery
from curarium.sources.object_store import ObjectStore
from curarium.sources.versions import new_version

STUDY_FOLDER = "study_folder"


class _BundleDelivery(Delivery):
    """A delivery that skips validation: its manifest is generated, so only the store determines if a source exists."""

    def flaw(self) -> Column:
        return lit(None).cast("string")


def publish_bundles(
    manifest_df: DataFrame, annotations_df: DataFrame, store: ObjectStore, out_dir: str
) -> DataFrame:
    """Copy and tag the objects from ``build_bundle_manifest`` within their store, and return one row per published object.

    Writes the tag table to ``out_dir``, then a version whose ``annotations`` and ``checksums`` tables
    are partitioned by study. Its ``complete_bundles`` table lists the studies whose copies all
    succeeded. The version becomes visible only once fully written, and a rerun copies only missing objects.

    Args:
        annotations_df: The record columns to include in the bundles.
    """
    spark = manifest_df.sparkSession
    manifest_df = materialize(manifest_df)
    results_df = _BundleDelivery(spark, store, store, out_dir).run(
        plan_transfers(manifest_df)
    )
    column_mapping = {
        **dict(zip(TRANSFER_SOURCE, OBJECT_KEY_COLUMNS, strict=True)),
        "s3_destination_prefix": "bundle_key",
    }
    attempted_df = manifest_df.withColumnsRenamed(column_mapping).join(
        results_df.filter("status != 'missing_source'"), TRANSFER_ID
    )
    attempted_df = materialize(
        attempted_df.withColumn(STUDY_FOLDER, safe_folder_name(col("study_id")))
    )
    is_copied = col("status") == "copied"
    columns = [
        *OBJECT_KEY_COLUMNS,
        "study_id",
        RECORD_ID,
        "bundle_key",
        "size_bytes",
        "content_md5",
    ]
    totals_df = materialize(
        attempted_df.groupBy("study_id", STUDY_FOLDER).agg(
            count_if(is_copied).alias("bundle_files"),
            count_distinct(when(is_copied, col(RECORD_ID))).alias("bundle_datasets"),
            every(is_copied).alias("is_complete"),
        )
    )
    with new_version(spark, out_dir) as version:
        files_df = attempted_df.filter(is_copied).select(*columns, STUDY_FOLDER)
        bundle_annotations_df = annotations_df.join(
            files_df.select(RECORD_ID, STUDY_FOLDER).distinct(), RECORD_ID
        )
        for name, df in (
            ("checksums", files_df),
            ("annotations", bundle_annotations_df),
        ):
            version.write(
                name, df.hint("rebalance", STUDY_FOLDER), partition_by=[STUDY_FOLDER]
            )
        version.write(
            "complete_bundles", totals_df.filter("is_complete").drop("is_complete")
        )
    with_totals_df = lookup(
        files_df.drop(STUDY_FOLDER), totals_df, ["study_id"], spread_by=["bundle_key"]
    )
    return select_columns(with_totals_df, [*columns, "bundle_files", "bundle_datasets"])
