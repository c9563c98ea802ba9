"""Jobs that plan, execute and verify the copying and tagging of objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, length, md5

from curarium.model import (
    HARMONIZED_FORM_PATTERN,
    RECORD_ID,
    TRANSFER_DESTINATION,
    TRANSFER_ID,
)
from curarium.operators import transfers
from curarium.operators.dictionary import select_fields
from curarium.operators.releases import build_bundle_manifest
from curarium.sources.bundles import publish_bundles
from curarium.sources.delivery import PART_BYTES, copy_and_tag
from curarium.sources.object_store import resolve_stores
from curarium.sources.registry import load_dictionary, load_registry
from curarium.sources.tables import DataDir, read_table
from curarium.sources.versions import new_version, publish

MANIFEST_TABLE = "transfer_manifest"


def plan_transfers(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Plan the source, destination and tags of each transfer in a manifest. Returns one row per transfer and tag."""
    plan = publish(
        transfers.plan_transfers(read_table(spark, data_dir, MANIFEST_TABLE)),
        out_dir,
        "transfer_plan",
    )
    return plan.select("*", explode("tags").alias("tag_name", "tag_value")).drop("tags")


def copy_and_tag_objects(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str,
    *,
    source_root: str,
    destination_root: str,
    hashed: bool = False,
    staging: str | None = None,
    instalments: int = 1,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Copy the objects listed in a manifest, tag each copy and return one receipt per transfer.

    ``out_dir`` holds the tag table and the receipts. Rerunning with the same directory resumes an interrupted run.
    Objects larger than ``part_bytes`` are copied in parts by multiple tasks and can resume mid-file.
    """
    source, destination = resolve_stores(
        spark, source_root, destination_root, hashed, staging
    )
    plan = transfers.plan_transfers(read_table(spark, data_dir, MANIFEST_TABLE))
    return publish(
        copy_and_tag(plan, source, destination, out_dir, instalments, part_bytes),
        out_dir,
        "receipts",
    )


def publish_study_bundles(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str,
    *,
    store_root: str,
    bucket: str = "study-bundles",
    hashed: bool = False,
    staging: str | None = None,
) -> DataFrame:
    """Publish each study's public run outputs as a bundle of tagged files, harmonized annotations and checksums.

    Files are copied to ``bucket`` in the same store. Rerunning with the same ``out_dir`` resumes an interrupted run.
    """
    _, store = resolve_stores(spark, store_root, store_root, hashed, staging)
    records = load_registry(spark, data_dir)
    dictionary = load_dictionary(spark, data_dir)
    harmonized = select_fields(
        records, dictionary, form_pattern=HARMONIZED_FORM_PATTERN, keep=[RECORD_ID]
    )
    bundle_manifest = build_bundle_manifest(
        read_table(spark, data_dir, MANIFEST_TABLE), records, bucket
    )
    return publish_bundles(bundle_manifest, harmonized, store, out_dir)


def verify_transfers(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Verify each transfer against the inventory, and write a retry manifest for those that did not arrive intact."""
    manifest = read_table(spark, data_dir, MANIFEST_TABLE)
    listing = read_table(spark, data_dir, "object_listing")
    source_objects = read_table(spark, data_dir, "stored_objects").withColumns(
        {
            "size_bytes": length("object_bytes").cast("bigint"),
            "content_md5": md5("object_bytes"),
        }
    )
    with new_version(spark, out_dir) as version:
        verification = version.write(
            "verification",
            transfers.verify_transfers(manifest, source_objects, listing),
        )
        version.write(
            MANIFEST_TABLE,
            verification.filter("status != 'verified'").select(manifest.columns),
        )
    return verification.select(
        *TRANSFER_DESTINATION, TRANSFER_ID, "status", "source_bytes", "listed_bytes"
    )
