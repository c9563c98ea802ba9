"""Build transfer manifests for the public collection and sample sheets for analysis workflows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    when,
)

from curarium.functions.locations import object_uri
from curarium.model import (
    LISTING_ORDER,
    OBJECT_KEY_COLUMNS,
    RECORD_ID,
    SPECIMEN_ID,
    SUBJECT_ID,
    TRANSFER_DESTINATION,
    TRANSFER_ID,
    TRANSFER_SOURCE,
)
from curarium.operators.objects import (
    get_latest_objects,
    join_by_tag,
    select_record_annotations,
    total_bytes,
)
from curarium.scaling.skew import latest_by, lookup

GENERAL_CONSENT = "general"
SAMPLE_SHEET_FIELDS = (SUBJECT_ID, SPECIMEN_ID, "assay_type", "reference_build")
READ_FILE_SUFFIXES = ("_R1.fastq.gz", "_R2.fastq.gz")


def is_released() -> Column:
    """Return a predicate for records that are in the public collection and whose consent allows general use."""
    return (col("data_is_public") == "1") & (col("consent_scope") == GENERAL_CONSENT)


def build_release_manifest(
    listing: DataFrame, released_records: DataFrame, bucket: str
) -> DataFrame:
    """Build a transfer manifest that copies every object of ``released_records`` into ``bucket``.

    Each transfer takes its id and timestamp from the object's latest listing row, so ids are stable across reruns.
    """
    objects = get_latest_objects(listing, [*LISTING_ORDER, RECORD_ID, "stage"])
    return join_by_tag(
        objects,
        listing,
        select_record_annotations(released_records, ["study_id", "assay_type"]),
    ).select(
        col("line_id").alias("transfer_id"),
        col("listed_at").alias("queued_at"),
        col("bucket_name").alias("s3_bucket"),
        col("object_key").alias("s3_prefix"),
        lit(bucket).alias("s3_destination_bucket"),
        concat_ws("/", RECORD_ID, *OBJECT_KEY_COLUMNS).alias("s3_destination_prefix"),
        RECORD_ID,
        "stage",
        "study_id",
        "assay_type",
    )


def build_bundle_manifest(
    manifest: DataFrame, records: DataFrame, bucket: str
) -> DataFrame:
    """Build a transfer manifest that copies released records' source objects into per-study bundles in ``bucket``.

    Each source object is attributed to the record on its latest transfer.
    """
    latest_transfers = latest_by(
        manifest.select(TRANSFER_ID, RECORD_ID, *TRANSFER_SOURCE),
        TRANSFER_SOURCE,
        [TRANSFER_ID],
    )
    studies = records.filter(is_released() & (col("study_id") != "")).select(
        RECORD_ID, "study_id"
    )
    joined = lookup(
        latest_transfers.dropna(),
        studies,
        [RECORD_ID],
        spread_by=[TRANSFER_ID],
        keys_like=manifest,
    )
    destination = [lit(bucket), concat_ws("/", "study_id", RECORD_ID, *TRANSFER_SOURCE)]
    return joined.withColumns(dict(zip(TRANSFER_DESTINATION, destination, strict=True)))


def sample_sheet(
    listing: DataFrame, records: DataFrame, fields: Sequence[str] = SAMPLE_SHEET_FIELDS
) -> DataFrame:
    """Return one row per R1/R2 read file pair, or per unpaired read file, that belongs to a registry record."""
    key = col("object_key")
    is_read1, is_read2 = (key.endswith(suffix) for suffix in READ_FILE_SUFFIXES)
    stem = key.substr(lit(1), length(key) - len(READ_FILE_SUFFIXES[0])).alias(
        "key_stem"
    )
    read_files = listing.filter(is_read1 | is_read2)
    pairs = (
        get_latest_objects(read_files, [RECORD_ID, "size_bytes"])
        .groupBy(RECORD_ID, "bucket_name", stem)
        .agg(
            bool_or(is_read1).alias("has_1"),
            bool_or(is_read2).alias("has_2"),
            total_bytes(),
        )
    )
    stem_uri = object_uri("bucket_name", "key_stem")
    uris = [
        when(col(f"has_{mate}"), concat(stem_uri, lit(suffix))).alias(f"read{mate}_uri")
        for mate, suffix in enumerate(READ_FILE_SUFFIXES, start=1)
    ]
    return join_by_tag(
        pairs, read_files, select_record_annotations(records, fields)
    ).select(
        RECORD_ID,
        "bucket_name",
        "key_stem",
        *uris,
        expr("has_1 AND has_2 AS is_paired"),
        "total_bytes",
        *fields,
    )
