"""Streaming file sources: directories of incoming Parquet files, each with an explicit schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Maximum micro-batch size, so that a backlog is processed incrementally.
MAX_BATCH_BYTES = 256 * 1024**3


class Feed(NamedTuple):
    """A feed's directory name and schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, feed_dir: str) -> DataFrame:
        """Stream Parquet files recursively from ``feed_dir/name``."""
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        return reader.parquet(f"{feed_dir}/{self.name}", recursiveFileLookup=True)


UPLOADS = Feed(
    "upload_rows",
    """upload_row_id bigint, batch_id bigint, submitted_at timestamp,
    molecular_id string, redcap_data_access_group string,
    subject_id string, biospecimen_id string, ext_biospecimen_id string, assay_material_id string,
    consent_scope string, sex string, diagnosis string, age_at_diagnosis int, outcome string,
    tissue string, collection_date string, marker string, material string, extraction_kit string,
    assay_type string, run_status string, submission_notes string, tisue string, is_public boolean""",
)
ID_REQUESTS = Feed(
    "id_requests",
    "request_id bigint, redcap_data_access_group string, template_id string, requested_at timestamp",
)
LISTING = Feed(
    "object_listing",
    """line_id bigint, listed_at timestamp, bucket_name string, object_key string,
    size_bytes bigint, last_modified timestamp, etag string, storage_class string,
    molecular_id string, stage string, assay_type string, workflow_id string""",
)
MANIFEST = Feed(
    "transfer_manifest",
    """transfer_id bigint, queued_at timestamp, molecular_id string,
    s3_bucket string, s3_prefix string, s3_destination_bucket string, s3_destination_prefix string,
    stage string, workflow_id string, attempt int""",
)
