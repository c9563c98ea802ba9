"""Jobs that catalog and reconcile stored objects, report storage usage, and prepare files for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curarium.model import GROUP, RECORD_ID, TRANSFER_METADATA_COLUMNS
from curarium.operators import consent, inventories, objects, pairing, releases, storage
from curarium.operators.vocabulary import ANNOTATION, VALUE
from curarium.sources.definitions import load_definitions
from curarium.sources.registry import load_registry
from curarium.sources.tables import DataDir, read_table
from curarium.sources.versions import new_version, publish


def _listing(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "object_listing")


def _publish_with_csv(df: DataFrame, out_dir: str | None, table_name: str) -> DataFrame:
    with new_version(df.sparkSession, out_dir) as version:
        written = version.write(table_name, df)
        version.write_csv(table_name, written)
    return written


def annotate_objects(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Build the searchable file catalog by enriching each object with the annotations of its tagged dataset."""
    catalog = objects.annotate_objects(
        _listing(spark, data_dir), load_registry(spark, data_dir)
    )
    return publish(catalog, out_dir, "catalog")


def reconcile_objects_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile the object store with the registry to find datasets without files and files without datasets."""
    return objects.reconcile(_listing(spark, data_dir), load_registry(spark, data_dir))


def storage_rollup(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Roll up object counts and bytes by lab, study and stage, with subtotals, as CSV for billing and planning."""
    totals = storage.storage_rollup(
        _listing(spark, data_dir), load_registry(spark, data_dir)
    )
    return _publish_with_csv(totals, out_dir, "storage_summary")


def summary_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find precomputed summary files that no longer match their object listings."""
    return inventories.summary_drift(read_table(spark, data_dir, "inventory_files"))


def duplicate_objects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate files and the storage that deduplicating them would reclaim."""
    return storage.duplicate_objects(_listing(spark, data_dir))


def retag_plan(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Plan the tag updates needed to sync objects with the registry, and report objects with no matching record."""
    plan = objects.plan_retagging(
        _listing(spark, data_dir), load_registry(spark, data_dir)
    )
    with new_version(spark, out_dir) as version:
        version.write("unmatched_objects", plan.unmatched)
        return version.write("retag_plan", plan.changes)


def release_manifest(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    bucket: str = "release-public",
) -> DataFrame:
    """Build the transfer manifest for publishing all files of public datasets, and report datasets without files."""
    released = load_registry(spark, data_dir).filter(releases.is_released())
    with new_version(spark, out_dir) as version:
        transfers = releases.build_release_manifest(
            _listing(spark, data_dir), released, bucket
        )
        manifest = version.write("transfer_manifest", transfers)
        unmatched_records = released.select(RECORD_ID, GROUP).join(
            manifest.select(RECORD_ID).distinct(), RECORD_ID, "left_anti"
        )
        version.write("records_without_objects", unmatched_records)
    return manifest.drop(*TRANSFER_METADATA_COLUMNS)


def release_consent_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Before a release, find public datasets whose subject has a more restrictive consent on another record.

    Misspelled consents are fuzzy-matched to the closest vocabulary value; unmatched text is reported as unreadable.
    """
    consent_values = (
        load_definitions(spark, data_dir)
        .filter(f"{ANNOTATION} = '{consent.CONSENT}'")
        .select(VALUE)
        .dropna()
    )
    allowed_values = [value for (value,) in consent_values.distinct().collect()]
    return consent.find_consent_conflicts(
        load_registry(spark, data_dir), allowed_values
    )


def trace_consent_withdrawals(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """List every record, upload, transfer and file to put on hold because its subject has withdrawn consent.

    Writes the hold list for review, plus the withdrawals that have no subject id. Nothing is deleted or modified.
    """
    uploads = read_table(spark, data_dir, "upload_rows")
    manifest = read_table(spark, data_dir, "transfer_manifest")
    trace = consent.trace_withdrawals(
        load_registry(spark, data_dir), uploads, manifest, _listing(spark, data_dir)
    )
    with new_version(spark, out_dir) as version:
        version.write("withdrawals_without_subject", trace.without_subject)
        return version.write("hold_list", trace.holds)


def pair_tumor_normal(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Pair each tumor dataset with its matched normal, write the pairs as CSV, and report unmatched tumors."""
    with new_version(spark, out_dir) as version:
        tumors = version.write(
            "tumors", pairing.pair_tumors(load_registry(spark, data_dir))
        )
        version.write_csv("pairs", tumors.filter("normal_id IS NOT NULL"))
        version.write(
            "tumors_without_normal",
            tumors.filter("normal_id IS NULL").select(tumors.columns[:3]),
        )
    return tumors


def build_sample_sheet(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Build a CSV sample sheet for analysis workflows, with each dataset's paired read files and annotations."""
    sample_sheet = releases.sample_sheet(
        _listing(spark, data_dir), load_registry(spark, data_dir)
    )
    return _publish_with_csv(sample_sheet, out_dir, "sample_sheet")


def approx_object_size_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate file size quantiles per bucket and stage, for capacity planning and detecting truncated files."""
    return storage.estimate_size_quantiles(_listing(spark, data_dir))


def truncated_objects(
    spark: SparkSession, data_dir: DataDir, *, max_share: float = 0.01
) -> DataFrame:
    """Find empty or truncated files by comparing their size with the median for their file type."""
    return storage.find_undersized_objects(_listing(spark, data_dir), max_share)


def approx_heavy_datasets(
    spark: SparkSession, data_dir: DataDir, *, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: datasets that account for a large share of the inventory feed."""
    return storage.find_heavy_hitter_datasets(_listing(spark, data_dir), min_share)
