"""Jobs that check, allocate and audit identifiers.

Allocation jobs write their results to ``issued_ids`` and are idempotent: requests already processed in the
input, or in an earlier version of the output directory, keep their ids, and those ids are never reissued.
If two jobs run concurrently, the second to commit is retried against the result of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curarium.model import GROUP, RECORD_ID
from curarium.operators import identifiers
from curarium.operators.columns import blank_to_null, select_columns, unpivot_to_cells
from curarium.operators.identifiers import (
    ALLOCATED,
    ALLOCATION_SCHEMA,
    ISSUED_TABLE,
    REQUEST_ID,
)
from curarium.operators.upsert import insert_records
from curarium.runtime.session import create_literal_dataframe
from curarium.sources.registry import REGISTRY_TABLE, load_dictionary, load_registry
from curarium.sources.tables import DataDir, data_folders, find_table_path, read_table
from curarium.sources.versions import (
    new_version,
    publish,
    redone_on_conflict,
    iter_versions,
)


def _find_available_ids(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None, within_group: bool
) -> DataFrame:
    proposals = read_table(spark, data_dir, "proposed_ids")
    publish(identifiers.unknown_id_types(proposals), out_dir, "unknown_id_types")
    return identifiers.available_ids(
        proposals, load_registry(spark, data_dir), within_group=within_group
    )


def available_ids(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return the proposed ids that are unused across the registry, and report those of an unknown type."""
    available = _find_available_ids(spark, data_dir, out_dir, within_group=False)
    return available.select("proposal_id", "id_type", "proposed_id")


def available_ids_in_group(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return the proposed ids that are unused in the requesting access group, and report those of an unknown type."""
    available = _find_available_ids(spark, data_dir, out_dir, within_group=True)
    return available.select("proposal_id", GROUP, "id_type", "proposed_id")


def _load_allocation_state(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Load the input registry and issued ids, merged with any additional allocations in the output directory.

    Call this after opening the next version, so that any concurrent commit missed by this read causes a commit conflict.
    """
    records = load_registry(spark, data_dir)
    issued = create_literal_dataframe(spark, [], ALLOCATION_SCHEMA)
    if find_table_path(spark, data_dir, ISSUED_TABLE):
        issued = read_table(spark, data_dir, ISSUED_TABLE)
    versions = iter_versions(spark, out_dir) if out_dir else ()
    latest = next(
        (
            version
            for version in versions
            if find_table_path(spark, version.path, ISSUED_TABLE)
        ),
        None,
    )
    if latest is None or latest.path == data_folders(data_dir)[0]:
        return records, issued
    missing_allocations = latest.read(ISSUED_TABLE).join(
        issued.select(REQUEST_ID), REQUEST_ID, "left_anti"
    )
    missing_ids = (
        missing_allocations.select(RECORD_ID)
        .dropna()
        .join(records.select(RECORD_ID), RECORD_ID, "left_anti")
    )
    missing_records = load_registry(spark, latest.path).join(
        missing_ids, RECORD_ID, "left_semi"
    )
    return insert_records(
        records, select_columns(missing_records, records.columns)
    ), issued.unionByName(missing_allocations)


@redone_on_conflict
def allocate_ids(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Assign each request the next sequential record id and create its stub record. Returns all allocation results."""
    requests = read_table(spark, data_dir, "id_requests").select(REQUEST_ID, GROUP)
    with new_version(spark, out_dir) as version:
        records, issued = _load_allocation_state(spark, data_dir, out_dir)
        allocations = identifiers.allocate_ids(requests, records, issued)
        version.write(
            REGISTRY_TABLE,
            insert_records(records, identifiers.stub_records(allocations)),
        )
        return version.write(ISSUED_TABLE, issued.unionByName(allocations))


@redone_on_conflict
def register_from_template(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Register new datasets: allocate their ids and prefill submission and study annotations from a template.

    Rejected requests and unknown templates are reported. Returns the requested records' non-null cells.
    """
    requests = read_table(spark, data_dir, "id_requests").select(
        REQUEST_ID, GROUP, "template_id"
    )
    with new_version(spark, out_dir) as version:
        records, issued = _load_allocation_state(spark, data_dir, out_dir)
        allocations = identifiers.allocate_ids(requests, records, issued)
        prefilled, fields = identifiers.prefill_from_templates(
            allocations, records, load_dictionary(spark, data_dir)
        )
        accepted = prefilled.filter(col("status") == ALLOCATED)
        version.write(
            REGISTRY_TABLE,
            insert_records(
                records, select_columns(accepted, [RECORD_ID, GROUP, *fields])
            ),
        )
        version.write(
            ISSUED_TABLE, issued.unionByName(prefilled.select(issued.columns))
        )
        version.write(
            "problems",
            prefilled.select(*requests.columns, "problem").dropna(subset=["problem"]),
        )
    prior_allocations = issued.join(
        requests.select(REQUEST_ID), REQUEST_ID, "left_semi"
    ).select(REQUEST_ID, RECORD_ID)
    prior_records = prior_allocations.join(
        blank_to_null(select_columns(records, [RECORD_ID, GROUP, *fields])), RECORD_ID
    )
    registered = select_columns(accepted, prior_records.columns).union(prior_records)
    return unpivot_to_cells(
        registered, [REQUEST_ID, RECORD_ID], [GROUP, *fields]
    ).dropna(subset=["field_value"])


def identifier_sequence_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Audit the record id sequence for gaps, duplicate sequence numbers and malformed ids."""
    return identifiers.audit_sequence(load_registry(spark, data_dir))
