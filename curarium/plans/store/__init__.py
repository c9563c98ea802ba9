"""Jobs on a versioned record store. Any job can also read the registry by using the store as its data directory.

Write jobs initialize the store from the registry in ``data_dir`` if ``out_dir`` has none. They can run
concurrently: on a commit conflict, the second writer retries on top of the first writer's version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, explode, lit

from curarium.model import (
    GROUP,
    RECORD_ID,
    SUBJECT_ID,
    SUBMITTED_AT,
    TRANSFER_ID,
    UPLOAD_ORDER,
    UPLOAD_ROW_ID,
)
from curarium.operators import copies, identifiers
from curarium.operators.columns import require_columns
from curarium.operators.history import (
    MONTH,
    format_month,
    build_monthly_patches,
    join_records_as_of,
    utc_month,
    version_as_of,
)
from curarium.operators.identifiers import ALLOCATION_SCHEMA, ISSUED_TABLE, REQUEST_ID
from curarium.operators.replay import replay_copies
from curarium.operators.uploads import (
    get_latest_cells,
    get_latest_rows,
    find_rows_without_id,
    get_writable_fields,
)
from curarium.operators.upsert import INSERTED, UPDATED, apply_cell_changes
from curarium.runtime.scratch import materialize, new_scratch_path
from curarium.scaling.skew import equi_join
from curarium.sources.record_store import RECORD_VERSION, RecordStore
from curarium.sources.registry import load_dictionary, load_registry
from curarium.sources.tables import DataDir, read_table
from curarium.sources.versions import Version


def _open(spark: SparkSession, data_dir: DataDir, out_dir: str | None) -> RecordStore:
    store = RecordStore(spark, out_dir or new_scratch_path(spark))
    return (
        store
        if store.exists()
        else RecordStore.create(store.root, load_registry(spark, data_dir))
    )


def _get_committed_months(
    store: RecordStore, latest_version: int
) -> dict[int, Version]:
    return {
        v.notes["month"]: v
        for v in map(store.version, range(latest_version + 1))
        if "month" in v.notes
    }


def _commit_months(store: RecordStore, upload_rows: DataFrame) -> None:
    """Commit each new month as a version. Late rows for a closed month raise, as they would overwrite newer data."""
    monthly_counts = (
        upload_rows.groupBy(utc_month(SUBMITTED_AT))
        .agg(count_distinct(UPLOAD_ROW_ID))
        .dropna()
    )
    patches = materialize(
        build_monthly_patches(
            upload_rows, get_writable_fields(upload_rows, store.read(0))
        ),
        partition_by=[MONTH],
    )

    def build_patch(
        month: int, row_count: int, base_version: int, version: Version
    ) -> DataFrame:
        if max(_get_committed_months(store, base_version), default=month) > month:
            raise ValueError(
                f"the uploads of {format_month(month)} are older than a month that is already committed"
            )
        version.notes.update(month=month, upload_rows=row_count)
        return patches.filter(col(MONTH) == month).drop(MONTH)

    for month, row_count in sorted(monthly_counts.collect()):
        version_number = store.commit(
            partial(build_patch, month, row_count),
            label=f"uploads of {format_month(month)}",
        )
        if (
            committed_count := store.version(version_number).notes["upload_rows"]
        ) != row_count:
            raise ValueError(
                f"{format_month(month)} was committed with {committed_count} uploaded rows, but has {row_count}"
            )


def versioned_record_store(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    fields: Sequence[str] = (SUBJECT_ID, "consent_scope", "assay_type"),
) -> DataFrame:
    """Commit each month's uploads as a version, and join each transfer to its record as of the time it was queued.

    Returns, per transfer, the version in effect at that time, that version's ``fields``, and the columns
    that have changed since. A rerun commits only new months, so the input should contain only complete months.
    """
    store = _open(spark, data_dir, out_dir)
    _commit_months(store, read_table(spark, data_dir, "upload_rows"))
    latest_version = store.latest()
    version_by_month = {
        month: version.number
        for month, version in _get_committed_months(store, latest_version).items()
    }
    effective_version = version_as_of("queued_at", version_by_month).alias(
        "registry_version"
    )
    manifest = read_table(spark, data_dir, "transfer_manifest")
    transfers = materialize(
        manifest.select(TRANSFER_ID, RECORD_ID, effective_version).distinct()
    )
    history = require_columns(
        store.history(transfers, version=latest_version), fields, "the registry"
    )
    return join_records_as_of(
        transfers, history, "registry_version", RECORD_VERSION, fields
    )


def fetch_stored_records(
    spark: SparkSession,
    store_dir: str,
    ids: Sequence[str],
    *,
    fields: Sequence[str] = (),
    version: int | None = None,
) -> DataFrame:
    """Fetch records by id from any version, optionally limited to ``fields``, skipping row groups that cannot match."""
    return RecordStore(spark, store_dir).fetch(ids, fields or None, version)


def upsert_stored_uploads(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    label: str | None = None,
    erasing: bool = False,
) -> DataFrame:
    """Upsert any number of uploads as one version, without shuffling or rewriting the registry.

    Each cell takes its latest non-blank value. If ``erasing``, each record takes its latest row instead, and
    blanks clear every field except the group. Rows without a record id go to the version's quarantine table.
    Returns the inserted and updated records with their ``row_status``. With a ``label``, the job is
    idempotent: a rerun returns the same result and does not overwrite later edits.
    """
    store = _open(spark, data_dir, out_dir)
    upload_rows = read_table(spark, data_dir, "upload_rows")
    fields = get_writable_fields(upload_rows, store.read(0))
    patch = materialize(
        get_latest_rows(upload_rows, fields).drop(*UPLOAD_ORDER)
        if erasing
        else get_latest_cells(upload_rows, fields)
    )

    def prepare_commit(base_version: int, version: Version) -> DataFrame:
        version.write("quarantine", find_rows_without_id(upload_rows))
        return patch

    version_number = store.commit(
        prepare_commit, label, erase=set(fields) - {GROUP} if erasing else ()
    )
    upserted = (
        store.history(patch, version=version_number)
        .filter(col(RECORD_VERSION) == version_number)
        .drop(RECORD_VERSION)
    )
    existing = store.fetch(patch, [], version_number - 1).select(
        RECORD_ID, lit(UPDATED).alias("row_status")
    )
    return equi_join(upserted, existing, [RECORD_ID], "left").fillna(
        INSERTED, ["row_status"]
    )


def allocate_stored_ids(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Allocate the next record id to each new request and commit only stub records. Returns all allocations to date."""
    store = _open(spark, data_dir, out_dir)
    requests = read_table(spark, data_dir, "id_requests").select(REQUEST_ID, GROUP)

    def build_stub_records(base_version: int, version: Version) -> DataFrame:
        issued = store.added_rows(ISSUED_TABLE, ALLOCATION_SCHEMA, base_version)
        allocations = identifiers.allocate_ids(
            requests, store.read(base_version), issued
        )
        return identifiers.stub_records(version.write(ISSUED_TABLE, allocations))

    return store.added_rows(
        ISSUED_TABLE, ALLOCATION_SCHEMA, store.commit(build_stub_records)
    )


def copy_stored_annotations(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    label: str | None = None,
) -> DataFrame:
    """Apply copy requests in order, reading only the referenced records and writing only those that change.

    Returns the affected cells. With a ``label``, a rerun does not apply the requests again.
    """
    store = _open(spark, data_dir, out_dir)
    dictionary = load_dictionary(spark, data_dir)
    requests = read_table(spark, data_dir, "copy_requests")
    referenced_ids = requests.select(
        explode(array(copies.SOURCE, copies.DESTINATION)).alias(RECORD_ID)
    )

    def apply_copy_requests(base_version: int, version: Version) -> DataFrame:
        fields = copies.CopyableFields.of(store.read(base_version), dictionary).names
        records = materialize(
            store.fetch(referenced_ids, fields, base_version).drop(RECORD_VERSION)
        )
        validated = materialize(copies.validate_requests(requests, records))
        version.write("quarantine", validated.filter("problem IS NOT NULL"))
        copy_result = replay_copies(
            validated.filter("problem IS NULL"), records, dictionary
        )
        cells = version.write("copied_cells", copy_result.cells)
        return materialize(
            apply_cell_changes(records, cells, copy_result.fields, only_changed=True)
        )

    return store.version(store.commit(apply_copy_requests, label)).read("copied_cells")


def compact_record_store(
    spark: SparkSession, store_dir: str, *, buckets: int | None = None
) -> DataFrame:
    """Write the latest version as a full snapshot, optionally with a new bucket count. All versions stay readable."""
    store = RecordStore(spark, store_dir)
    return store.read(store.compact(buckets))
