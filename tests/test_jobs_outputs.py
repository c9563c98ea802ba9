"""Test the outputs that jobs write in addition to the result they return."""

import csv
import json
from collections import Counter

import pytest

from curarium.model import GROUP
from tests.support import blank_as_none, read_rows, rows

BLANK_VALUES = (None, "", "NA")


@pytest.fixture(scope="module")
def registry(awkward_dir):
    return {
        record["molecular_id"]: record
        for record in read_rows(awkward_dir, "registry_records")
    }


@pytest.fixture(scope="module")
def uploads(awkward_dir):
    rows_by_id = {
        row["upload_row_id"]: row for row in read_rows(awkward_dir, "upload_rows")
    }
    return sorted(
        rows_by_id.values(), key=lambda row: (row["submitted_at"], row["upload_row_id"])
    )


def read_output_registry(run):
    records = [
        {k: v for k, v in record.items() if not k.startswith("_")}
        for record in run.written("registry_records")
    ]
    by_id = {record["molecular_id"]: record for record in records}
    assert len(by_id) == len(records)
    return by_id


def read_output_csv(run, name):
    csv_rows = []
    for path in (run.version_dir / f"{name}.csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    return csv_rows


def column(records, name):
    return sorted(record[name] for record in records)


def test_written_extract_excludes_dropped_columns(job_runs):
    run = job_runs["extract_records"]
    dropped = run.result["dropped_columns"][0].as_py().split(",")
    assert list(run.written("extract")[0]) == [
        name for name in run.result.column_names[:-1] if name not in dropped
    ]


def test_group_partitions_contain_only_their_own_records_and_columns(job_runs):
    run = job_runs["export_group_extracts"]
    group_by_partition = {
        f"group_folder={entry['group_folder']}": entry[GROUP]
        for entry in run.written("index")
    }
    exported = Counter()
    for partition in (run.version_dir / "extracts").glob("group_folder=*"):
        records = [
            json.loads(line)
            for path in partition.glob("*.json")
            for line in path.read_bytes().splitlines()
        ]
        group = group_by_partition[partition.name]
        assert all(record[GROUP] == group for record in records if GROUP in record)
        filled_counts = Counter(name for record in records for name in record)
        exported.update(
            (group, name, len(records), count) for name, count in filled_counts.items()
        )
    assert exported == rows(
        run.result, GROUP, "field_name", "record_count", "filled_count"
    )


@pytest.mark.parametrize("level", ["subject", "biospecimen", "assay_material"])
def test_conflict_reports_are_sorted_with_missing_ids_last(job_runs, level):
    key = f"{level}_id"
    conflicts = job_runs[f"{level}_conflicts"].written("conflicts")
    assert conflicts == sorted(
        conflicts,
        key=lambda row: (row[key] is None, row[key] or "", row["molecular_id"]),
    )
    assert conflicts[-1][key] is None
    upload_conflicts = job_runs[f"upload_{level}_conflicts"].result.to_pylist()
    assert upload_conflicts == sorted(
        upload_conflicts,
        key=lambda row: (
            row["batch_id"],
            not row[key],
            row[key] or "",
            row["upload_row_id"],
        ),
    )


def test_field_conflicts_are_partitioned_by_entity_level(job_runs):
    partitions = (
        job_runs["conflict_field_report"].version_dir / "field_conflicts.parquet"
    ).glob("entity_level=*")
    assert len(list(partitions)) == 3


@pytest.mark.parametrize(
    "job",
    [
        "copy_annotations_fill",
        "copy_annotations_overwrite",
        "replay_copy_requests",
        "repair_subject_conflicts",
    ],
)
def test_output_registry_differs_by_exactly_the_reported_changes(
    job_runs, registry, job
):
    expected = {key: dict(record) for key, record in registry.items()}
    for key, name, old, new in rows(
        job_runs[job].result, "molecular_id", "field_name", "old_value", "new_value"
    ):
        if old != new:
            expected[key][name] = new
    assert read_output_registry(job_runs[job]) == expected


def test_id_allocation_adds_only_stub_records(job_runs, registry):
    run = job_runs["allocate_ids"]
    null_record = dict.fromkeys(next(iter(registry.values())))
    stubs = {
        key: {**null_record, "molecular_id": key, GROUP: group}
        for key, group in rows(run.result, "molecular_id", GROUP)
    }
    del stubs[None]
    assert read_output_registry(run) == registry | stubs


def test_registration_inserts_reported_records(job_runs, registry):
    run = job_runs["register_from_template"]
    null_record = dict.fromkeys(next(iter(registry.values())))
    inserted = {}
    for _, key, name, value in rows(run.result):
        inserted.setdefault(key, {**null_record, "molecular_id": key})[name] = value
    assert read_output_registry(run) == registry | inserted
    assert set(column(run.written("problems"), "problem")) == {
        "missing_group",
        "unknown_group",
        "unknown_template",
    }


def test_proposals_with_unknown_id_type_are_reported(job_runs, awkward_dir):
    known_types = (
        None,
        "",
        "molecular_id",
        "subject_id",
        "biospecimen_id",
        "assay_material_id",
    )
    expected = [
        proposal
        for proposal in read_rows(awkward_dir, "proposed_ids")
        if proposal["id_type"] not in known_types
    ]
    assert column(
        job_runs["available_ids"].written("unknown_id_types"), "proposal_id"
    ) == column(expected, "proposal_id")


def test_validated_uploads_round_trip_through_csv(job_runs):
    run = job_runs["validate_upload"]
    valid = read_output_csv(run, "valid")
    invalid = read_output_csv(run, "invalid")
    assert Counter(tuple(row.values()) for row in valid) == rows(run.result, *valid[0])
    assert list(invalid[0]) == ["upload_row_id", "tisue", "is_public"]
    assert len(invalid) == len(valid)


def test_upsert_receipt_counts_inserted_updated_and_rejected_rows(job_runs, uploads):
    run = job_runs["upsert_uploads"]
    status_counts = Counter(run.result["row_status"].to_pylist())
    rejected = [row for row in uploads if row["molecular_id"] in BLANK_VALUES]
    assert column(run.written("quarantine"), "upload_row_id") == column(
        rejected, "upload_row_id"
    )
    expected = {
        "inserted": status_counts["inserted"],
        "updated": status_counts["updated"],
        "rejected": len(rejected),
    }
    assert run.written("receipt") == [expected]


def test_erasing_upsert_leaves_other_records_unchanged(job_runs, registry):
    run = job_runs["upsert_uploads_erasing"]
    replaced = {
        row["molecular_id"]: row
        for row in run.result.drop_columns(
            ["upload_row_id", "erased_cells"]
        ).to_pylist()
    }
    written = {
        key: blank_as_none(record) if key in replaced else record
        for key, record in read_output_registry(run).items()
    }
    assert written == registry | replaced


def test_gated_ingest_upserts_only_accepted_rows(job_runs, registry, uploads):
    run = job_runs["gated_upload_ingest"]
    verdicts = dict(list(rows(run.result, "upload_row_id", "verdict")))
    null_record = dict.fromkeys(next(iter(registry.values())))
    expected = dict(registry)
    for row in uploads:
        if verdicts[row["upload_row_id"]] == "accepted":
            updates = {
                name: str(value)
                for name, value in row.items()
                if name in null_record and value not in BLANK_VALUES
            }
            expected[row["molecular_id"]] = (
                expected.get(row["molecular_id"], null_record) | updates
            )
    assert read_output_registry(run) == expected
    quarantined = {
        row["upload_row_id"]: row["verdict"] for row in run.written("quarantine")
    }
    assert quarantined == {
        key: verdict for key, verdict in verdicts.items() if verdict != "accepted"
    }
    assert {"tisue", "is_public"} <= set(run.written("unknown_columns")[0])


def test_all_rule_violations_are_written(job_runs):
    run = job_runs["mine_annotation_rules"]
    rule_cols = run.result.column_names[:5]
    expected_counts = {
        tuple(map(r.get, rule_cols)): r["covered_records"] - r["supporting_records"]
        for r in run.result.to_pylist()
    }
    assert Counter(
        tuple(map(violation.get, rule_cols)) for violation in run.written("violations")
    ) == +Counter(expected_counts)


@pytest.mark.parametrize(
    ("job", "name"),
    [("storage_rollup", "storage_summary"), ("build_sample_sheet", "sample_sheet")],
)
def test_csv_exports_match_result_row_count_and_columns(job_runs, job, name):
    csv_rows = read_output_csv(job_runs[job], name)
    assert (len(csv_rows), list(csv_rows[0])) == (
        job_runs[job].result.num_rows,
        job_runs[job].result.column_names,
    )


def test_unmatched_objects_are_reported(job_runs):
    run = job_runs["retag_plan"]
    unlinked = {
        row[:2]
        for row in rows(job_runs["annotate_objects"].result)
        if row[5] != "linked"
    }
    recovered = {row[:2] for row in rows(run.result) if row[-1] == "key"}
    assert {
        (row["bucket_name"], row["object_key"])
        for row in run.written("unmatched_objects")
    } == unlinked - recovered


def test_unverified_transfers_are_written_to_retry_manifest(job_runs, awkward_dir):
    run = job_runs["verify_transfers"]
    failed_ids = {
        key
        for key, status in rows(run.result, "transfer_id", "status")
        if status != "verified"
    }
    expected = {
        row["transfer_id"]: row
        for row in read_rows(awkward_dir, "transfer_manifest")
        if row["transfer_id"] in failed_ids
    }
    assert {
        row["transfer_id"]: row for row in run.written("transfer_manifest")
    } == expected


def test_release_outputs_cover_all_released_records(job_runs, registry):
    run = job_runs["release_manifest"]
    released_ids = {
        key
        for key, r in registry.items()
        if (r["data_is_public"], r["consent_scope"]) == ("1", "general")
    }
    transfers = run.written("transfer_manifest")
    assert len(set(column(transfers, "transfer_id"))) == len(transfers)
    ids_without_objects = released_ids - set(column(transfers, "molecular_id"))
    assert column(run.written("records_without_objects"), "molecular_id") == sorted(
        ids_without_objects
    )
