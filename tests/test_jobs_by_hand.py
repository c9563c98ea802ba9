"""Test report jobs on small tables against hand-computed results, covering ties, nulls, ``NA`` and empty input."""

import hashlib
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curarium.cli import JOBS
from curarium.model import GROUP
from tests.support import at, to_multiset, rows


@pytest.fixture
def run(spark, sample_dir, tmp_path_factory):
    """Return a job runner that takes each table as a header followed by rows. Omitted columns are null."""

    def run_job(job_name, **tables):
        input_dir = tmp_path_factory.mktemp("tables")
        for table_name, (columns, *data_rows) in tables.items():
            row_dicts = [
                dict(zip(columns.split(), row, strict=True)) for row in data_rows
            ]
            records = [
                {"molecular_id": f"M{i}", **record}
                for i, record in enumerate(row_dicts)
            ]
            schema = pq.read_schema(sample_dir / f"{table_name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                input_dir / f"{table_name}.parquet",
            )
        return JOBS[job_name](spark, str(input_dir))

    return run_job


def make_categorical_definitions(*pairs):
    return [
        "annotation annotation_value value_type",
        *[(*pair, "categorical") for pair in pairs],
    ]


def test_hierarchy_violations(run):
    links = [
        ("B1", "S2"),
        ("B1", "S1"),
        ("B1", ""),
        ("B2", "S1"),
        ("B2", "NA"),
        ("B2", "S1"),
        ("", "S1"),
        ("", "S2"),
    ]
    assert rows(
        run(
            "hierarchy_violations",
            registry_records=["biospecimen_id subject_id", *links],
        )
    ) == to_multiset(
        ("biospecimen_id", "B1", "subject_id", 2, 2, "S1", 1),
        ("biospecimen_id", "B2", "subject_id", 2, 3, "S1", 1),
    )


def test_upload_registry_conflicts(run):
    registry = [
        "subject_id sex age_at_diagnosis",
        ("S1", "male", "40"),
        ("S1", "Male", "NA"),
        ("NA", "male", None),
    ]
    upload_rows = [
        (1, "S1", "female", 40),
        (1, "S1", "female", 40),
        (2, "S1", "NA", 41),
        (3, "NA", "x", 1),
        (4, "S9", "x", 1),
    ]
    uploads = ["upload_row_id subject_id sex age_at_diagnosis", *upload_rows]
    assert rows(
        run("upload_registry_conflicts", registry_records=registry, upload_rows=uploads)
    ) == to_multiset(
        (1, "subject_id", "S1", "sex", "female", "Male", 2),
        (2, "subject_id", "S1", "age_at_diagnosis", "41", "40", 1),
    )


def test_conflict_field_report(run):
    records = [
        ("S1", "male"),
        ("S1", "female"),
        ("S1", ""),
        ("S2", ""),
        ("S2", None),
        ("", "NA"),
        (None, None),
    ]
    dictionary = ["field_name form_name", ("sex", "core_patient")]
    report_df = run(
        "conflict_field_report",
        registry_records=["subject_id sex", *records],
        field_dictionary=dictionary,
    )
    assert rows(report_df) == to_multiset(
        ("subject_id", "S1", "sex", 3, 3, 1, "female", 1),
        ("subject_id", None, "sex", 2, 2, 1, "NA", 1),
    )


def test_column_profile(run):
    records = [
        ("NA", "0"),
        ("", "0"),
        (None, ""),
        ("\U0001f9ec e\u0301", None),
        ("0", "0"),
    ]
    profile_df = run("column_profile", registry_records=["sex rechecked", *records])
    assert rows(
        profile_df.filter("column_name IN ('sex', 'rechecked', 'tissue')")
    ) == to_multiset(
        ("sex", 5, 1, 1, 1, 1, 3, 4, True),
        ("rechecked", 5, 1, 1, 3, 0, 1, 1, False),
        ("tissue", 5, 5, 0, 0, 0, 0, None, False),
    )
    empty_profile_df = run("column_profile", registry_records=["sex"]).drop(
        "column_name"
    )
    assert rows(empty_profile_df) == to_multiset(
        *[(0, 0, 0, 0, 0, 0, None, False)] * 48
    )


def test_group_quality_scorecard(run):
    scorecard_df = run(
        "group_quality_scorecard",
        registry_records=[
            f"{GROUP} sex outcome",
            ("elm", "male", "0"),
            ("elm", "NA", ""),
            ("", None, None),
        ],
        field_dictionary=[
            "field_name form_name",
            ("sex", "patient"),
            ("outcome", "patient"),
            ("gone", "old"),
        ],
        vocab_definitions=make_categorical_definitions(
            ("sex", "male"), ("sex", "male"), ("sex", "NA")
        ),
    )
    assert rows(scorecard_df) == to_multiset(
        ("elm", "patient", 2, 4, 3, 0.75, 1, 1), (None, "patient", 1, 2, 0, 0.0, 0, 0)
    )


def test_discover_field_levels(run):
    records = [
        ("S1", "male"),
        ("S1", "male"),
        ("S2", "male"),
        ("S2", "NA"),
        ("S3", "male"),
        ("S3", ""),
        ("", "a"),
        ("", "b"),
    ]
    levels_df = run(
        "discover_field_levels", registry_records=["subject_id sex", *records]
    )
    assert rows(
        levels_df.filter("field_name = 'sex'").drop("field_name")
    ) == to_multiset(
        ("subject_id", 2, 1, 0.5),
        *[
            (level, 0, 0, None)
            for level in ("study_id", "biospecimen_id", "assay_material_id")
        ],
    )


def test_used_values(run):
    records = [(value, "1") for value in ("é", "e\u0301", " é", "é", "NA", "", None)]
    used_df = run("used_values", registry_records=["sex data_is_public", *records])
    assert rows(
        used_df.filter(
            "annotation IN ('sex', 'tissue', 'data_is_public', 'core_ids_complete')"
        )
    ) == to_multiset(
        ("sex", "é", 2),
        ("sex", "e\u0301", 1),
        ("sex", " é", 1),
        ("sex", "NA", 1),
        ("sex", None, 2),
        ("tissue", None, 7),
    )
    assert run("used_values", registry_records=["sex"]).isEmpty()


def test_unused_values(run):
    tissues = [
        ("tissue", value) for value in ("blood", "blood", "skin", "NA", "", None)
    ]
    records = ["tissue sex", ("Blood", "blood"), (" blood", None), ("skin", None)]
    unused_df = run(
        "unused_values",
        registry_records=records,
        vocab_definitions=make_categorical_definitions(*tissues, ("retired", "x")),
    )
    assert rows(unused_df) == to_multiset(("tissue", "blood", 2))


def test_vocabulary_edition_impact(run):
    annotations = [
        {"annotation": "tissue", "value_type": "categorical"},
        {"annotation": "sex", "value_type": "text"},
    ]
    pairs = [
        ("tissue", "blood"),
        ("tissue", "node"),
        ("tissue", "node"),
        ("tissue", "NA"),
        ("sex", "male"),
    ]
    values = [{"annotation": name, "annotation_value": value} for name, value in pairs]
    documents = [
        ("annotations.json", json.dumps(annotations)),
        ("values.json", json.dumps(values)),
    ]
    impact_df = run(
        "vocabulary_edition_impact",
        registry_records=[
            f"{GROUP} tissue sex",
            ("elm", "node", "male"),
            ("elm", "node", "Male"),
            ("", "node", None),
        ],
        vocab_definitions=make_categorical_definitions(
            ("tissue", "blood"), ("sex", "male"), ("retired", "x")
        ),
        vocab_documents=["file_name file_text", *documents],
    )
    assert rows(impact_df) == to_multiset(
        ("tissue", "node", "added", 3, 1),
        ("sex", "male", "removed", 1, 1),
        ("retired", "x", "removed", 0, 0),
    )


def test_duplicate_records(run):
    records = [
        ("M9", "A1", "", "2"),
        ("M10", "A1", None, "0"),
        ("M3", "A1", "NA", "2"),
        ("M4", "", "", "2"),
        ("M5", "", "", "2"),
    ]
    columns = "molecular_id assay_material_id sex core_ids_complete"
    assert rows(
        run("duplicate_records", registry_records=[columns, *records])
    ) == to_multiset(("M9", "M10", 2), ("M10", "M10", 2))


def test_duplicate_objects(run):
    entries = [
        ("a", "undated", "e", 5, None, "M1"),
        ("b", "y", "e", 5, at(1), "M1"),
        ("b", "x", "e", 5, at(1), ""),
        ("a", "changed", "e", 5, at(0), "M2"),
        ("a", "changed", "e", 6, at(0), "M2"),
        *[
            ("a", f"{etag}{size}{n}", etag, size, at(0), "M3")
            for etag, size in (("e", 0), ("", 5))
            for n in range(2)
        ],
    ]
    columns = "line_id listed_at bucket_name object_key etag size_bytes last_modified molecular_id"
    listing = [
        columns,
        *[(line_id, at(9), *entry) for line_id, entry in enumerate(entries)],
    ]
    assert rows(run("duplicate_objects", object_listing=listing)) == to_multiset(
        ("e", 5, 3, 10, 1, "b", "x")
    )


def test_mine_annotation_rules(run):
    records = (
        [("dna", "k1")] * 19
        + [("dna", "k2"), ("dna", "")]
        + [("rna", "k1")] * 2
        + [(None, None)] * 177
    )
    assert rows(
        run(
            "mine_annotation_rules",
            registry_records=["material extraction_kit", *records],
        )
    ) == to_multiset(
        ("material", "dna", None, None, "extraction_kit", "k1", 20, 19, 0.95),
        ("material", "rna", None, None, "extraction_kit", "k1", 2, 2, 1.0),
    )


def test_copy_lineage(run):
    edges = [
        ("M5", "M1"),
        ("M0", "M1"),
        ("M1", "M2"),
        ("M2", "M2"),
        ("gone", "M2"),
        ("M3", "M4"),
        ("M4", "M3"),
        ("M4", "M5"),
    ]
    requests = [
        "copy_id copy_from copy_to",
        *[(copy_id, *edge) for copy_id, edge in enumerate(edges)],
    ]
    assert rows(
        run(
            "copy_lineage",
            registry_records=["sex", *[(None,)] * 6],
            copy_requests=requests,
        )
    ) == to_multiset(
        ("M1", "M0", "M0", 1, False),
        ("M2", "M1", "M0", 2, False),
        *[
            (child, parent, None, None, True)
            for child, parent in (("M3", "M4"), ("M4", "M3"), ("M5", "M4"))
        ],
    )


def test_verify_transfers(run):
    source_md5 = hashlib.md5(b"abc").hexdigest()
    transfers = [
        ("s", "absent"),
        ("gone", "orphan"),
        ("s", "no etag"),
        ("s", "no tag"),
        ("gone", "fine"),
        ("s", "fine"),
        ("", "fine"),
    ]
    entries = [
        ("orphan", source_md5, "M1"),
        ("no etag", None, "M1"),
        ("no tag", source_md5, None),
        ("fine", "old", "M1"),
        ("fine", source_md5, "M1"),
    ]
    result_df = run(
        "verify_transfers",
        transfer_manifest=[
            "transfer_id molecular_id s3_bucket s3_destination_bucket s3_prefix s3_destination_prefix",
            *[
                (transfer_id, "M1", "scratch", "vault", *transfer)
                for transfer_id, transfer in enumerate(transfers)
            ],
        ],
        object_listing=[
            "line_id listed_at bucket_name size_bytes object_key etag molecular_id",
            *[
                (line_id, at(0), "vault", 3, *entry)
                for line_id, entry in enumerate(entries)
            ],
        ],
        stored_objects=[
            "bucket_name object_key object_bytes",
            ("scratch", "s", b"abc"),
        ],
    )
    assert rows(result_df.drop("s3_destination_bucket")) == to_multiset(
        ("absent", 0, "not_listed", 3, None),
        ("orphan", 1, "source_missing", None, 3),
        ("no etag", 2, "content_differs", 3, 3),
        ("no tag", 3, "tag_differs", 3, 3),
        ("fine", 5, "verified", 3, 3),
    )


def test_gated_upload_ingest(run):
    cases = [
        (1, "NA", "typo", "S1", "female", "missing_id"),
        (1, "M1", "typo", "S2", "mlae", "unknown_group"),
        (1, "M2", "elm", "S3", "Male", "undefined_value"),
        (1, "M3", "elm", "S1", "male", "subject_conflict"),
        (2, "M4", "NA", "S1", "male", "accepted"),
        (2, "M5", "", "S1", "NA", "accepted"),
    ]
    uploads = [(row_id, at(0), *case[:-1]) for row_id, case in enumerate(cases)]
    verdicts_df = run(
        "gated_upload_ingest",
        registry_records=[GROUP, ("elm",)],
        upload_rows=[
            f"upload_row_id submitted_at batch_id molecular_id {GROUP} subject_id sex",
            *uploads,
            uploads[-1],
        ],
        vocab_definitions=make_categorical_definitions(
            ("sex", "male"), ("sex", "female")
        ),
    )
    assert rows(verdicts_df) == to_multiset(
        *[(row_id, case[0], case[-1]) for row_id, case in enumerate(cases)]
    )


def test_irregular_value_formats(run):
    columns = {
        "molecular_id": [f"M{i:08d}" for i in range(7)]
        + ["M1056", "m00002005", "M000000070"],
        "collection_date": ["2021-03-04"] * 8 + ["3/4/2021"] * 2,
        "ext_biospecimen_id": ["0042"] * 6 + ["42", "NA", "", None],
        "age_at_diagnosis": ["40"] * 7 + ["7", "101", "40y"],
        "submission_notes": ["ran twice"] * 5
        + ["Low yield, sadly", "pooled", "see 3", None, None],
    }
    records = [" ".join(columns), *zip(*columns.values(), strict=True)]
    assert rows(
        run(
            "irregular_value_formats",
            registry_records=records,
            vocab_definitions=make_categorical_definitions(),
        )
    ) == to_multiset(
        ("molecular_id", "A9999", "A99999999", 1, 0.1, "M1056"),
        ("molecular_id", "a99999999", "A99999999", 1, 0.1, "m00002005"),
        ("molecular_id", "A999999999", "A99999999", 1, 0.1, "M000000070"),
        ("collection_date", "9/9/9999", "9999-99-99", 2, 0.2, "3/4/2021"),
        ("ext_biospecimen_id", "99", "9999", 1, 1 / 7, "42"),
        ("age_at_diagnosis", "9+a+", "9+", 1, 0.1, "40y"),
    )
