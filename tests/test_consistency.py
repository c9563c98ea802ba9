import pytest

from curarium import Level, find_frame_conflicts, find_record_conflicts
from curarium.model import GROUP
from curarium.operators.consistency import propose_majority_repairs
from curarium.operators.upsert import apply_cell_changes
from tests.support import DICTIONARY_SCHEMA, RECORD_KEY, to_multiset, rows, table

SCHEMA = f"{RECORD_KEY}, subject_id, biospecimen_id, outcome, sex"


@pytest.fixture(scope="module")
def dictionary(spark):
    form_by_field = {
        "molecular_id": "core_entry_ids",
        "subject_id": "core_ids",
        "biospecimen_id": "core_ids",
    }
    form_by_field |= {
        "outcome": "outcomes",
        "sex": "core_patient",
        "chart_number": "core_patient",
    }
    return table(
        spark,
        DICTIONARY_SCHEMA,
        *[(name, form, None) for name, form in form_by_field.items()],
    )


@pytest.fixture(scope="module")
def records(spark):
    scenarios = {
        "agree": [("g1", "S1", "a"), ("g1", "S1", "a")],
        "outvoted": [("g1", "S2", "a"), ("g1", "S2", "a"), ("g1", "S2", "b")],
        "gap": [("g1", "S3", "a"), ("g1", "S3", "")],
        "blanks": [("g1", "S4", ""), ("g1", "S4", None)],
        "nameless": [("g1", None, "a"), ("g1", "", "b")],
        "shared": [("g1", "S5", "a"), ("g2", "S5", "a")],
        "tied": [("g1", "S6", "a"), ("g1", "S6", "b")],
    }
    return table(
        spark,
        SCHEMA,
        *[
            (f"{scenario}{index}", group, subject, f"B{index}", outcome, None)
            for scenario, entries in scenarios.items()
            for index, (group, subject, outcome) in enumerate(entries)
        ],
    )


def collect_scenario_names(report):
    return [row.molecular_id[:-1] for row in report.collect()]


def test_reports_all_records_of_conflicting_subjects_in_order(records, dictionary):
    report = find_record_conflicts(records, dictionary, "subject_id").report
    assert (
        collect_scenario_names(report)
        == ["outvoted"] * 3
        + ["gap"] * 2
        + ["shared"] * 2
        + ["tied"] * 2
        + ["nameless"] * 2
    )
    assert report.columns == [
        "molecular_id",
        GROUP,
        "subject_id",
        "biospecimen_id",
        "outcome",
    ]


def test_frame_conflicts_ignore_access_group(records, dictionary):
    report = find_frame_conflicts(records, dictionary, "subject_id")
    assert (
        collect_scenario_names(report)
        == ["outvoted"] * 3 + ["gap"] * 2 + ["tied"] * 2 + ["nameless"] * 2
    )
    assert "sex" in report.columns


def test_parent_ids_are_not_compared_and_empty_report_keeps_columns(spark, dictionary):
    mismatched_parents_df = table(
        spark,
        SCHEMA,
        ("M1", "g", "S1", "B1", "a", None),
        ("M2", "g", "S2", "B1", "b", None),
    )
    report = find_record_conflicts(
        mismatched_parents_df, dictionary, "biospecimen_id"
    ).report
    assert (report.count(), report.columns) == (
        0,
        ["molecular_id", GROUP, "subject_id", "biospecimen_id"],
    )


def test_finds_conflicts_at_custom_level(spark, dictionary):
    wards = table(spark, "ward, outcome", ("east", "a"), ("east", "b"), ("west", "a"))
    conflicts = find_frame_conflicts(
        wards, dictionary, Level(key="ward", forms=("outcomes",))
    )
    assert rows(conflicts) == to_multiset(("east", "a", 2), ("east", "b", 2))


def test_unknown_level_or_missing_id_column_raises(records, dictionary):
    with pytest.raises(ValueError, match="unknown level 'assay_material'"):
        find_record_conflicts(records, dictionary, "assay_material")
    with pytest.raises(ValueError, match="lacks required columns: subject_id"):
        find_frame_conflicts(records.drop("subject_id"), dictionary, "subject_id")


def test_repairs_require_strict_majority_and_are_idempotent(records, dictionary):
    repairs = propose_majority_repairs(records, dictionary)
    assert rows(repairs.cells) == to_multiset(
        ("outvoted2", "S2", "outcome", "b", "a", 2),
        ("gap1", "S3", "outcome", None, "a", 1),
    )
    assert rows(
        repairs.undecided, "subject_id", "field_name", "variant_count"
    ) == to_multiset(("S6", "outcome", 2))
    assert propose_majority_repairs(
        apply_cell_changes(records, repairs.cells, repairs.fields), dictionary
    ).cells.isEmpty()
