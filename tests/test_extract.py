import pytest

from curarium import (
    extract_records,
    filter_groups,
    latest_version,
    list_fields,
    select_fields,
)
from curarium.model import GROUP
from curarium.operators.extract import extract_each_group
from curarium.sources.registry import read_group_extract, write_group_extracts
from curarium.sources.versions import new_version
from tests.support import DICTIONARY_SCHEMA, RECORD_KEY, to_multiset, rows, table


@pytest.fixture(scope="module")
def records(spark):
    return table(
        spark,
        f"{RECORD_KEY}, tissue, score, marker, ids_COMPLETE",
        ("M1", "elm", "blood", "0", "", "2"),
        ("M2", "oak", "", "7", "mk", "2"),
        ("M3", "Île/1", "NA", None, "0", "2"),
        ("M4", "", "skin", None, None, "2"),
        ("M5", "0", None, None, None, "2"),
    )


@pytest.fixture(scope="module")
def dictionary(spark):
    return table(
        spark,
        f"{DICTIONARY_SCHEMA}, field_order int",
        ("tissue", "core_specimen", "biospecimen", 3),
        ("score", "lab_scores", "genomics", 2),
        ("marker", "markers", "biospecimen", 2),
        ("retired", "core_specimen", "biospecimen", 1),
    )


@pytest.mark.parametrize("everything", [None, [], "all", ["all"]])
def test_empty_or_all_group_filter_returns_all_records(records, everything):
    assert filter_groups(records, everything) is records


def test_filters_by_multiple_groups(records):
    assert rows(filter_groups(records, ["elm", "oak"]), "molecular_id") == to_multiset(
        ("M1",), ("M2",)
    )


def test_filtering_by_group_without_records_raises(records):
    with pytest.raises(ValueError, match="own no record: 'Oak'"):
        filter_groups(records, ["elm", "Oak"])


def test_column_pruning_considers_only_filtered_records(records):
    assert extract_records(records).columns == [
        "molecular_id",
        GROUP,
        "tissue",
        "score",
        "marker",
    ]
    assert extract_records(records, groups="elm").columns == [
        "molecular_id",
        GROUP,
        "tissue",
    ]
    assert rows(extract_records(records, groups="elm", keep_empty=True)) == to_multiset(
        ("M1", "elm", "blood", "0", None)
    )


def test_harmonized_pattern_matches_anywhere_in_form_name(records, dictionary):
    assert extract_records(records, dictionary, harmonized_only=True).columns == [
        "molecular_id",
        GROUP,
        "score",
        "tissue",
    ]
    with pytest.raises(ValueError, match="needs the dictionary"):
        extract_records(records, harmonized_only=True)


def test_selects_fields_by_form_pattern_or_type(records, dictionary):
    assert select_fields(records, dictionary, forms=["markers"]).columns == ["marker"]
    assert select_fields(records, dictionary, form_pattern="^core_").columns == [
        "tissue"
    ]
    assert select_fields(
        records, dictionary, annotation_types=["biospecimen"]
    ).columns == ["marker", "tissue"]


def test_upload_fields_end_with_access_group(dictionary):
    assert rows(list_fields(dictionary)) == to_multiset(
        (1, "retired"), (2, "marker"), (3, "score"), (4, "tissue"), (5, GROUP)
    )
    assert rows(list_fields(dictionary.limit(0))) == to_multiset((1, GROUP))


def test_group_extracts_round_trip(spark, records, tmp_path):
    with new_version(spark, str(tmp_path)) as version:
        write_group_extracts(version, *extract_each_group(records))
    published_version = latest_version(spark, str(tmp_path))
    assert rows(read_group_extract(published_version, "oak")) == to_multiset(
        ("M2", "oak", "7", "mk")
    )
    assert rows(read_group_extract(published_version, "Île/1")) == to_multiset(
        ("M3", "Île/1", "NA")
    )
    assert rows(read_group_extract(published_version, None)) == to_multiset(
        ("M4", "skin")
    )
    assert rows(read_group_extract(published_version, "0")) == to_multiset(("M5",))
