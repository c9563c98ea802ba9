import pytest
from hypothesis import given
from hypothesis import strategies as st

from curarium import upsert_records, validate_upload
from curarium.model import GROUP
from curarium.operators.uploads import assess_batches, change_history, get_latest_cells
from tests.support import (
    DICTIONARY_SCHEMA,
    RECORD_KEY,
    UPLOAD_KEY,
    at,
    to_multiset,
    rows,
    table,
)


@pytest.fixture(scope="module")
def dictionary(spark):
    return table(spark, DICTIONARY_SCHEMA, ("tissue", "core_specimen", None))


@pytest.fixture(scope="module")
def records(spark):
    return table(
        spark,
        f"{RECORD_KEY}, tissue, age",
        ("M1", "g", "blood", "7"),
        ("M2", "g", "", None),
    )


def test_upload_is_split_into_known_and_unknown_columns(spark, dictionary):
    upload_df = table(
        spark, f"tissue, IsPublic boolean, {RECORD_KEY}", ("NA", True, "M1", None)
    )
    result = validate_upload(upload_df, dictionary)
    assert (result.valid.columns, rows(result.valid)) == (
        ["tissue", "molecular_id", GROUP],
        to_multiset(("", "M1", "")),
    )
    assert (result.invalid.columns, rows(result.invalid)) == (
        ["IsPublic"],
        to_multiset(("TRUE",)),
    )
    assert rows(
        result.assessment, "field_name", "field_index", "concern"
    ) == to_multiset(
        ("IsPublic", 2, "unknown_field"),
        ("IsPublic", 2, "boolean_type"),
        ("IsPublic", 2, "bad_name"),
    )


def test_upload_requires_rows_and_record_id_column(spark, dictionary):
    with pytest.raises(ValueError, match="has no rows"):
        validate_upload(table(spark, "molecular_id"), dictionary)
    with pytest.raises(ValueError, match="lacks required columns: molecular_id"):
        validate_upload(table(spark, "tissue", ("blood",)), dictionary)


def test_valid_batches_report_no_issues(spark, dictionary):
    assert assess_batches(
        table(spark, f"{UPLOAD_KEY}, tissue", (1, 1, at(0), "M1", "skin")), dictionary
    ).isEmpty()


def test_upsert_overwrites_with_nulls_only_when_enabled(spark, records):
    patch = table(
        spark, "molecular_id, tissue, age int", ("M1", None, 8), ("M3", "skin", None)
    )
    other_rows = [("M2", "g", "", None), ("M3", None, "skin", None)]
    assert rows(upsert_records(records, patch)) == to_multiset(
        ("M1", "g", "blood", "8"), *other_rows
    )
    assert rows(upsert_records(records, patch, nulls_overwrite=True)) == to_multiset(
        ("M1", "g", None, "8"), *other_rows
    )


def test_upsert_rejects_duplicate_keys_null_keys_and_unknown_columns(spark, records):
    with pytest.raises(ValueError, match="has 2 for 'M1'"):
        upsert_records(
            records, table(spark, "molecular_id, age", ("M1", "1"), ("M1", "2"))
        )
    with pytest.raises(ValueError, match="for None"):
        upsert_records(records, table(spark, "molecular_id, age", (None, "1")))
    with pytest.raises(ValueError, match="lacks required columns: tisue"):
        upsert_records(records, table(spark, "molecular_id, tisue", ("M1", "skin")))


@given(
    st.dictionaries(
        st.sampled_from(["M1", "M2", "M3"]),
        st.sampled_from([None, "a", "b"]),
        min_size=1,
    ),
    st.booleans(),
)
def test_upsert_is_idempotent(spark, records, tissues, nulls_overwrite):
    patch = table(spark, "molecular_id, tissue", *tissues.items())
    upserted_df = upsert_records(records, patch, nulls_overwrite=nulls_overwrite)
    assert rows(
        upsert_records(upserted_df, patch, nulls_overwrite=nulls_overwrite)
    ) == rows(upserted_df)


def test_late_row_does_not_overwrite_newer_value(spark):
    uploads = table(
        spark,
        f"{UPLOAD_KEY}, tissue, age int",
        (1, 1, at(5), "M1", "newer", None),
        (2, 1, at(5), "M1", "NA", None),
        (3, 2, at(1), "M1", "late", 30),
        (4, 2, at(9), "NA", "nameless", 1),
    )
    assert rows(get_latest_cells(uploads, ["tissue", "age"])) == to_multiset(
        ("M1", "newer", "30")
    )


def test_change_history_of_hot_key_is_merged_across_partitions(partitioned):
    values = ["blood", "a", "a", *[None] * 20, "a", "b", *["NA"] * 20, "blood"]
    uploads = table(
        partitioned,
        f"{UPLOAD_KEY}, tissue",
        *[(n, 1, at(n // 2), "M1", v) for n, v in enumerate(values)],
    )
    existing_df = table(partitioned, "molecular_id, tissue", ("M1", "blood"))
    assert rows(change_history(uploads, existing_df)) == to_multiset(
        (1, "M1", "tissue", "blood", "a", at(0), at(12)),
        (24, "M1", "tissue", "a", "b", at(12), at(22)),
        (45, "M1", "tissue", "b", "blood", at(22), None),
    )
