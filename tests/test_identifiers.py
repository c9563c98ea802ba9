import pytest
from hypothesis import given
from hypothesis import strategies as st

from curarium import allocate_ids, available_ids, latest_version
from curarium.model import GROUP
from curarium.operators.identifiers import audit_sequence
from curarium.plans import identifiers as jobs
from tests.support import RECORD_KEY, to_multiset, rows, table

REQUEST_SCHEMA = f"request_id bigint, {GROUP}"


@pytest.fixture(scope="module")
def records(spark):
    return table(
        spark,
        f"{RECORD_KEY}, subject_id",
        ("M00000001", "g1", "S1"),
        ("M00000007", "g2", ""),
    )


def test_available_ids_keeps_duplicate_proposals(spark, records):
    proposals = table(
        spark,
        "proposed_id",
        ("M00000001",),
        ("M00000002",),
        ("M00000002",),
        ("m00000001",),
        (None,),
    )
    assert rows(available_ids(proposals, records), "proposed_id") == to_multiset(
        ("M00000002",), ("M00000002",), ("m00000001",), (None,)
    )


def test_proposals_are_checked_against_specified_id_column_and_group(spark, records):
    proposals = table(
        spark,
        f"outcome, id_type, proposed_id, {GROUP}",
        ("taken", "subject_id", "S1", "g1"),
        ("taken", "subject_id", "S1", None),
        ("taken", "subject_id", None, "g2"),
        ("free", "subject_id", "S1", "g2"),
        ("free", "subject_id", "S1", "no_such_group"),
        ("free", "subject_id", "M00000001", "g1"),
        ("set aside", "chart_number", "C1", "g1"),
    )
    assert rows(
        available_ids(proposals, records, within_group=True), "outcome"
    ) == to_multiset(*[("free",)] * 3)


def test_allocation_skips_rejected_and_duplicate_requests_and_does_not_fill_gaps(
    spark, records
):
    requests = table(
        spark, REQUEST_SCHEMA, (5, "g1"), (1, "g1"), (1, "g1"), (2, "g3"), (3, "")
    )
    assert rows(allocate_ids(requests, records)) == to_multiset(
        (1, "g1", "allocated", "M00000008"),
        (2, "g3", "unknown_group", None),
        (3, None, "missing_group", None),
        (5, "g1", "allocated", "M00000009"),
    )


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        (["M00099999", "junk", "M00500000\n", "M" + "9" * 19], "M00100000"),
        (["M99999999"], "M100000000"),
        (["junk"], "M00000001"),
    ],
)
def test_allocation_ignores_malformed_ids_and_never_truncates(spark, stored, expected):
    records = table(spark, RECORD_KEY, *[(key, "g") for key in stored])
    assert (
        allocate_ids(table(spark, REQUEST_SCHEMA, (1, "g")), records)
        .first()
        .molecular_id
        == expected
    )


@given(
    st.sets(st.integers(0, 10**12), min_size=1, max_size=5),
    st.lists(st.integers(-50, 50), min_size=1, max_size=40),
)
def test_new_ids_are_consecutive_in_request_order_regardless_of_partitioning(
    partitioned, existing_numbers, request_ids
):
    records = table(
        partitioned, RECORD_KEY, *[(f"M{number}", "g") for number in existing_numbers]
    )
    allocations = allocate_ids(
        table(partitioned, REQUEST_SCHEMA, *[(key, "g") for key in request_ids]),
        records,
    )
    expected = [
        (key, f"M{number:08d}")
        for number, key in enumerate(
            sorted(set(request_ids)), start=max(existing_numbers) + 1
        )
    ]
    assert rows(allocations, "request_id", "molecular_id") == to_multiset(*expected)


def test_allocation_is_idempotent_when_rerun_on_previous_output(
    spark, sample_dir, tmp_path
):
    first_allocations = rows(jobs.allocate_ids(spark, str(sample_dir), str(tmp_path)))
    first_version = latest_version(spark, str(tmp_path))
    assert (
        rows(
            jobs.allocate_ids(
                spark, [first_version.path, str(sample_dir)], str(tmp_path)
            )
        )
        == first_allocations
    )
    second_version = latest_version(spark, str(tmp_path))
    assert second_version.number == 2
    assert rows(second_version.read("registry_records")) == rows(
        first_version.read("registry_records")
    )


def test_finds_sequence_gaps_across_partitions(partitioned):
    numbers = [*range(3, 60, 3), 10**17]
    id_rows = [(f"M{number:08d}",) for number in numbers] + [("M3",), ("m4",)]
    gaps = [
        ("gap", None, low + 1, high - 1, high - low - 1)
        for low, high in zip(numbers, numbers[1:], strict=False)
    ]
    expected = to_multiset(
        *gaps, ("nonstandard", "M3", 3, 3, 2), ("malformed", "m4", None, None, 1)
    )
    assert (
        rows(audit_sequence(table(partitioned, "molecular_id", *id_rows))) == expected
    )
