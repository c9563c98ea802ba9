import random
import re
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from curarium import apply_cell_changes, copy_annotations
from curarium.model import GROUP
from curarium.operators import replay
from curarium.operators.copies import validate_requests
from tests import brute_force
from tests.support import (
    DICTIONARY_SCHEMA,
    RECORD_KEY,
    to_multiset,
    get_physical_plan,
    rows,
    table,
)

REQUEST_SCHEMA = "copy_id bigint, copy_from, copy_to, annotation_types array<string>, overwrite_existing boolean"
FIELD_TYPES = {
    "molecular_id": "id",
    "both": "study",
    "source_only": "submission",
    "target_only": "id",
    "sex": "subject",
}
RECORD_SCHEMA = f"{RECORD_KEY}, both, source_only, target_only, sex"


@pytest.fixture(scope="module")
def dictionary(spark):
    return table(
        spark,
        DICTIONARY_SCHEMA,
        *[(name, "form", field_type) for name, field_type in FIELD_TYPES.items()],
    )


@pytest.fixture(scope="module")
def records(spark):
    return table(
        spark,
        RECORD_SCHEMA,
        ("S", "g1", "s", "s", "", "male"),
        ("D", None, "d", "", "d", None),
    )


@pytest.fixture(scope="module")
def one_request(spark):
    return table(spark, "copy_id bigint, copy_from, copy_to", (1, "S", "D"))


def test_fill_updates_only_null_cells_including_access_group(
    one_request, records, dictionary
):
    assert rows(
        copy_annotations(one_request, records, dictionary).cells
    ) == to_multiset(
        ("D", GROUP, None, "g1", "S"),
        ("D", "both", "d", "d", None),
        ("D", "source_only", None, "s", "S"),
        ("D", "target_only", "d", "d", None),
    )


def test_overwrite_reports_null_source_values_without_applying_them(
    one_request, records, dictionary
):
    assert rows(
        copy_annotations(one_request, records, dictionary, overwrite=True).cells
    ) == to_multiset(
        ("D", "both", "d", "s", "s", "S"),
        ("D", "source_only", None, "s", "s", "S"),
        ("D", "target_only", "d", None, "d", "S"),
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([None, "", "NA", "a", "b"])] * 5),
        min_size=3,
        max_size=3,
    )
)
def test_fill_never_changes_populated_cells(spark, dictionary, row_values):
    before = {f"M{index}": row for index, row in enumerate(row_values)}
    records = table(spark, RECORD_SCHEMA, *[(key, *row) for key, row in before.items()])
    cyclic_requests = table(
        spark,
        REQUEST_SCHEMA,
        *[
            (n, f"M{n}", f"M{(n + 1) % 3}", ["study", "subject"], False)
            for n in range(3)
        ],
    )
    for key, *after in rows(
        apply_cell_changes(
            records, *copy_annotations(cyclic_requests, records, dictionary)
        )
    ):
        assert all(
            new == old for old, new in zip(before[key], after, strict=True) if old
        )


def test_validation_reports_reason_for_each_invalid_request(spark, records):
    cases = [
        ("S", "D", [], None),
        ("S", "S", ["study", "study"], None),
        ("", "D", None, "missing_id"),
        ("S", "D", ["study", None], "unknown_annotation_type"),
        ("S", "D", ["id"], "unknown_annotation_type"),
        ("s", "D", None, "unknown_source"),
        ("S", "D ", None, "unknown_destination"),
    ]
    requests = table(
        spark,
        REQUEST_SCHEMA,
        *[(copy_id, *case[:3], None) for copy_id, case in enumerate(cases)],
    )
    expected = to_multiset(*[(copy_id, case[3]) for copy_id, case in enumerate(cases)])
    assert rows(validate_requests(requests, records), "copy_id", "problem") == expected


def assert_replay_matches_reference(spark, dictionary, records, requests):
    records = table(spark, RECORD_SCHEMA, *records)
    requests = table(spark, REQUEST_SCHEMA, *requests)
    expected = brute_force.replay_copy_requests(
        requests.toArrow().to_pylist(), records.toArrow().to_pylist(), FIELD_TYPES
    )
    assert expected
    assert rows(replay.replay_copies(requests, records, dictionary).cells) == expected


def test_replay_handles_dense_backlog_with_cycles_and_mostly_null_cells(
    spark, dictionary
):
    rng = random.Random(3)
    ids = [f"M{index}" for index in range(25)]
    records = [
        (
            key,
            *[
                f"{key}.{position}" if rng.random() < 0.15 else None
                for position in range(5)
            ],
        )
        for key in ids
    ]
    type_options = [None, [], ["subject"], ["study", "subject"]]
    requests = [
        (
            n,
            *rng.choices(ids, k=2),
            rng.choice(type_options),
            rng.choice([True, False, None]),
        )
        for n in range(300)
    ]
    assert_replay_matches_reference(spark, dictionary, records, requests)


@pytest.mark.parametrize(
    ("session", "with_decoys"), [("partitioned", False), ("spark", True)]
)
def test_replay_propagates_value_along_long_chain_in_few_iterations(
    request, dictionary, monkeypatch, session, with_decoys
):
    chain_length = 1500 if with_decoys else 60
    look_upstream_spy = Mock(wraps=replay._look_upstream)
    monkeypatch.setattr(replay, "_look_upstream", look_upstream_spy)
    records = [
        ("M0", "g", "a", None, None, None),
        *[(f"M{n}", *[None] * 5) for n in (-1, *range(1, chain_length + 1))],
    ]
    chain = [
        (2 * n, f"M{n}", f"M{n + 1}", None, n % 7 == 6) for n in range(chain_length)
    ]
    # An all-null record is copied into each record in the chain just before that record is read.
    noop_requests = [
        (2 * n + 1, "M-1", f"M{n + 1}", None, True)
        for n in range(chain_length)
        if with_decoys
    ]
    assert_replay_matches_reference(
        request.getfixturevalue(session), dictionary, records, chain + noop_requests
    )
    assert look_upstream_spy.call_count <= 6


def test_replay_skips_long_chains_of_null_copies(spark, dictionary, monkeypatch):
    look_upstream_spy = Mock(wraps=replay._look_upstream)
    materialize_spy = Mock(wraps=replay.materialize)
    monkeypatch.setattr(replay, "_look_upstream", look_upstream_spy)
    monkeypatch.setattr(replay, "materialize", materialize_spy)
    records = [
        ("M0", "g", "a", None, None, None),
        *[(f"M{n}", *[None] * 5) for n in range(-41, 41) if n],
    ]
    null_chain = [(n, f"M{n}", f"M{n + 1}", None, False) for n in range(-41, -1)]
    # Each copy in the value chain is preceded and followed by a copy from the end of the null chain.
    value_chain = [
        (3 * n + k, f"M{n if k == 1 else -1}", f"M{n + 1}", None, False)
        for n in range(40)
        for k in range(3)
    ]
    assert_replay_matches_reference(
        spark, dictionary, records, null_chain + value_chain
    )
    assert look_upstream_spy.call_count <= 3
    assert not any(
        re.search("Python|Pandas|Arrow", get_physical_plan(call.args[0]))
        for call in materialize_spy.call_args_list
    )


def test_replay_resolves_roots_only_for_transitive_copies(
    spark, dictionary, monkeypatch
):
    find_roots_spy = Mock(wraps=replay.find_roots)
    monkeypatch.setattr(replay, "find_roots", find_roots_spy)
    records = [
        ("M0", None, "a", None, None, None),
        *[(f"M{n}", *[None] * 5) for n in range(1, 32)],
    ]
    direct_copies = [(n, "M0", f"M{n}", None, False) for n in range(1, 31)]
    assert_replay_matches_reference(
        spark, dictionary, records, [*direct_copies, (31, "M30", "M31", None, False)]
    )
    assert find_roots_spy.call_args.args[0].count() == 1


def test_replay_looks_up_values_once_per_record_and_origin(
    spark, dictionary, monkeypatch
):
    lookup_spy = Mock(wraps=replay.lookup)
    monkeypatch.setattr(replay, "lookup", lookup_spy)
    records = [("M0", *"abcde"), *[(f"M{n}", *[None] * 5) for n in range(1, 11)]]
    assert_replay_matches_reference(
        spark,
        dictionary,
        records,
        [(n, "M0", f"M{n}", ["study", "subject"], False) for n in range(1, 11)],
    )
    assert [
        call.args[0].count()
        for call in lookup_spy.call_args_list
        if call.args[2] == ["origin"]
    ] == [10]
