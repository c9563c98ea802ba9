"""Test copy jobs on a registry that exceeds the broadcast threshold while Spark's size estimate for its IDs does not."""

import re
from unittest.mock import Mock

import pytest

from curarium import apply_cell_changes, copy_annotations
from curarium.model import GROUP
from curarium.plans import copies
from curarium.scaling import skew
from tests.support import DICTIONARY_SCHEMA, to_multiset, get_physical_plan, rows, table


@pytest.mark.parametrize(
    ("job", "copied"),
    [
        (copies.copy_annotations_fill, ("M2", "note 1")),
        (copies.copy_annotations_overwrite, ("M3", "note 1")),
    ],
)
def test_request_validation_does_not_broadcast_large_registry_ids(
    spark, tmp_path, monkeypatch, job, copied
):
    session = spark.newSession()
    materialize_spy = Mock(wraps=copies.materialize)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    monkeypatch.setattr(copies, "materialize", materialize_spy)
    column_exprs = [
        "'M' || id AS molecular_id",
        f"'g' AS {GROUP}",
        "IF(id = 2, NULL, 'note ' || id) AS note",
    ]
    padding_exprs = [f"md5(string(id + {n})) AS code_{n}" for n in range(10)]
    requests = [
        (1, "M1", "M2", False),
        (2, "M1", "M3", True),
        (3, "gone", "M4", False),
        (4, "gone", "M4", True),
    ]
    tables = {
        "registry_records": spark.range(1000, numPartitions=1).selectExpr(
            *column_exprs, *padding_exprs
        ),
        "copy_requests": table(
            spark,
            "copy_id bigint, copy_from, copy_to, overwrite_existing boolean",
            *requests,
        ),
        "field_dictionary": table(
            spark,
            "field_name, form_name, field_annotation, field_order int",
            ("note", "form", "study", 1),
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows(
        job(session, tmp_path).filter("field_name = 'note'"),
        "molecular_id",
        "new_value",
    ) == to_multiset(copied)
    assert not re.search(
        "BroadcastHashJoin .*LeftOuter",
        get_physical_plan(materialize_spy.call_args.args[0]),
    )


@pytest.mark.parametrize(("overwrite", "note"), [(False, "note 2"), (True, "note 1")])
def test_source_join_on_large_registry_does_not_broadcast(spark, overwrite, note):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    records = session.range(20_000).selectExpr(
        "'M' || id AS molecular_id", f"'g' AS {GROUP}", "'note ' || id AS note"
    )
    requests = table(session, "copy_id bigint, copy_from, copy_to", (1, "M1", "M2"))
    dictionary = table(session, DICTIONARY_SCHEMA, ("note", "form", "study"))
    cells = copy_annotations(requests, records, dictionary, overwrite=overwrite).cells
    assert not re.search(
        r"BroadcastHashJoin \[copy_from.*Inner", get_physical_plan(cells)
    )
    assert rows(
        cells.filter("field_name = 'note'"), "molecular_id", "new_value"
    ) == to_multiset(("M2", note))


@pytest.mark.parametrize("size", [4_000, 12_000])
def test_partition_size_stays_bounded_as_registry_grows(spark, monkeypatch, size):
    monkeypatch.setattr(skew, "CELLS_PER_TASK", 1_500, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    records = session.range(size).selectExpr(
        "'M' || id AS molecular_id", f"'g' AS {GROUP}", "'note ' || id AS note"
    )
    # Copy each record's note from the next record, then copy every note to the first record (a skewed key).
    requests = session.range(2 * size - 1).selectExpr(
        "id AS copy_id",
        f"'M' || ((id + 1) % {size}) AS copy_from",
        f"'M' || IF(id < {size}, id, 0) AS copy_to",
    )
    dictionary = table(session, DICTIONARY_SCHEMA, ("note", "form", "study"))
    changes = copy_annotations(requests, records, dictionary, overwrite=True)
    updated_df = apply_cell_changes(records, *changes)
    for result in (changes.cells, updated_df):
        assert (
            max(
                rows(
                    result.selectExpr("*", "spark_partition_id() AS task"), "task"
                ).values()
            )
            < 750
        )
    shifted_notes = [(f"M{n}", f"note {(n + 1) % size}") for n in range(1, size)]
    assert rows(updated_df, "molecular_id", "note") == to_multiset(
        ("M0", f"note {size - 1}"), *shifted_notes
    )
